"""Strict JSON parsing against a declared schema."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_column(df: DataFrame, json_col: str, schema_ddl: str = "") -> DataFrame:
    """Parse `json_col` with `schema_ddl` into `document`, which is null unless the text is a single valid JSON object.

    A type mismatch nulls only the affected value. `given` is populated only for documents with a mismatch:
    it holds the same fields as strings, so invalid values can be distinguished from missing ones.

    On its own, `from_json` ignores content after the first value and returns partial results for truncated
    input. The text is therefore wrapped in a two-element array, followed by a sentinel object with a
    random key. The sentinel is parsed intact only if the text is a single complete value, so validation
    and parsing take one pass. Only records that fail this pass are parsed again.
    """
    sentinel_key = f"_seal_{uuid.uuid4().hex}"
    schema = StructType.fromDDL(
        ", ".join(filter(None, [schema_ddl, f"{sentinel_key} boolean"]))
    )
    wrapped_json = F.concat(
        F.lit('{"_sealed":['), F.col(json_col), F.lit(f',{{"{sentinel_key}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped_json,
        StructType().add("_sealed", ArrayType(schema)).add("_corrupt", "string"),
        {**STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"},
    )
    is_valid = F.expr(f"_corrupt IS NULL AND get(_sealed, 1).{sentinel_key}")
    variant = F.col("_untyped")
    has_sentinel = F.try_variant_get(variant, f"$._sealed[1].{sentinel_key}", "boolean")
    document_variant = F.when(
        has_sentinel, F.try_variant_get(variant, "$._sealed[0]", "variant")
    )
    # The generator blocks predicate pushdown, so downstream filters don't parse the JSON again.
    return (
        df.select("*", F.inline(F.array(parsed)))
        .withColumn(
            "_untyped",
            F.when(F.col("_corrupt").isNotNull(), F.try_parse_json(wrapped_json)),
        )
        .withColumns(
            {
                "document": F.when(is_valid, F.get("_sealed", 0)).otherwise(
                    document_variant.try_cast(schema)
                ),
                "given": document_variant.try_cast(_to_string_schema(schema)),
            }
        )
        .drop("_sealed", "_corrupt", "_untyped")
    )


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_string_schema(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(_to_string_schema(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else StringType()
    )
