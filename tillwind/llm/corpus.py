"""Corpus table schemas, document keys and helpers for passing columns through operators.

Operators read the `doc_id` and `text` columns, and some also read `source`. Ids may be null or duplicated, so a
*document* is identified by its id and text together; rows that match on both are the same document. Pass-through
columns are packed into one struct to avoid name collisions with an operator's own columns. A result column replaces
an input column of the same name. Texts are never truncated, and empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.operators.skew import lookup_join
from tillwind.sources.tables import table_path
from tillwind.workspace import materialize_to_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}

_DOCUMENT_KEY = """unhex(concat(
    CASE WHEN doc_id < 0 THEN '00' WHEN doc_id >= 0 THEN '01' ELSE '02' END,
    lpad(hex(coalesce(doc_id, 0)), 16, '0'),
    lpad(hex(xxhash64(coalesce(text, ''))), 16, '0')))"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def document_key() -> Column:
    """Build the `document` column: a 17-byte document key that sorts by `doc_id`, nulls last."""
    return F.expr(_DOCUMENT_KEY).alias("document")


def extract_doc_id(key: str) -> Column:
    """Decode the `doc_id` from the document key in column `key`."""
    return F.expr(
        f"IF({key} < X'02', CAST(conv(hex(substring({key}, 2, 8)), 16, -10) AS bigint), NULL)"
    )


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Pack each row into a `row` struct, alongside its document key and any derived `columns`."""
    return docs.select(F.struct("*").alias("row"), document_key(), *columns)


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct into columns and add `results`, replacing any columns of the same name."""
    field_names = packed.schema["row"].dataType.names
    row_columns = [
        results.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in field_names
    ]
    return packed.select(
        *row_columns, *[column.alias(name) for name, column in results.items()]
    )


def keep_representatives(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Keep one row per representative document. `assignments` gives each row's `document` and `representative`.

    Only keys that need dropping or deduplicating are joined, so the texts aren't shuffled if that set is small.
    """
    doc_counts = assignments.groupBy(
        "document", F.expr("document = representative AS stays")
    ).count()
    duplicates = materialize_to_parquet(
        doc_counts.filter("NOT stays OR count > 1").drop("count"), "copies"
    )
    flagged = lookup_join(pack_rows(docs), duplicates, ["document"], "left")
    deduplicated = flagged.filter("stays IS NULL")
    if not duplicates.filter("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(["document"])
        )
    return unpack_rows(deduplicated)
