"""Cross-document line deduplication using LSM-style sorted runs of line hashes.

A run is a Parquet table of line hashes and their document counts, bucketed and sorted by hash so that a batch can
sort-merge join against it without shuffling the run. Each new batch is anti-joined with the hashes that have already
reached the threshold, and the remaining hashes are written as a level-0 run. Once a level has `fan_in` runs, they are
compacted into one run at the next level, so each batch joins against a logarithmic number of runs.

Lines are compared after trimming whitespace and lowercasing ASCII letters. Blank lines are always kept.
"""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.llm.corpus import document_key, pack_rows, unpack_rows
from tillwind.llm.expressions import (
    ascii_lower,
    lines,
    null_to_empty,
    strip,
    remove_lines,
)
from tillwind.operators.skew import find_hot_keys, lookup_join, salted_join
from tillwind.session import get_shuffle_partitions
from tillwind.sources.files import Folder
from tillwind.workspace import new_scratch_folder, materialize_to_parquet

_RUN_SCHEMA = "line_hash binary, documents bigint"


class Run(NamedTuple):
    level: int
    name: str


class LineRunStore:
    """Single-writer store of sorted runs in one folder. Reopening a store resumes it with its saved settings.

    Batch ids start at 0, as in streaming. A batch is committed when its manifest is written and is never counted
    twice, so a job that fails anywhere in a batch, even while writing the cleaned texts, can safely retry it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 10,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if min_documents < 1 or fan_in < 2:
            raise ValueError("min_documents must be at least 1 and fan_in at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fan_in = fan_in
        self.batches = sum(
            name.endswith(".json") for name in self._folder.names("manifests")
        )
        manifest = {
            "min_documents": min_documents,
            "buckets": buckets or get_shuffle_partitions(spark),
            "runs": [],
        }
        if self.batches:
            manifest = json.loads(
                self._folder.read_text(f"manifests/{self.batches:08d}.json")
            )
        self.min_documents = manifest["min_documents"]
        self.buckets = manifest["buckets"]
        self.runs = [Run(*run) for run in manifest["runs"]]

    def admit(self, docs: DataFrame, batch: int) -> DataFrame:
        """Ingest a batch of new documents and return it without the lines that have reached the threshold so far."""
        line_hashes = materialize_to_parquet(hash_lines(docs), "line-hashes")
        self.add(line_hashes, batch)
        return self.remove_from(docs, line_hashes)

    def add(self, line_hashes: DataFrame, batch: int) -> None:
        """Add the `hash_lines` output for documents not in any earlier batch. No-op for an already committed batch."""
        if not 0 <= batch <= self.batches:
            raise ValueError(f"the next batch is number {self.batches}, not {batch}")
        if batch < self.batches:
            return
        existing_runs = [self._open(run).hint("merge") for run in self.runs]
        non_blank = line_hashes.filter("line_hash IS NOT NULL")
        counts = non_blank.groupBy("line_hash").agg(
            F.count_distinct("document").alias("fresh"), F.expr("0L AS before")
        )
        for run in existing_runs:
            counts = counts.join(
                run.filter(F.col("documents") >= self.min_documents),
                "line_hash",
                "anti",
            )
        # Runs store cumulative counts as of their last batch, so the maximum for a hash is its current count.
        for run in existing_runs:
            counts = counts.join(run, "line_hash", "left")
            counts = counts.selectExpr(
                "line_hash", "fresh", "greatest(before, documents) AS before"
            )
        new_run = self._write(
            counts.selectExpr("line_hash", "fresh + before AS documents"), level=0
        )
        runs = self._compact([*self.runs, new_run])
        manifest = {
            "min_documents": self.min_documents,
            "buckets": self.buckets,
            "runs": runs,
        }
        self._folder.create_text(
            f"manifests/{self.batches + 1:08d}.json", json.dumps(manifest)
        )
        self.runs, self.batches = runs, self.batches + 1

    def remove_from(self, docs: DataFrame, line_hashes: DataFrame) -> DataFrame:
        """Remove the lines that have reached the threshold from `docs`, given its `hash_lines` output."""
        stored_counts = self._spark.read.schema(_RUN_SCHEMA).parquet(
            *[f"{self._folder.path}/{run.name}" for run in self.runs]
        )
        frequent_hashes = stored_counts.filter(
            F.col("documents") >= self.min_documents
        ).select("line_hash")
        lines_to_drop = (
            lookup_join(
                line_hashes.filter("line_hash IS NOT NULL"),
                frequent_hashes,
                ["line_hash"],
                "semi",
            )
            .groupBy("document")
            .agg(F.collect_set("line_number").alias("dropped"))
        )
        hot_keys = find_hot_keys(line_hashes.filter("line_number = 0"), ["document"])
        return unpack_rows(
            salted_join(pack_rows(docs), lines_to_drop, ["document"], "left", hot_keys),
            text=remove_lines(F.col("row.text"), F.col("dropped")),
            n_lines=F.size(lines(null_to_empty("row.text"))).cast("long"),
            n_dropped=F.expr("CAST(coalesce(array_size(dropped), 0) AS bigint)"),
        )

    def _compact(self, runs: list[Run]) -> list[Run]:
        while len(runs) >= self._fan_in and runs[-self._fan_in].level == runs[-1].level:
            merged, *newer_runs = [
                self._open(run).hint("merge") for run in runs[-self._fan_in :]
            ]
            for run in newer_runs:
                merged = merged.withColumnRenamed("documents", "before").join(
                    run, "line_hash", "full"
                )
                merged = merged.selectExpr(
                    "line_hash", "greatest(before, documents) AS documents"
                )
            runs = [*runs[: -self._fan_in], self._write(merged, runs[-1].level + 1)]
        return runs

    # Spark tracks bucketing only in its catalog. The tables are external, so dropping one keeps its files.
    def _write(self, counts: DataFrame, level: int) -> Run:
        run = Run(level, f"line_run_{uuid.uuid4().hex}")
        writer = counts.repartition(self.buckets, "line_hash").write.bucketBy(
            self.buckets, "line_hash"
        )
        writer.sortBy("line_hash").saveAsTable(
            run.name, format="parquet", path=f"{self._folder.path}/{run.name}"
        )
        self._spark.sql(f"DROP TABLE {run.name}")
        return run

    def _open(self, run: Run) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        self._spark.sql(
            f"""CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet
                CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION {{path}}""",
            path=f"{self._folder.path}/{run.name}",
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return the `document`, `line_number` and 128-bit `line_hash` of every non-blank line.

    A blank first line is included with a null hash, so duplicate rows can be counted from their first lines.
    """
    numbered_lines = docs.select(document_key(), "text").select(
        "document",
        F.posexplode(F.transform(lines(null_to_empty()), strip)).alias(
            "line_number", "line"
        ),
    )
    line_hash = F.when(
        F.col("line") != "", F.unhex(F.md5(ascii_lower(F.col("line"))))
    ).alias("line_hash")
    return numbered_lines.filter("line_number = 0 OR line != ''").select(
        "document", "line_number", line_hash
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Remove all occurrences of lines that appear in at least `min_documents` documents.

    The corpus is ingested in `batches` batches and cleaned after the last one, so the result is independent of the
    batch count. Every row is returned with its cleaned `text`, original `n_lines` and `n_dropped`. Null text stays
    null and counts as one empty line. Duplicate rows count as one document and are cleaned identically.
    Other columns pass through unless an output column has the same name, and empty input returns no rows.
    The texts are read twice.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    spark = docs.sparkSession
    store = LineRunStore(spark, new_scratch_folder(spark, "line-runs"), min_documents)
    line_hashes = materialize_to_parquet(hash_lines(docs), "line-hashes")
    for batch in range(batches):
        store.add(
            line_hashes.filter(F.pmod(F.xxhash64("document"), batches) == batch), batch
        )
    return store.remove_from(docs, line_hashes)
