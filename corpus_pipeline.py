"""Convert raw documents to token ids for training: `python corpus_pipeline.py --data DATA --output OUT`.

Each stage takes the session, the previous stage's output and the data directory. Its result is materialized to
Parquet, so losing an executor only requires recomputing the current stage. Handling of nulls, empty texts and
duplicate rows is defined by each stage's operator; extra input columns are dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.llm import queries
from tillwind.llm.corpus import read_corpus_table
from tillwind.llm.curriculum import apply_curriculum
from tillwind.llm.jaccard_join import drop_near_duplicates
from tillwind.llm.line_dedup import drop_repeated_lines
from tillwind.llm.shingles import JaccardSimilarity
from tillwind.session import build_session
from tillwind.sinks.export import source_row_metadata
from tillwind.workspace import materialize_to_parquet

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in `sf_dir`."""
    scored = queries.score_with_labels(docs, read_corpus_table(spark, sf_dir, "labels"))
    return scored.filter(~F.array_contains("flagged", "toxic")).select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents, and drop documents with no lines left."""
    cleaned = drop_repeated_lines(docs, min_documents=10).filter("n_dropped < n_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), JaccardSimilarity(words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with one row for each time the curriculum samples them."""
    return apply_curriculum(
        docs.select(DOCUMENT_COLUMNS), queries.plan_data_mix(docs)
    ).select(DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into distinct segmentations, one for each time the mix may sample its document.

    Sorting by `place`, the row's file and index in the materialized mix, restores the training order.
    """
    row_metadata = source_row_metadata(docs)
    return queries.encode_for_training(
        docs, *([] if row_metadata is None else [row_metadata.alias("place")])
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs, (*upstream_stages, (_, final_stage)) = (
        read_corpus_table(spark, sf_dir),
        STAGES,
    )
    for name, stage in upstream_stages:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
