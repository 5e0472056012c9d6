"""Queries that run the corpus operators on a data directory with their production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.llm import curriculum
from tillwind.llm.corpus import read_corpus_table
from tillwind.llm.exact_dedup import find_exact_duplicates
from tillwind.llm.expressions import null_to_empty
from tillwind.llm.jaccard_join import cluster_near_duplicates
from tillwind.llm.licenses import scan_licenses
from tillwind.llm.line_dedup import drop_repeated_lines
from tillwind.llm.piece_lattice import Vocabulary
from tillwind.llm.piece_sampling import sample_segmentations
from tillwind.llm.pseudonyms import pseudonymise
from tillwind.llm.quality_rules import TEXT_METRICS, apply_quality_rules
from tillwind.llm.sharding import assign_shards
from tillwind.llm.shingles import JaccardSimilarity
from tillwind.llm.toxicity import fit_classifier_chain, score_toxicity
from tillwind.operators.running import running_sum
from tillwind.workspace import materialize_to_parquet

SECRET_CONF_KEY = "spark.tillwind.pseudonyms.secret"
# Fallback for trying the query without configuring a secret. It is public, so its pseudonyms offer no protection.
DEMO_SECRET = "trial"

# Weight schedules, assigned to sources round-robin. Mean weights are 3, 1 and 2; the first increases during training.
SCHEDULES = [[2.0, 3.0, 4.0], [1.5, 1.0, 0.5], [2.5, 2.0, 1.5]]
MAX_PASSES = 2

PIECE_MODEL = "piece_bpe_32k.model"


def score_with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a classifier chain on the two label categories (`low_quality`, then `toxic`) and score the documents."""
    targets = labels.selectExpr("doc_id", "1 - quality AS low_quality", "toxic")
    return score_toxicity(
        docs, fit_classifier_chain(docs, targets, ["low_quality", "toxic"])
    )


def toxicity_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the probability from each classifier in the chain."""
    scored = score_with_labels(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return scored.selectExpr(
        "doc_id",
        "array_contains(flagged, 'toxic') AS toxic",
        "probabilities.toxic AS toxic_probability",
        "probabilities.low_quality AS low_quality_probability",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return each document's line counts and a hash of the remaining text."""
    cleaned = drop_repeated_lines(read_corpus_table(spark, data_dir), min_documents=10)
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty(), 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the secret configured in `spark.tillwind.pseudonyms.secret`."""
    pseudonymised = pseudonymise(
        read_corpus_table(spark, data_dir), spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET)
    )
    return pseudonymised.selectExpr(
        "doc_id", "text", "CAST(size(pseudonyms) AS bigint) AS n_replaced", "pseudonyms"
    )


def plan_data_mix(docs: DataFrame) -> DataFrame:
    """Plan a curriculum of 1.5 times the corpus size, assigning `SCHEDULES` round-robin to sources sorted by name."""
    sizes = curriculum.compute_document_sizes(docs)
    numbered_sources = running_sum(
        sizes.select("source").distinct(),
        "number",
        "1",
        order_by=[F.asc_nulls_last("source")],
    )
    weights = F.lit(SCHEDULES)[((F.col("number") - 1) % len(SCHEDULES)).cast("int")]
    schedules = numbered_sources.withColumn("weights", weights)
    return curriculum.plan_curriculum(
        sizes, schedules, budget=1.5, max_passes=MAX_PASSES
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's allocated word count and positions in the data mix, sorted by first position."""
    plan = materialize_to_parquet(
        plan_data_mix(read_corpus_table(spark, data_dir)), "curriculum"
    )
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), "document").drop(
        "document"
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir), JaccardSimilarity(words=3, percent=90)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the rules after per-source boilerplate removal."""
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir))
    return evaluated.select(
        "doc_id", *TEXT_METRICS, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal size."""
    return assign_shards(read_corpus_table(spark, data_dir), shards=40).selectExpr(
        "doc_id",
        "bytes AS size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "tokens",
    )


def encode_for_training(
    docs: DataFrame, *carried: Column, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a distinct segmentation for each pass over a document. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    vocabulary = Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    return sample_segmentations(
        docs, vocabulary, samples=MAX_PASSES, carried=["doc_id", *carried]
    )


def sentencepiece_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled segmentations with a round-trip decoding check."""
    return encode_for_training(read_corpus_table(spark, data_dir))
