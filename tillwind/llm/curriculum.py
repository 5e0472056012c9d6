"""Curriculum sampling: mix sources using weights that change during training.

A source's schedule gives its weight at evenly spaced points from the start of training (0) to the end (1), with linear
interpolation in between. The schedule's integral determines the source's share of all tokens, and its CDF gives the
fraction of that share to sample by a given time. Each source's documents are shuffled with a seed, and every epoch
repeats that order. A document's position is the time at which the scheduled token count reaches its midpoint, so
sorting by position interleaves the sources.

Sources stay in a DataFrame, so their number is unbounded, and cumulative token counts are computed in balanced blocks.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwind.llm.corpus import document_key, extract_doc_id, pack_rows, unpack_rows
from tillwind.llm.expressions import let, null_to_empty, word_count
from tillwind.operators.running import running_sum_in_blocks
from tillwind.operators.skew import lookup_join, salted_join
from tillwind.workspace import checkpoint, materialize_to_parquet


def compute_document_sizes(
    docs: DataFrame, token_count: Column | None = None
) -> DataFrame:
    """Return each row's `document`, `source` and `size` in tokens (by default the word count, or 0 for null text)."""
    size = (
        word_count(null_to_empty())
        if token_count is None
        else F.coalesce(token_count.cast("long"), F.lit(0))
    )
    return materialize_to_parquet(
        docs.select(document_key(), "source", size.alias("size")), "sizes"
    )


def plan_curriculum(
    sizes: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_passes: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per row of `compute_document_sizes`.

    The result includes `doc_id`, `source_size`, the source's token `target`, sampled tokens (`taken`) and `positions`.

    `schedules` has one row per `source`, with `weights` as an array of non-negative numbers. The total token budget is
    `budget` times the corpus size. Tokens that a source can't supply within `max_passes` epochs are redistributed to
    the others. Documents are never split, so a source misses its target by at most half a document. A null source is
    treated like any other. Empty documents and sources without a schedule aren't sampled. Duplicate rows are sampled
    separately. Empty input produces no rows.
    """
    targets = _compute_source_targets(sizes, schedules, budget, max_passes)
    shuffled = sizes.withColumn("lot", F.xxhash64(F.lit(seed), "document"))
    cumsums = running_sum_in_blocks(
        shuffled,
        "reached",
        "size",
        partition_by=["source"],
        order_by=["lot", "document"],
    )
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(math.ceil(max_passes) - 1)),
        lambda epoch: epoch * F.col("source_size")
        + F.col("reached")
        - F.col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    plan = lookup_join(
        cumsums.withColumn("origin", F.struct("source")), targets, ["origin"]
    ).withColumn(
        "positions",
        F.transform(
            sampled_midpoints,
            lambda midpoint: _inverse_schedule_cdf(midpoint / F.col("target")),
        ),
    )
    return plan.select(
        extract_doc_id("document").alias("doc_id"),
        "size",
        "source_size",
        "target",
        F.expr("size * array_size(positions) AS taken"),
        "source",
        "positions",
        "document",
    )


def apply_curriculum(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row of `docs` per sample in the plan, range-partitioned and sorted by its `position`.

    Ties are broken by ascending id. Other columns pass through; an existing `position` column is replaced.
    """
    source_key = F.struct("source").alias("origin")
    draws = materialize_to_parquet(
        plan.select("document", source_key, F.explode("positions").alias("position")),
        "draws",
    )
    unique_docs = pack_rows(docs, source_key).dropDuplicates(["document", "origin"])
    sampled_docs = salted_join(draws, unique_docs, ["document", "origin"])
    return unpack_rows(
        sampled_docs.orderBy("position", "document", "origin"),
        position=F.col("position"),
    )


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_passes: float
) -> DataFrame:
    """Return each source's size, token target, weights and cumulative schedule integral at each weight (`areas`)."""
    if budget < 0 or max_passes <= 0:
        raise ValueError(
            "the budget must not be negative and max_passes must be positive"
        )
    validated_weights = """CASE WHEN size(weights) > 0 AND forall(weights, weight -> weight >= 0)
                      THEN CAST(IF(size(weights) = 1, weights || weights, weights) AS array<double>)
                      ELSE raise_error('a schedule needs weights, none of them null or negative') END"""
    areas = """aggregate(sequence(1, size(weights) - 1), array(0D),
                         (sums, at) -> array_append(sums, sums[at - 1] + (weights[at - 1] + weights[at]) / 2))"""
    sources = checkpoint(
        sizes.groupBy(F.struct("source").alias("origin"))
        .agg(F.sum("size").alias("source_size"))
        .join(
            schedules.selectExpr(
                "struct(source) AS origin", f"{validated_weights} AS weights"
            ),
            "origin",
            "left",
        )
        .withColumn("weights", F.expr("coalesce(weights, array(0D, 0D))"))
        .withColumn("areas", F.expr(areas))
    )
    weight = F.expr("element_at(areas, -1) / (size(areas) - 1)")
    capacity = float(max_passes) * F.col("source_size")

    # Water-filling: raise the level (tokens per unit of weight) until no more sources reach their capacity.
    level = 0.0
    while True:
        is_capped = capacity <= level * weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(capacity, level * weight))
        level = next_level


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Invert the schedule's CDF to get the training time at which a source reaches `fraction` of its target."""
    areas, weights = F.col("areas"), F.col("weights")
    target_area = fraction * F.element_at(areas, -1)

    def invert_segment(i: Column) -> Column:
        remaining_area = target_area - areas[i]
        start_weight = weights[i]
        slope = weights[i + 1] - weights[i]
        weight_at_target = F.sqrt(
            F.greatest(
                start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0)
            )
        )
        return (i + 2 * remaining_area / (start_weight + weight_at_target)) / (
            F.size(weights) - 1
        )

    return let(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, invert_segment
    )
