"""Tests for curriculum targets, positions and ordering."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import rows
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    rows_with_invalid_ids,
    with_conflicting_columns,
)
from tests.odd_tables import create_df
from tillwind.llm.curriculum import (
    apply_curriculum,
    compute_document_sizes,
    plan_curriculum,
)
from tillwind.llm.queries import plan_data_mix
from tillwind.workspace import checkpoint


def compute_capped_targets(sizes, weights, budget):
    """Allocate the budget by weight, iteratively capping sources at twice their size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.mark.usefixtures("at_scale")
def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(8)
    counts = {"": 2, "B": 300, "a": 40, "b": 25, "empty": 0, "é": 90, None: 120}
    doc_specs = [
        (source, rng.randint(1, 40))
        for source, count in counts.items()
        for _ in range(count)
    ] + [("empty", 0)]
    docs = create_documents_df(
        spark,
        [
            (i, generate_text(rng, size), source)
            for i, (source, size) in enumerate(doc_specs)
        ],
    )
    sizes = {
        source: sum(size for name, size in doc_specs if name == source)
        for source in counts
    }
    targets = compute_capped_targets(
        sizes,
        dict(zip(counts, [3, 1, 2, 3, 1, 2, 3], strict=True)),
        1.5 * sum(sizes.values()),
    )

    plan = rows(plan_data_mix(docs))
    sampled_words = Counter()
    for doc_id, size, source_size, target, num_words, source, *_ in plan:
        assert (source, size) == doc_specs[doc_id] and num_words in (0, size, 2 * size)
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        sampled_words[source] += num_words
    assert all(
        abs(sampled_words[source] - target) <= 20 for source, target in targets.items()
    )
    assert rows(plan_data_mix(docs.repartition(5))) == plan


def test_cumulative_tokens_follow_integrated_schedule(spark):
    schedules = {
        "steady": [1.0],
        "rising": [0.0, 2.0],
        "late": [0.0, 0.0, 4.0],
        "paused": [3.0, 0.0, 0.0, 3.0],
    }
    sources = [*schedules, "unscheduled"]
    docs = create_documents_df(
        spark, [(i, f"word {i}", sources[i % 5]) for i in range(1000)]
    )
    schedules_df = create_df(
        spark, list(schedules.items()), "source string, weights array<double>"
    )
    plan = plan_curriculum(compute_document_sizes(docs), schedules_df)
    mix = apply_curriculum(docs, plan).toPandas()
    assert mix.position.is_monotonic_increasing and set(mix.source) == set(schedules)
    times = np.linspace(0, 1, 6001)
    for source, weights in schedules.items():
        cum_weights = np.cumsum(
            np.interp(times, np.linspace(0, 1, len(weights)), weights)
        )
        source_rows = mix[mix.source == source]
        assert (
            np.abs(
                np.searchsorted(source_rows.position, times)
                - 250 * cum_weights / cum_weights[-1]
            ).max()
            < 0.7
        )
        assert source_rows.doc_id[:200].is_unique


def test_edge_case_rows_are_emitted_once_per_planned_position(spark):
    docs = with_conflicting_columns(create_documents_df(spark, rows_with_invalid_ids()))
    plan = checkpoint(plan_data_mix(docs))
    mix = apply_curriculum(docs, plan)
    assert plan.count() == len(rows_with_invalid_ids()) and mix.columns == docs.columns
    expected = plan.selectExpr("doc_id", "source", "explode(positions)")
    assert rows(mix.select("doc_id", "source", "position")) == rows(expected)


def test_rejects_negative_weights(spark):
    schedules = create_df(
        spark, [("web", [1.0, -1.0])], "source string, weights array<double>"
    )
    with pytest.raises(Exception, match="a schedule needs weights"):
        plan_curriculum(
            compute_document_sizes(create_documents_df(spark, [(1, "word")])), schedules
        )
