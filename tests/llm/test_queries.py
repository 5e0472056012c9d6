"""Test corpus queries against reference SQL on sample, edge-case and empty tables, including invalid IDs."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from functools import cache

import pytest

from tests.compare import assert_matches_sql, connect, rows
from tests.conftest import large_scale_plans
from tests.llm.corpora import edge_case_rows, write_corpus
from tests.work import recorded_work
from tillwind.llm import queries
from tillwind.llm.corpus import read_corpus_table
from tillwind.plain_sql import load_sql
from tillwind.workspace import checkpoint

# Maps each query to the reference SQL for its leading columns, if any.
REFERENCE_SQL_NAMES = {
    "ngram_jaccard_join": "ngram_jaccard_join",
    "line_dedup": "line_dedup",
    "exact_dedup": "exact_dedup",
    "license_scan": "license_mentions",
    "quality_rules": "text_measures",
    "curriculum_mix": None,
    "balanced_shards": None,
    "toxicity_chain": None,
    "pii_pseudonyms": None,
    "sentencepiece_samples": None,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    """Return a function that checks all selected queries on a dataset, concurrently as they are latency-bound."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_corpus_query"
    ]

    def check_query(data_dir, name):
        result_df = checkpoint(getattr(queries, name)(spark, data_dir))
        assert rows(result_df.select("doc_id")) == rows(
            read_corpus_table(spark, data_dir).select("doc_id")
        )
        if REFERENCE_SQL_NAMES[name]:
            sql = load_sql(REFERENCE_SQL_NAMES[name])
            assert_matches_sql(
                result_df.select(
                    result_df.columns[: len(connect(data_dir).sql(sql).columns)]
                ),
                sql,
                data_dir,
            )

    @cache
    def run_checks(dataset):
        data_dir = str(data_root / "sf0.01")
        if dataset != "sample":
            data_dir = write_corpus(
                spark,
                tmp_path_factory.mktemp(dataset),
                edge_case_rows() if dataset == "awkward" else [],
            )
        with (
            large_scale_plans(spark) if dataset == "awkward" else nullcontext()
        ), ThreadPoolExecutor(6) as pool:
            query_names = [
                case["name"] for case in selected_cases if case["tables"] == dataset
            ]
            return {
                name: pool.submit(check_query, data_dir, name) for name in query_names
            }

    return run_checks


@pytest.mark.parametrize("name", REFERENCE_SQL_NAMES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_corpus_query(outcomes, tables, name):
    outcomes(tables)[name].result()


def test_builtin_operators_avoid_python_udfs_and_cross_joins(
    spark, data_root, tmp_path
):
    def run_query(query):
        query(spark, str(data_root / "sf0.001")).write.format("noop").mode(
            "append"
        ).save()

    with recorded_work(spark, tmp_path) as metrics, ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                run_query,
                [
                    queries.line_dedup,
                    queries.license_scan,
                    queries.pii_pseudonyms,
                    queries.quality_rules,
                ],
            )
        )
    assert metrics.operators and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(metrics.operators)
    )
