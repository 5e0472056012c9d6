"""Tests for the physical plan properties required to run at scale."""

import re
from contextlib import nullcontext
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.conftest import large_scale_plans
from tests.work import recorded_work
from tillwind.catalog import QUERIES
from tillwind.operators.running import running_sum
from tillwind.plans.customers.live_view import publish_live_view
from tillwind.plans.customers.star import Star
from tillwind.plans.customers.view import customer_360
from tillwind.sources.tables import read_table


@pytest.fixture
def data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan(spark, data, capsys):
    def explain_query(query):
        spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
        (QUERIES[query](spark, data) if isinstance(query, str) else query).explain()
        plan_text = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan_text
        )
        return plan_text

    return explain_query


def test_filters_and_projections_are_pushed_down(plan):
    baskets_plan = plan("large_baskets")
    assert (
        "GreaterThanOrEqual(sale_date,2021-12-01), LessThan(sale_date,2022-01-01)"
        in baskets_plan
    )
    assert (
        "ReadSchema: struct<sale_date:date,ticket_number:bigint,article:string>"
        in baskets_plan
    )
    assert "EqualTo(article,Traditional Baguette)" in plan("peak_hour")
    assert "Or(LessThanOrEqual(quantity,0),EqualTo(unit_price,0.00))" in plan(
        "audit_invalid_values"
    )


def test_top_n_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("top_articles_by_month"))


@pytest.mark.parametrize("query", ["forecast_revisions", "daily_city_weather"])
def test_response_body_is_parsed_once(plan, query):
    assert plan(query).count("from_json(") == 1


def test_weekly_rows_are_never_shuffled(spark, data, plan):
    for query in ("customer_week_history", customer_360(Star.read(spark, data))):
        post_explode_plan = plan(query).split("Generate explode")[0]
        assert "Exchange" not in post_explode_plan


@pytest.mark.usefixtures("at_scale")
def test_weekly_rows_are_not_shuffled_or_checkpointed_with_skewed_customer(
    spark, data, plan
):
    star = Star.read(spark, data)
    skewed_df = star.accounts.withColumn(
        "customer_id", F.expr("IF(sk_customer % 3 = 0, 1, customer_id)")
    )
    post_explode_plan, explode_node, _ = plan(
        customer_360(replace(star, accounts=skewed_df))
    ).partition("Generate explode")
    assert explode_node and "Window" in post_explode_plan
    assert not re.search("Exchange|Union|Join|Scan", post_explode_plan)


@pytest.mark.usefixtures("at_scale")
def test_live_view_does_not_shuffle_weekly_rows(spark, data, plan):
    assert (
        "Exchange"
        not in plan(publish_live_view(spark, data, view="planned")).split(
            "Generate explode"
        )[0]
    )


def test_running_sum_reshuffles_only_rows_with_hot_keys(spark, tmp_path):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id DIV 10) AS key"
    )
    with recorded_work(spark, tmp_path) as metrics:
        running_sum(
            skewed_df, "total", "id", partition_by=["key"], order_by=["id"]
        ).write.parquet(f"{tmp_path}/sums")
    assert 40_000 <= metrics.rows_shuffled < 41_000


def test_quality_audit_scans_input_once(spark, data_root, tmp_path):
    data = str(data_root / "sf0.01")
    with recorded_work(spark, tmp_path) as metrics:
        QUERIES["bakery_quality_audit"](spark, data).collect()
    assert metrics.rows_read < 1.5 * read_table(spark, data, "bakery_sales").count()


@pytest.mark.parametrize("hot", [False, True])
def test_refund_matching_shuffles_small_fraction_of_sales(
    spark, data_root, tmp_path, hot
):
    data = str(data_root / "sf0.1")
    with large_scale_plans(spark) if hot else nullcontext(), recorded_work(
        spark, tmp_path
    ) as metrics:
        QUERIES["refund_matching"](spark, data).collect()
    assert metrics.rows_shuffled < read_table(spark, data, "bakery_sales").count() / 8


@pytest.mark.parametrize(
    "query", ["order_attribution", "star_integrity_audit", "bakery_calendar_totals"]
)
def test_plan_contains_no_joins(plan, query):
    assert "Join" not in plan(query)
