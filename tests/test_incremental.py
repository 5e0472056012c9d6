"""Test that the cost of a small incremental batch is roughly independent of the target table size."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from json import dumps

import pytest

from tests.compare import rows
from tests.odd_tables import create_df, make_weather_reading, write_table
from tests.work import recorded_work
from tillwind.plans.customers.refresh import ConversionWeeksTable
from tillwind.plans.customers.star import Star
from tillwind.sources.tables import SCHEMAS
from tillwind.streaming.jobs import STREAM_JOBS, start_job
from tillwind.streaming.runner import await_termination

START, ONE = date(2023, 1, 2), Decimal(1)
DIMENSIONS = {
    "date_dimension": [
        (week, START + timedelta(weeks=week), f"2023-W{week + 1:02d}")
        for week in range(20)
    ],
    "product_dimension": [(1, "Box")],
    "customer_dimension": [
        (customer_id, customer_id, "Made", "Up") for customer_id in range(1000)
    ],
}


def generate_facts(entity_ids, weeks):
    """Generate synthetic rows for every fact table; more IDs produce more customers, orders and months."""
    tables = defaultdict(list)
    for entity_id in entity_ids:
        timestamp = datetime(2023, 1, 1) + timedelta(
            days=31 * (entity_id // 50), hours=entity_id % 20
        )
        for week in weeks:
            key = 100 * entity_id + week
            day = START + timedelta(weeks=week)
            response_metadata = (
                key,
                timestamp,
                f"P{entity_id}",
                None,
                None,
                f"City {entity_id % 50}",
                None,
            )
            tables["conversions"].append(
                (key, entity_id, 1, week, day, "activation", "email", 1000 * entity_id)
            )
            tables["order_facts"].append(
                (1000 * entity_id, entity_id, 1, week, day, ONE, ONE, ONE)
            )
            tables["bakery_sales"].append(
                (timestamp, timestamp.date(), f"{timestamp:%X}", key, "Roll", 1, ONE)
            )
            tables["current_responses"].append(
                (*response_metadata, dumps(make_weather_reading(timestamp)))
            )
            tables["forecast_responses"].append(
                (
                    *response_metadata,
                    dumps({"list": [make_weather_reading(timestamp, 290.0)]}),
                )
            )
    return tables


LATE_FACTS = generate_facts(range(20), [9])


def assert_work_bounded(small_table_metrics, large_table_metrics):
    assert (
        0 < large_table_metrics.rows_written <= 1.2 * small_table_metrics.rows_written
    )
    assert (
        large_table_metrics.rows_shuffled
        <= 1.2 * small_table_metrics.rows_shuffled + 50
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_week_totals",
        "customer_order_streaks",
        "conversion_orders",
        "quality_counters",
        "city_weather_windows",
        "forecast_misses",
    ],
)
def test_stream_batch_cost_is_bounded_when_table_grows_tenfold(spark, tmp_path, name):
    job = STREAM_JOBS[name]

    def write_inputs_and_start(data_dir, tables, file_name):
        for table in job.streams:
            write_table(data_dir, table, tables[table], file_name)
        return start_job(job, spark, str(data_dir), str(data_dir / "output"))

    data_dirs = {size: tmp_path / str(size) for size in (100, 1000)}
    run_metrics = []
    for data_dir in data_dirs.values():
        data_dir.mkdir()
        for table in job.at_rest:
            write_table(data_dir, table, DIMENSIONS[table])
    backfills = [
        write_inputs_and_start(
            data_dir, generate_facts(range(size), [0, 5, 15]), "old.parquet"
        )
        for size, data_dir in data_dirs.items()
    ]
    await_termination([query for queries in backfills for query in queries])
    for data_dir in data_dirs.values():
        with recorded_work(spark, tmp_path) as metrics:
            await_termination(
                write_inputs_and_start(data_dir, LATE_FACTS, "late.parquet")
            )
        run_metrics.append(metrics)
    assert_work_bounded(*run_metrics)
    if not job.keyed:
        assert run_metrics[1].rows_read <= 2 * run_metrics[0].rows_read


def test_refresh_cost_is_bounded_when_table_grows_tenfold(spark, tmp_path):
    def create_dfs(tables, *names):
        return [create_df(spark, tables[name], SCHEMAS[name]) for name in names]

    star = Star(
        None,
        None,
        *create_dfs(
            DIMENSIONS, "customer_dimension", "product_dimension", "date_dimension"
        ),
    )
    run_metrics = []
    for size in (100, 1000):
        table = ConversionWeeksTable(star, str(tmp_path / str(size)), buckets=4)
        table.refresh(
            *create_dfs(
                generate_facts(range(size), [0, 5, 15]), "conversions", "order_facts"
            ),
            "old",
        )
        with recorded_work(spark, tmp_path) as metrics:
            table.refresh(*create_dfs(LATE_FACTS, "conversions", "order_facts"), "late")
        run_metrics.append(metrics)
    assert_work_bounded(*run_metrics)
    assert run_metrics[1].rows_written == 20 * (2 + 2 * 6)


def test_refreshing_most_customers_shuffles_each_weekly_row_once(spark, tmp_path):
    def create_dfs(tables, *names):
        return [create_df(spark, tables[name], SCHEMAS[name]) for name in names]

    date_rows = [
        (week, START + timedelta(weeks=week), f"W{week:04d}") for week in range(1000)
    ]
    dates_df = create_df(spark, date_rows, SCHEMAS["date_dimension"])
    star = Star(
        None,
        None,
        *create_dfs(DIMENSIONS, "customer_dimension", "product_dimension"),
        dates_df,
    )
    table = ConversionWeeksTable(
        star, str(tmp_path / "output"), closing_week=None, buckets=2
    )
    table.refresh(
        *create_dfs(generate_facts(range(21), [0]), "conversions", "order_facts"), "old"
    )
    with recorded_work(spark, tmp_path) as metrics:
        table.refresh(
            *create_dfs(
                generate_facts(range(20), [9, 9]), "conversions", "order_facts"
            ),
            "late",
        )
        actual = rows(table.read().select("conversion_id", "order_week"))
    assert sorted(actual) == [
        (100 * customer_id + (9 if customer_id < 20 and week >= 9 else 0), week_label)
        for customer_id in range(21)
        for week, _, week_label in date_rows
    ]
    assert metrics.rows_shuffled < 1.2 * len(actual)
