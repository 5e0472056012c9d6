"""Test the customer-360 view and its incrementally refreshed table on data small enough to verify by hand."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_matches_sql, rows
from tests.odd_tables import create_df, generate_edge_case_tables, write_table
from tillwind.catalog import QUERIES
from tillwind.plain_sql import load_sql
from tillwind.plans.customers import live_view
from tillwind.plans.customers.refresh import ConversionWeeksTable
from tillwind.plans.customers.star import Star
from tillwind.plans.customers.view import customer_360, publish_customer_360
from tillwind.sources.tables import SCHEMAS
from tillwind.workspace import get_shared_folder

DAYS = {
    51: date(2023, 12, 18),
    52: date(2023, 12, 25),
    53: date(2023, 12, 31),
    54: date(2024, 1, 1),
}


@pytest.fixture
def star(spark):
    """Build a star schema for a synthetic customer who converts in week 51 (two-line order) and week 53."""
    tables = {
        "conversions": [
            (conversion_id, 1, 1, week, DAYS[week], "activation", "email", order_number)
            for conversion_id, week, order_number in [(1, 51, 100), (2, 53, 200)]
        ],
        "order_facts": [
            (
                order_number,
                1,
                1,
                week,
                DAYS[week],
                Decimal(price_paid),
                Decimal(0),
                Decimal(price_paid),
            )
            for order_number, week, price_paid in [
                (100, 51, 10),
                (100, 51, 20),
                (200, 53, 5),
                (300, 54, 7),
            ]
        ],
        "customer_dimension": [(1, 900, "Ada", "Example")],
        "product_dimension": [(1, "Box")],
        "date_dimension": [
            (week, day, f"2023-W{week}" if week < 54 else "2024-W01")
            for week, day in DAYS.items()
        ],
    }
    return Star(
        *[
            create_df(spark, table_rows, SCHEMAS[name])
            for name, table_rows in tables.items()
        ]
    )


def collect_metrics(view_df):
    columns = [
        "conversion_number",
        "week_counter",
        "conversion_cumulative_revenue",
        "lifetime_cumulative_revenue",
    ]
    return rows(view_df.select("order_week", "first_order_total_paid", *columns))


def test_first_order_lines_fan_out_weekly_rows_and_count_toward_totals(star):
    assert collect_metrics(customer_360(star)) == [
        ("2023-W51", 10, 1, 1, 30, 30),
        ("2023-W51", 20, 1, 1, 60, 60),
        ("2023-W52", 10, 1, 3, 60, 60),
        ("2023-W52", 20, 1, 3, 60, 60),
        ("2023-W53", 5, 3, 1, 5, 65),
    ]


def test_whole_orders_count_each_week_once(star):
    assert collect_metrics(customer_360(star, whole_orders=True)) == [
        ("2023-W51", 30, 1, 1, 30, 30),
        ("2023-W52", 30, 1, 2, 30, 30),
        ("2023-W53", 5, 2, 1, 5, 35),
    ]


def test_republishing_replaces_view(spark, star, tmp_path):
    def publish_and_get_last_week(closing_week):
        publish_customer_360(star, str(tmp_path), closing_week, namespace="trial")
        return spark.sql("SELECT max(order_week) FROM trial.customer360").first()[0]

    assert not spark.catalog.databaseExists("trial")
    assert publish_and_get_last_week(None) == "2024-W01"
    assert publish_and_get_last_week("2023-W52") == "2023-W52"
    assert spark.catalog.getTable("trial.customer360").tableType == "VIEW"


def test_published_view_does_not_depend_on_shared_folder(spark, odd_data):
    input_files = QUERIES["customer_360"](spark, odd_data).inputFiles()
    assert input_files and not any(
        get_shared_folder(spark).removeprefix("file:") in path for path in input_files
    )


def test_live_view_has_all_columns_and_reflects_appends_to_every_source(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_view, "CONVERSIONS_PER_BLOCK", 4)
    tables = generate_edge_case_tables()
    for name in live_view.TABLES:
        write_table(tmp_path, name, tables[name][1::2], "early.parquet")
    assert (
        live_view.publish_live_view(spark, str(tmp_path), view="followed").count() > 0
    )
    for name in live_view.TABLES:
        write_table(tmp_path, name, tables[name][::2], "late.parquet")
    assert_matches_sql(
        spark.sql("SELECT * FROM customer360.followed"),
        load_sql("customer_360"),
        str(tmp_path),
    )


def test_refresh_reassigns_weeks_to_late_conversion_and_recovers_interrupted_batch(
    star, tmp_path, stop_before
):
    def open_table():
        return ConversionWeeksTable(
            replace(star, conversions=None, orders=None), str(tmp_path)
        )

    def read_rows():
        return rows(
            open_table()
            .read()
            .select("conversion_id", "order_week", "conversion_cumulative_revenue")
        )

    early_batch = (
        star.conversions.filter("conversion_id = 1"),
        star.orders.filter("price_paid != 20"),
        "early",
    )
    late_batch = (
        star.conversions.filter("conversion_id = 2"),
        star.orders.filter("price_paid = 20"),
        "late",
    )
    open_table().refresh(*early_batch)
    with stop_before("conversion_weeks", 2):
        open_table().refresh(*late_batch)
    assert read_rows() == [
        (1, "2023-W51", 10),
        (1, "2023-W52", 10),
        (1, "2023-W53", 15),
    ]
    for batch in (late_batch, late_batch, early_batch):
        open_table().refresh(*batch)
    assert read_rows() == [(1, "2023-W51", 30), (1, "2023-W52", 30), (2, "2023-W53", 5)]
