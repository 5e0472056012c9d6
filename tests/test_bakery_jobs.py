"""Test the outputs and rerun behavior of the bakery jobs."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, rows
from tests.odd_tables import create_df
from tillwind.plans.bakery import audit, jobs, reports
from tillwind.sinks.export import read_with_positions
from tillwind.sinks.table import Table
from tillwind.sources.tables import SCHEMAS, read_table, table_path

NOON = datetime(2021, 7, 20, 12)
PRICE = Decimal("1.50")


@pytest.fixture
def sales(spark, odd_data):
    return read_table(spark, odd_data, "bakery_sales")


@pytest.fixture
def till(spark):
    def create_sales_df(*line_items):
        sales_rows = [
            (ts, ts.date(), f"{ts:%X}", ticket, article, quantity, PRICE)
            for ts, ticket, article, quantity in line_items
        ]
        return create_df(spark, sales_rows, SCHEMAS["bakery_sales"])

    return create_sales_df


def test_top_articles_keeps_ties_and_sorts_output(till):
    july_sales = [
        (NOON, 1, article, quantity)
        for article, quantity in zip("abcde", [1, 2, 2, 9, 9], strict=True)
    ]
    actual = reports.top_articles(
        till(*july_sales, (datetime(2021, 1, 1), 2, "f", None))
    ).collect()
    assert [(row.month, row.highest_quantity) for row in actual] == [
        (1, 1),
        (7, 1),
        (7, 1),
        (7, 3),
        (7, 3),
    ]
    assert [row.revenue for row in actual[:2]] == [None, 9 * PRICE]


def test_refund_matches_latest_sale_within_seven_days(till):
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    sales_df = till(
        (NOON, 1, "a", 2),
        (NOON, 2, "a", 2),
        (NOON + microsecond, 3, "a", 1),
        (NOON, 11, "a", -2),
        (NOON + week, 12, "a", -2),
        (NOON + week + microsecond, 13, "a", -2),
        (NOON, 14, "a", -1),
    )
    matched_df = audit.match_refunds(sales_df).select("ticket_number", "sold_ticket")
    assert rows(matched_df) == [(11, 2), (12, 2), (13, None), (14, None)]


def test_article_name_variants_map_to_most_frequent_spelling(till):
    names = [
        "Café Bun",
        "Café Bun",
        "café bun",
        " Café  Bun",
        "Cafe\u0301 Bun",
        "Cafe Bun",
        "Roll",
        None,
    ]
    variants_df = audit.find_article_name_variants(
        till(*[(NOON, 1, name, 1) for name in names])
    )
    assert set(rows(variants_df)) == {
        (variant, 1, "Café Bun") for variant in names[2:5]
    }


def test_report_rerun_overwrites_all_ten_outputs(spark, odd_data, empty_data, tmp_path):
    initial_counts = dict(
        rows(
            jobs.run_report(spark, table_path(odd_data, "bakery_sales"), str(tmp_path))
        )
    )
    assert len(initial_counts) == 10 and all(initial_counts.values())
    assert Table(spark, f"{tmp_path}/duplicates").read().columns == [
        *audit.LINE_COLUMNS,
        "copies",
    ]
    rerun_counts = dict(
        rows(
            jobs.run_report(
                spark, table_path(empty_data, "bakery_sales"), str(tmp_path)
            )
        )
    )
    assert rerun_counts == {
        **dict.fromkeys(initial_counts, 0),
        "quantity_profile": 1,
        "price_profile": 1,
    }


def test_audit_summary_matches_written_row_counts(spark, sales, tmp_path):
    summary = audit.run_audit(sales, str(tmp_path)).first()
    for finding in (
        "null_rows",
        "duplicate_groups",
        "non_positive_quantity_rows",
        "zero_price_rows",
    ):
        assert (
            Table(spark, f"{tmp_path}/{finding}").read().count() == summary[finding] > 0
        )


@pytest.mark.usefixtures("at_scale")
def test_export_is_globally_sorted_across_balanced_files(spark, sales, tmp_path):
    table = Table(spark, str(tmp_path))
    jobs.export_by_quantity(sales.repartition(6), table)
    parts = [
        pq.ParquetFile(path).read().to_pylist()
        for path in sorted(tmp_path.rglob("part-*"))
    ]
    exported_rows = [tuple(row.values()) for part in parts for row in part]
    quantities = [row[5] for row in exported_rows]
    assert quantities == sorted(
        quantities, key=lambda quantity: (quantity is None, -(quantity or 0))
    )
    assert Counter(exported_rows) == Counter(rows(sales))
    assert max(map(len, parts)) < quantities.count(1) / 3
    assert_same_rows(
        rows(read_with_positions(table)),
        [(position, *row) for position, row in enumerate(exported_rows, 1)],
    )


def test_published_and_quarantined_rows_reconcile_with_input(spark, sales, tmp_path):
    published_df = audit.publish_clean(sales, str(tmp_path))
    quarantined_df = Table(spark, f"{tmp_path}/quarantine").read()
    assert_same_rows(
        rows(published_df.drop("sale_month")) + rows(quarantined_df.drop("reason")),
        rows(sales),
    )
    assert {reason for (reason,) in rows(quarantined_df.select("reason"))} == {
        "duplicate",
        *audit.LINE_RULES,
    }
    assert list(tmp_path.glob("published/data/*/sale_month=2021-12"))

    assert rows(audit.publish_clean(published_df, str(tmp_path))) == rows(published_df)
    assert rows(spark.sql("SELECT * FROM bakery.clean_sales")) == rows(published_df)
    assert Table(spark, f"{tmp_path}/quarantine").read().isEmpty()


def test_monthly_sales_merge_is_idempotent_and_preserves_other_partitions(
    spark, till, tmp_path, stop_before
):
    def open_monthly_sales():
        return jobs.MonthlyArticleSales(spark, f"{tmp_path}/monthly")

    june_timestamp = datetime.combine(date(2021, 6, 30), NOON.time())
    open_monthly_sales().merge(
        till((june_timestamp, 1, "a", 1), (NOON, 2, "a", 2), (NOON, 2, None, 2)),
        "first",
    )
    june_dirs = open_monthly_sales().table.folders({"sale_month=2021-06"})
    late_df = till((NOON, 3, "a", 3), (NOON, 3, "a", 3), (NOON, 3, "b", None))
    with stop_before("monthly", 2):
        open_monthly_sales().merge(late_df, "late")
    assert rows(open_monthly_sales().read()) == [
        (2021, 6, "a", 1, 1, PRICE),
        (2021, 7, "a", 1, 2, 2 * PRICE),
    ]
    for _ in range(2):
        open_monthly_sales().merge(late_df, "late")
    assert rows(open_monthly_sales().read())[1:] == [
        (2021, 7, "a", 3, 8, 8 * PRICE),
        (2021, 7, "b", 1, 0, 0),
    ]
    assert open_monthly_sales().table.folders({"sale_month=2021-06"}) == june_dirs
