"""Tests for matching refunds against large numbers of sales. All sales rows are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, rows
from tests.odd_tables import write_table
from tests.work import recorded_work
from tillwind.catalog import QUERIES
from tillwind.operators import skew

START = datetime(2021, 7, 20)
PRICE = Decimal("1.50")


def run_refund_matching(spark, data_dir, line_items):
    records = [
        (ts, ts.date(), f"{ts:%X}", ticket, article, quantity, PRICE)
        for ts, ticket, article, quantity in line_items
    ]
    write_table(data_dir, "bakery_sales", records)
    return rows(
        QUERIES["refund_matching"](spark, str(data_dir)).select(
            "ticket_number", "sold_at", "sold_ticket"
        )
    )


def expected_refund_matches(line_items):
    for ts, ticket, article, quantity in line_items:
        if quantity < 0:
            candidates = [
                item[:2] for item in line_items if item[2:] == (article, -quantity)
            ]
            yield ticket, *max(
                (sale for sale in candidates if ts - timedelta(7) <= sale[0] <= ts),
                default=(None, None),
            )


@pytest.fixture
def small_tasks(spark):
    spark.conf.set("spark.tillwind.rowsPerTask", "500")
    yield
    spark.conf.unset("spark.tillwind.rowsPerTask")


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_parallelism_scales_with_sales_volume(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    sales = [
        (START + timedelta(seconds=n // 200), n, f"Roll {n % 200}", 1)
        for n in range(20_000)
    ]
    line_items = sales + [
        (START + timedelta(seconds=50), -n, f"Roll {n}", -1) for n in range(200)
    ]
    with recorded_work(spark, tmp_path) as metrics:
        actual = run_refund_matching(spark, tmp_path, line_items)
    assert_same_rows(actual, expected_refund_matches(line_items))
    assert metrics.most_rows_received < 1500


def test_matches_latest_sale_with_extreme_ticket_numbers_and_timestamps(
    spark, tmp_path
):
    rng, line_items = random.Random(3), []
    for start in (datetime(1601, 1, 1), datetime(1969, 12, 25), datetime(9999, 12, 1)):
        timestamps = [
            start + timedelta(microseconds=rng.randrange(14 * 86_400 * 10**6))
            for _ in range(60)
        ]
        line_items += [
            (
                rng.choice(timestamps),
                rng.choice([-(2**63), -1, 0, 2**63 - 1]),
                "Roll",
                1,
            )
            for _ in range(90)
        ]
        line_items += [
            (ts + timedelta(minutes=rng.choice([0, 5, 90])), 1, "Roll", -1)
            for ts in timestamps[:40]
        ]
    line_items += [(START, ticket % 50, "Roll", 1) for ticket in range(5000)] + [
        (START, 1, "Roll", -1)
    ]
    assert_same_rows(
        run_refund_matching(spark, tmp_path, line_items),
        expected_refund_matches(line_items),
    )
