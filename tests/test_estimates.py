"""Test that approximate queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import connect, rows
from tillwind.catalog import QUERIES
from tillwind.plain_sql import load_sql


@pytest.fixture(params=["sf0.1", "odd"])
def data(request, data_root, odd_data):
    return odd_data if request.param == "odd" else str(data_root / request.param)


def assert_close_counts(pairs):
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) and (exact or not estimate)
        for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)


def assert_close_quantiles(approx_rows, groups, probabilities):
    values_by_group = {(key1, key2): sorted(values) for key1, key2, values in groups}
    assert len(approx_rows) == len(values_by_group)
    for key1, key2, count, *estimates in approx_rows:
        values = values_by_group[key1, key2]
        assert count == len(values)
        assert estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (probability + 0.01) * count + 1
            assert bisect_right(values, estimate) >= (probability - 0.01) * count - 1


def test_approx_article_tickets(spark, data):
    exact_result = connect(data).sql(
        """SELECT article, period, count(*), count(DISTINCT ticket_number)
           FROM (SELECT *, unnest([strftime(sale_date, '%Y-%m'), 'all']) AS period FROM bakery_sales)
           WHERE article IS NOT NULL AND sale_date IS NOT NULL AND ticket_number IS NOT NULL
           GROUP BY ALL"""
    )
    ticket_counts = {row[:3]: row[3] for row in exact_result.fetchall()}
    approx_rows = rows(QUERIES["approx_article_tickets"](spark, data))
    assert len(approx_rows) == len(ticket_counts)
    assert_close_counts([(row[3], ticket_counts[row[:3]]) for row in approx_rows])


def test_approx_rolling_active_customers(spark, data):
    exact_rows = (
        connect(data)
        .sql(
            f"""SELECT now.year_week, coalesce(sum(lines) FILTER (spend.week = now.week), 0),
                   count(DISTINCT fk_customer) FILTER (spend.week = now.week),
                   count(DISTINCT fk_customer) FILTER (spend.week > now.week - 13),
                   count(DISTINCT fk_customer)
            FROM ({load_sql("numbered_weeks")}) AS now
            LEFT JOIN ({load_sql("weekly_spend")}) AS spend ON spend.week <= now.week
            GROUP BY ALL ORDER BY 1"""
        )
        .fetchall()
    )
    approx_rows = rows(QUERIES["approx_rolling_active_customers"](spark, data))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for column in (2, 3, 4):
        assert_close_counts(
            [
                (estimate[column], exact[column])
                for estimate, exact in zip(approx_rows, exact_rows, strict=True)
            ]
        )


def test_approx_ticket_value_quantiles(spark, data):
    groups = connect(data).sql(f"""SELECT year, month, list(value)
            FROM (SELECT year, month, ticket_number, sum(amount) AS value FROM ({load_sql("till_lines")}) GROUP BY ALL)
            WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL""")
    approx_rows = rows(QUERIES["approx_ticket_value_quantiles"](spark, data))
    assert_close_quantiles(approx_rows, groups.fetchall(), [0.5, 0.9, 0.99])


def test_approx_temperature_percentiles(spark, data):
    groups = connect(data).sql(
        f"""SELECT province, reading_time::DATE, list(temperature)
            FROM ({load_sql("loadable_readings")}) WHERE feed = 'history' GROUP BY ALL"""
    )
    approx_rows = rows(QUERIES["approx_temperature_percentiles"](spark, data))
    assert_close_quantiles(approx_rows, groups.fetchall(), [0.05, 0.5, 0.95])


def test_approx_heavy_customers(spark, data):
    exact_result = connect(data).sql(
        "SELECT fk_customer, count(*) FROM order_facts WHERE fk_customer NOT NULL GROUP BY 1"
    )
    line_counts = dict(exact_result.fetchall())
    total = sum(line_counts.values())
    approx_rows = rows(QUERIES["approx_heavy_customers"](spark, data))
    assert {
        customer for customer in line_counts if line_counts[customer] >= total / 200
    } <= {row[0] for row in approx_rows}
    for customer, estimate, reported_total in approx_rows:
        assert reported_total == total
        assert line_counts[customer] >= total / 400
        assert abs(estimate - line_counts[customer]) <= total / 1000
