"""Tests for the streaming quality audit on batches for previously ingested dates. All sales rows are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal

from tests.compare import assert_matches_sql
from tests.odd_tables import write_table
from tests.work import recorded_work
from tillwind.operators import skew
from tillwind.plain_sql import load_sql
from tillwind.sinks.table import Table
from tillwind.streaming import bakery
from tillwind.streaming.jobs import STREAM_JOBS, start_job
from tillwind.streaming.runner import await_termination

JOB = STREAM_JOBS["quality_counters"]


def till_lines(tickets):
    timestamps = {
        ticket: datetime(2023, 1, 1) + timedelta(days=ticket % 59) for ticket in tickets
    }
    return [
        (ts, ts.date(), f"{ts:%X}", ticket, "Roll", 1, Decimal(1))
        for ticket, ts in timestamps.items()
    ]


def ingest_batch(spark, data_dir, sales_rows, batch_name):
    write_table(data_dir, "bakery_sales", sales_rows, f"{batch_name}.parquet")
    await_termination(start_job(JOB, spark, str(data_dir), f"{data_dir}/output"))


def assert_counters_match_sql(spark, data_dir):
    assert_matches_sql(
        JOB.result(spark, f"{data_dir}/output"),
        load_sql("stream_quality_counters"),
        str(data_dir),
    )


def test_new_tickets_do_not_scan_or_shuffle_existing_rows_for_same_dates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    ingest_batch(spark, tmp_path, till_lines(range(20_000)), "old")
    with recorded_work(spark, tmp_path) as metrics:
        ingest_batch(spark, tmp_path, till_lines(range(20_000, 20_300)), "new")
    assert_counters_match_sql(spark, tmp_path)
    assert metrics.rows_read < 3000 and metrics.rows_shuffled < 3000
    assert len(Table(spark, f"{tmp_path}/output/seen").folders()) == 4


def test_detects_late_duplicates_with_null_in_any_column(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bakery, "TICKET_RUNS", 2)
    complete_rows = till_lines(range(-20, 100))
    rows_with_nulls = [
        (*row[:column], None, *row[column + 1 :])
        for column, row in enumerate(complete_rows[:7])
    ]
    ingest_batch(
        spark, tmp_path, [*complete_rows[::2], *rows_with_nulls, (None,) * 7], "first"
    )
    ingest_batch(spark, tmp_path, complete_rows[10:61] + rows_with_nulls, "second")
    ingest_batch(spark, tmp_path, [rows_with_nulls[3], (None,) * 7], "without-tickets")
    assert_counters_match_sql(spark, tmp_path)
