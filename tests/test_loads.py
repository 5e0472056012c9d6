"""Tests for the weather and register loads: quarantine, strict mode, reruns and recovery from interruptions."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.compare import assert_matches_sql, rows
from tests.odd_tables import create_df, make_weather_reading
from tillwind.operators import series
from tillwind.plain_sql import load_sql
from tillwind.plans.weather import resume
from tillwind.plans.weather.loads import (
    ObservationTable,
    ingest_landed_files,
    load_feed,
)
from tillwind.plans.weather.observed import hourly_grid
from tillwind.plans.weather.readings import CURRENT, FORECAST, HISTORY
from tillwind.sinks.table import Table
from tillwind.sources.tables import WEATHER_RESPONSE_SCHEMA, read_table

POLL_TIME = datetime(2023, 11, 27, 23, 59, 50)


@pytest.fixture
def answers(spark):
    def make_responses(*responses):
        records = [
            (
                response_id,
                queried_at,
                "A1A1A1",
                None,
                None,
                None,
                None,
                json.dumps(body),
            )
            for response_id, queried_at, body in responses
        ]
        return create_df(spark, records, WEATHER_RESPONSE_SCHEMA)

    return make_responses


@pytest.fixture
def tables(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table"), Table(spark, f"{tmp_path}/quarantine")


def test_current_feed_uses_poll_date_and_appends_on_rerun(answers, tables):
    table, quarantine = tables
    responses_df = answers(
        (
            1,
            POLL_TIME,
            make_weather_reading(POLL_TIME + timedelta(seconds=20), 273.145),
        ),
        (2, POLL_TIME, {"cod": 500}),
    )
    for _ in range(2):
        load_feed(responses_df, CURRENT, table, quarantine)
    stored_df = table.read().select(
        "date", "time", "time_queried", "temperature", "rain_1h"
    )
    assert (
        rows(stored_df)
        == [(POLL_TIME.date(), "00:00:10", "23:59:50", Decimal("-0.01"), None)] * 2
    )
    assert rows(quarantine.read()) == [(2, POLL_TIME, 1, "dt", '{"cod": 500}')] * 2


def test_forecast_horizon_is_exclusive_and_keeps_past_hours(answers, tables):
    lead_times = [
        timedelta(hours=25),
        timedelta(hours=25, seconds=-1),
        timedelta(hours=-3),
    ]
    load_feed(
        answers(
            (
                1,
                POLL_TIME,
                {
                    "list": [
                        make_weather_reading(POLL_TIME + lead) for lead in lead_times
                    ]
                },
            )
        ),
        FORECAST,
        *tables,
        strict=True,
    )
    assert rows(tables[0].read().select("time")) == [("00:59:49",), ("20:59:50",)]


def test_quarantines_only_invalid_readings_and_stores_body_once(answers, tables):
    readings = [
        make_weather_reading(POLL_TIME, 273.155, _seal="x"),
        make_weather_reading(POLL_TIME, 1e9),
        make_weather_reading(POLL_TIME, dt=1_701_129_590_000),
        make_weather_reading(POLL_TIME, -99999999),
        make_weather_reading(POLL_TIME, visibility=10**12),
        make_weather_reading(POLL_TIME, 1e300, wind={}),
        make_weather_reading(POLL_TIME, 273.145),
    ]
    load_feed(
        answers((1, POLL_TIME, {"list": readings, "_seal": "x"})), HISTORY, *tables
    )
    assert rows(tables[0].read().select("temperature")) == [
        (Decimal("-0.01"),),
        (Decimal("0.01"),),
    ]
    assert rows(
        tables[1].read().selectExpr("position", "reason", "body IS NOT NULL")
    ) == [
        (2, "invalid main.temp", True),
        (3, "invalid dt", False),
        (4, "invalid main.temp", False),
        (5, "invalid visibility", False),
        (6, "wind.speed", False),
    ]


def test_hourly_grid_is_independent_of_chunk_size(spark, odd_data, monkeypatch):
    monkeypatch.setattr(series, "STEPS_PER_CHUNK", 7)
    grid_df = hourly_grid(read_table(spark, odd_data, "history_responses"))
    assert_matches_sql(grid_df, load_sql("weather_hourly_grid"), odd_data)


def test_merge_does_not_overwrite_newer_poll_with_older(spark, answers, tmp_path):
    observed_at = datetime(2023, 11, 27, 12)
    older_df = answers(
        (
            9,
            POLL_TIME,
            {
                "list": [
                    make_weather_reading(observed_at, 274.15, rain={"1h": 1}),
                    make_weather_reading(POLL_TIME, 270.15),
                ]
            },
        )
    )
    newer_df = answers(
        (
            1,
            POLL_TIME + timedelta(1),
            {
                "list": [
                    make_weather_reading(observed_at, 275.15),
                    make_weather_reading(observed_at, 276.15),
                ]
            },
        )
    )
    for batch_df in (older_df, newer_df, older_df):
        ObservationTable(spark, str(tmp_path)).merge(batch_df)
    stored_df = (
        ObservationTable(spark, str(tmp_path))
        .read()
        .select("response_id", "temperature", "rain_1h")
    )
    assert rows(stored_df) == [(1, 3, None), (9, -3, None)]


@pytest.mark.parametrize(
    "stopped_at", ["history_readings", "history_quarantine", "history_finished_polls"]
)
def test_interrupted_load_resumes_and_ingests_late_responses(
    spark, odd_data, tmp_path, stop_before, stopped_at
):
    history_df = read_table(spark, odd_data, "history_responses")

    def load(responses_df, max_polls=None):
        return resume.load_all_feeds(
            spark, {HISTORY: responses_df}, str(tmp_path), max_polls
        )

    assert load(history_df.filter("response_id % 4 > 0"), max_polls=1).count() == 1
    with stop_before(stopped_at, 2):
        load(history_df)
    expected_sql = (
        f"SELECT * FROM ({load_sql('weather_loads_resume')}) WHERE feed = 'history'"
    )
    assert_matches_sql(load(history_df), expected_sql, odd_data)
    rejects_sql = f"SELECT * EXCLUDE (feed) FROM ({load_sql('weather_rejects')}) WHERE feed = 'history'"
    quarantine_df = resume.FeedLoader(spark, str(tmp_path), HISTORY).quarantine.read()
    assert_matches_sql(
        quarantine_df.select("response_id", "position", "reason"), rejects_sql, odd_data
    )

    files_before = set(tmp_path.rglob("*"))
    load(history_df)
    assert set(tmp_path.rglob("*")) == files_before


def test_poll_backlog_is_loaded_in_batches(spark, odd_data, tmp_path, monkeypatch):
    monkeypatch.setattr(resume, "POLLS_PER_STEP", 2)
    report_df = resume.load_all_feeds(
        spark,
        {CURRENT: read_table(spark, odd_data, "current_responses")},
        str(tmp_path),
    )
    assert_matches_sql(
        report_df,
        f"SELECT * FROM ({load_sql('weather_loads_resume')}) WHERE feed = 'current'",
        odd_data,
    )
