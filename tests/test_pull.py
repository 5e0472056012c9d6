"""Tests for pulling from external services, with `file:` URLs and local functions in place of network calls.

All addresses, keys and responses are synthetic.
"""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.compare import rows
from tests.odd_tables import create_df, make_weather_reading
from tillwind.catalog import QUERIES
from tillwind.plans.deaths.assembly import IncompleteRegisterError, assemble_register
from tillwind.plans.pull import live_services, pull_sources
from tillwind.sinks.table import Table
from tillwind.sources.tables import LOCATION_SCHEMA

RUN_TIME = datetime(2023, 11, 27, 6)


@pytest.fixture
def locations(spark):
    positions = [
        ("A", "-0.1", "46.4"),
        ("B", "-0.1", "46.4"),
        ("C", 0, "0.0000001"),
        ("D", 2, 2),
        ("E", 3, 3),
    ]
    records = [
        (code, Decimal(lon), Decimal(lat), None, None) for code, lon, lat in positions
    ]
    return create_df(
        spark, [*records, ("F", None, Decimal(1), None, None)], LOCATION_SCHEMA
    )


def test_assemble_register_reports_missing_ranges_and_whether_end_is_known(
    spark, tmp_path
):
    def make_pages(*page_ranges):
        results = [
            {"offset": offset, "limit": 2, "records": [{}] * size}
            for offset, size in page_ranges
        ]
        responses = [
            (response_id, RUN_TIME, json.dumps({"result": result}))
            for response_id, result in enumerate(results)
        ]
        return create_df(
            spark,
            responses,
            "response_id bigint, queried_at timestamp_ntz, body string",
        )

    def read_output(name):
        return Table(spark, f"{tmp_path}/{name}").read()

    with pytest.raises(IncompleteRegisterError, match="1 records from offset 0"):
        assemble_register(make_pages((1, 2)), str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
    assemble_register(
        make_pages((1, 2), (10, 2), (None, 1), (13, 0)), str(tmp_path), page_records=5
    )
    assert rows(read_output("requests")) == [(0, 1), (3, 5), (8, 2)]
    assert rows(read_output("quarantine").select("response_id", "reason")) == [
        (2, "no_offset")
    ]
    assert rows(read_output("summary")) == [(12, False)]
    assemble_register(make_pages((0, 2), (2, 0)), str(tmp_path), strict=True)
    assert (rows(read_output("summary")), read_output("records").count()) == (
        [(2, True)],
        2,
    )


def test_pulled_responses_are_loadable_and_source_failures_are_isolated(
    spark, locations, tmp_path
):
    (tmp_path / "lat=46.4000000&lon=-0.1000000").write_text(
        json.dumps(make_weather_reading(RUN_TIME))
    )
    url = f"file://{tmp_path}/{{request}}"
    services = live_services({"TILLWIND_CURRENT_URL": url, "TILLWIND_DEATHS_URL": url})
    landing_dir = f"{tmp_path}/landing"
    with pytest.raises(RuntimeError, match="no usable page"):
        pull_sources(locations, services, landing_dir, RUN_TIME)

    (tmp_path / "offset=0&limit=100000").write_text('{"result": {"records": []}}')
    assert rows(pull_sources(locations, services, landing_dir)) == [
        ("current", 6, 2),
        ("deaths", 4, 1),
    ]
    ids_df = spark.read.parquet(f"{landing_dir}/current_responses.parquet").select(
        "response_id"
    )
    assert sorted(response_id for (response_id,) in rows(ids_df)) == list(range(1, 13))
    assert QUERIES["current_weather_load"](spark, landing_dir).count() == 4


def test_live_services_raises_when_no_url_is_configured():
    with pytest.raises(ValueError, match="TILLWIND_CURRENT_URL"):
        live_services({})
