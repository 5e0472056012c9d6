"""Ingest all external sources in a single run."""

import os
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from tillwind.operators.stack import union_by_name
from tillwind.plans.deaths.assembly import pull_register
from tillwind.plans.weather.polling import poll
from tillwind.plans.weather.readings import FEEDS
from tillwind.sources.services import HttpService, Service
from tillwind.sources.tables import table_path
from tillwind.workspace import run_concurrently

REGISTER = "deaths"

# Maps each source to the environment variable holding its URL template. The template includes any
# required API key and a `{request}` placeholder for the query string.
URL_VARIABLES = {
    source: f"TILLWIND_{source.upper()}_URL"
    for source in [*(feed.name for feed in FEEDS), REGISTER]
}


def live_services(env: Mapping[str, str] = os.environ) -> dict[str, Service]:
    """Create an HTTP service for each URL set in `env`. The library has no hardcoded URLs or API keys."""
    services = {
        source: HttpService(env[name])
        for source, name in URL_VARIABLES.items()
        if name in env
    }
    if not services:
        raise ValueError(
            f"no service is configured: set at least one of {', '.join(URL_VARIABLES.values())}"
        )
    return services


def pull_sources(
    locations: DataFrame,
    services: Mapping[str, Service],
    landing_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Poll the weather `services` for every location, fetch the full register, and land all responses.

    `landing_dir` serves as the data directory for the load and streaming jobs. Sources are pulled
    concurrently, and a failure in one does not stop the others from landing. Returns one row per
    `source` with the number of `responses` landed and the number that have a body (`answered`).
    """
    spark, run_time = locations.sparkSession, run_time or datetime.now(UTC)
    jobs = {feed.name: (partial(poll, locations), feed.responses) for feed in FEEDS}
    jobs[REGISTER] = (partial(pull_register, spark), "death_responses")

    def pull_source(source: str) -> DataFrame:
        job, table_name = jobs[source]
        landed = job(services[source], table_path(landing_dir, table_name), run_time)
        return landed.selectExpr(
            f"'{source}' AS source", "count(*) AS responses", "count(body) AS answered"
        )

    return union_by_name(
        run_concurrently(spark, *[partial(pull_source, source) for source in services])
    )
