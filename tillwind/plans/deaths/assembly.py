"""Fetch the death register and assemble a complete copy from overlapping, partial or failed pages.

Records have consecutive offsets starting at their page's offset, so gaps can be found from the page ranges alone.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.clock import utc_literal
from tillwind.operators.running import preceding_max, running_sum
from tillwind.operators.stack import constant_rows, union_by_name
from tillwind.plans.deaths.register import decode_pages
from tillwind.sinks.table import Table
from tillwind.sources.landing import land_responses, next_response_id
from tillwind.sources.services import Service
from tillwind.workspace import cached, checkpoint, run_concurrently

DEFAULT_PAGE_RECORDS = 100_000

_LOG = logging.getLogger(__name__)


class IncompleteRegisterError(RuntimeError):
    """Raised when the register has missing records or its end cannot be confirmed."""


def find_missing_ranges(page_ranges: DataFrame) -> DataFrame:
    """Return the `register_offset` and `span` of each gap between the half-open ranges [`page_offset`, `page_end`)."""
    non_empty_ranges = page_ranges.filter("page_end > page_offset").select(
        "page_offset", "page_end"
    )
    return (
        preceding_max(non_empty_ranges, "reached", "page_end", order_by=["page_offset"])
        .selectExpr(
            "coalesce(reached, 0) AS register_offset",
            "page_offset - coalesce(reached, 0) AS span",
        )
        .filter("span > 0")
    )


def build_page_requests(missing_ranges: DataFrame, page_records: int) -> DataFrame:
    """Return the `offset` and `limit` of each page request needed to cover the missing ranges."""
    offsets_sql = f"explode(sequence(register_offset, register_offset + span - 1, {page_records}L)) AS `offset`"
    return missing_ranges.selectExpr("*", offsets_sql).selectExpr(
        "`offset`",
        f"least({page_records}L, register_offset + span - `offset`) AS `limit`",
    )


def assemble_register(
    responses: DataFrame,
    output_dir: str,
    page_records: int = DEFAULT_PAGE_RECORDS,
    strict: bool = False,
) -> DataFrame:
    """Return one `held` row per fetched offset, taken from the latest page, and one `missing` row per gap.

    Overwrites four tables under `output_dir`: the deduplicated `records`, the `requests` needed to fill the gaps, a
    `quarantine` of invalid responses, and a `summary` showing whether the end of the register is confirmed. With
    `strict`, any gap fails the job before anything is written.
    """
    spark = responses.sparkSession
    tables = {
        name: Table(spark, f"{output_dir}/{name}")
        for name in ("records", "requests", "quarantine", "summary")
    }
    reason_sql = "CASE WHEN status != 'ok' THEN status WHEN page_offset >= 0 THEN NULL ELSE 'no_offset' END"
    decoded = decode_pages(responses).withColumn("reason", F.expr(reason_sql))
    with cached(
        decoded.withColumn("body", F.expr("IF(reason IS NULL, NULL, body)"))
    ) as classified:
        valid_pages = classified.filter("reason IS NULL")
        page_ranges = checkpoint(
            valid_pages.selectExpr(
                "* EXCEPT (records)", "page_offset + size(records) AS page_end"
            )
        )
        missing_ranges = find_missing_ranges(page_ranges)
        if strict and (gap := missing_ranges.first()):
            raise IncompleteRegisterError(
                f"{gap.span} records from offset {gap.register_offset} on are missing"
            )
        outputs = {
            "records": _latest_records_by_offset(valid_pages),
            "requests": build_page_requests(missing_ranges, page_records),
            "quarantine": classified.filter("reason IS NOT NULL").select(
                "response_id", "queried_at", "reason", "body"
            ),
            "summary": _summarize_coverage(page_ranges),
        }
        run_concurrently(
            spark, *[partial(tables[name].replace, df) for name, df in outputs.items()]
        )
    records = (
        tables["records"]
        .read()
        .selectExpr(
            "register_offset",
            "'held' AS status",
            "1L AS span",
            "* EXCEPT (register_offset)",
        )
    )
    return union_by_name(
        [records, missing_ranges.selectExpr("*", "'missing' AS status", "0L AS copies")]
    )


def pull_register(
    spark: SparkSession,
    service: Service,
    landing: str,
    run_time: datetime,
    page_records: int = DEFAULT_PAGE_RECORDS,
    pages_at_once: int = 4,
    attempts: int = 3,
) -> DataFrame:
    """Fetch and land the full register, sending `service` batches of parallel `offset=<n>&limit=<records>` requests.

    Each batch retries all gaps and requests the pages after the last record, using the largest page received so far
    as the page size. The pull completes when no gaps remain and a batch finds an empty page right after the last
    record and no records beyond it. After `attempts` consecutive batches with no new records, it raises
    `IncompleteRegisterError` and lands nothing. A successful pull also lands its failed pages for auditing.
    """
    batches, page_ranges, retry_requests = [], [], []
    end_offset = 0
    fetched_count = 0
    page_size = page_records
    batch_size = pages_at_once
    stalled_attempts = 0
    while True:
        next_requests = spark.range(batch_size).selectExpr(
            f"{end_offset} + id * {page_size} AS `offset`", f"{page_size}L AS `limit`"
        )
        requests = union_by_name([next_requests, *retry_requests]).selectExpr(
            f"{len(batches)} AS wave",
            "`offset` AS asked",
            "format_string('offset=%d&limit=%d', `offset`, `limit`) AS request",
        )
        batches.append(
            checkpoint(service(requests.select("request"))).join(requests, "request")
        )
        valid_pages = decode_pages(batches[-1]).filter(
            "status = 'ok' AND coalesce(page_offset, asked) = asked"
        )
        page_ranges.append(
            checkpoint(
                valid_pages.selectExpr(
                    "asked AS page_offset", "asked + size(records) AS page_end"
                )
            )
        )
        non_empty_ranges = union_by_name(page_ranges).filter("page_end > page_offset")
        max_page_end, max_page_size = non_empty_ranges.selectExpr(
            "coalesce(max(page_end), 0)", "max(page_end - page_offset)"
        ).first()
        missing_ranges = find_missing_ranges(non_empty_ranges)
        missing_count = missing_ranges.selectExpr("coalesce(sum(span), 0)").first()[0]
        if (
            max_page_end == end_offset
            and not missing_count
            and not page_ranges[-1].filter(f"page_offset = {end_offset}").isEmpty()
        ):
            break
        stalled_attempts = (
            0 if max_page_end - missing_count > fetched_count else stalled_attempts + 1
        )
        if stalled_attempts == attempts:
            first_missing_offset = missing_ranges.selectExpr(
                f"coalesce(min(register_offset), {end_offset})"
            ).first()[0]
            raise IncompleteRegisterError(
                f"the register gave no usable page at offset {first_missing_offset}"
            )
        batch_size = (
            2 * batch_size
            if max_page_end > end_offset + (batch_size - 1) * page_size
            else pages_at_once
        )
        end_offset = max_page_end
        fetched_count = max_page_end - missing_count
        page_size = min(page_records, max_page_size or page_records)
        retry_requests = [build_page_requests(missing_ranges, page_size)]

    first_id = next_response_id(spark, landing)
    pages = running_sum(
        union_by_name(batches), "number", "1", order_by=["wave", "asked"]
    ).select(
        F.expr(f"number + {first_id - 1} AS response_id"),
        utc_literal(run_time).alias("queried_at"),
        "request",
        "body",
        "error",
    )
    return land_responses(pages, landing, first_id)


def _latest_records_by_offset(pages: DataFrame) -> DataFrame:
    record_sql = """struct(response_id, record._id AS record_id, record.`Year/Année` AS year_text,
                       record.`Month/Mois` AS month_text, record.`Place/Lieu` AS place,
                       record.`Totals / Totaux` AS total)"""
    return (
        pages.selectExpr(
            "response_id",
            "queried_at",
            "page_offset",
            "posexplode(records) AS (index, record)",
        )
        .groupBy(F.expr("page_offset + index AS register_offset"))
        .agg(
            F.expr("count(*) AS copies"),
            F.expr(f"max_by({record_sql}, struct(queried_at, response_id)) AS winner"),
        )
        .select("register_offset", "copies", "winner.*")
    )


def _summarize_coverage(page_ranges: DataFrame) -> DataFrame:
    """Return the register's length and whether a partial last page, or an empty page right after it, confirms the end."""
    last_page = (
        page_ranges.filter("page_end > page_offset")
        .orderBy(F.desc("page_end"), F.desc("queried_at"), F.desc("response_id"))
        .selectExpr("page_end", "page_end - page_offset >= record_cap")
    )
    register_length, is_full = last_page.first() or (0, True)
    end_confirmed = (
        not is_full
        or not page_ranges.filter(f"page_offset = {register_length}").isEmpty()
    )
    if not end_confirmed:
        _LOG.warning(
            "the register may go on beyond offset %d: no empty page confirms its end",
            register_length,
        )
    return constant_rows(
        page_ranges.sparkSession,
        f"{register_length}L AS register_length",
        f"{end_confirmed} AS end_confirmed",
    )
