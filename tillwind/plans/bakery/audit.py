"""Data-quality audit of sales line items, and the jobs that act on its findings."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwind.functions.amounts import sum_or_zero
from tillwind.functions.clock import hour_of_day
from tillwind.operators import quality
from tillwind.operators.ranking import deduplicate_by_key
from tillwind.operators.running import preceding_max, running_sum
from tillwind.operators.series import steps
from tillwind.operators.skew import find_hot_keys, lookup_join, salted_join
from tillwind.operators.stack import union_by_name
from tillwind.session import num_partitions_for_rows
from tillwind.sinks.table import Partitioning, Table
from tillwind.sinks.views import publish_view
from tillwind.workspace import (
    cached,
    checkpoint,
    run_concurrently,
    materialize_to_parquet,
)

LINE_COLUMNS = [
    "sale_datetime",
    "sale_date",
    "sale_time",
    "ticket_number",
    "article",
    "quantity",
    "unit_price",
]

VALUE_RULES = {"non_positive_quantity": "quantity <= 0", "zero_price": "unit_price = 0"}
LINE_RULES = {"null": quality.any_null(LINE_COLUMNS), **VALUE_RULES}

BY_SALE_MONTH = Partitioning("sale_month", "date_format(sale_date, 'yyyy-MM')")

# Columns that must match between a refund and its original sale.
_REFUND_JOIN_KEYS = ["article", "unit_price", "units"]
_HOUR_BIT = "shiftleft(1, hour(sale_datetime))"
_DAY = "unix_date(CAST(sale_datetime AS DATE))"
_DAYS_PER_PERIOD = 32

# Encode a sale's timestamp and ticket as one order-preserving number, and decode it again. Spark uses
# hash aggregation for the max of a number, but sorts all rows for the max of a struct.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROS = f"(sale_datetime - {_EPOCH}) DIV INTERVAL 1 MICROSECOND"
_ENCODED_SALE_KEY = (
    f"CAST({_MICROS} AS DECIMAL(19, 0)) * {2**64} + ticket_number + {2**63}"
)
_DECODED_SALE_COLUMNS = [
    f"{_EPOCH} + INTERVAL 1 MICROSECOND * ((number - pmod(number, {2**64})) DIV {2**64}) AS sale_datetime",
    f"CAST(pmod(number, {2**64}) - {2**63} AS BIGINT) AS ticket_number",
]


class AuditFindings:
    """Audit results computed in one pass over the line items.

    Invalid and duplicate rows are kept with their counts; the rest are aggregated to a count per quantity and price.
    """

    def __init__(self, sales: DataFrame):
        has_violation = " OR ".join(["copies > 1", *LINE_RULES.values()])
        flagged_line = F.expr(
            f"IF({has_violation}, struct({', '.join(LINE_COLUMNS)}), NULL) AS line"
        )
        grouped = quality.collapse_duplicates(sales.select(*LINE_COLUMNS)).groupBy(
            flagged_line, "quantity", "unit_price"
        )
        self._counted = checkpoint(grouped.agg(F.expr("sum(copies) AS copies")))
        self._offending = self._counted.filter("line IS NOT NULL").select(
            "line.*", "copies"
        )

    def lines(self, rule: str) -> DataFrame:
        """Return the line items that violate the given rule in `LINE_RULES`, including duplicates."""
        return quality.expand_duplicates(self._offending.filter(LINE_RULES[rule]))

    def duplicate_groups(self) -> DataFrame:
        """Return each duplicated line item with its count in `copies`."""
        return self._offending.filter("copies > 1")

    def profile(self, column: str) -> DataFrame:
        """Return the mean, maximum and minimum of `quantity` or `unit_price`."""
        return self._counted.agg(*quality.value_profile(column))

    def summary(self) -> DataFrame:
        """Return one row with both column profiles and the count of each finding."""
        has_null = quality.any_null([f"line.{column}" for column in LINE_COLUMNS])
        return self._counted.agg(
            sum_or_zero("copies").alias("total_rows"),
            sum_or_zero(f"IF(line IS NOT NULL AND {has_null}, copies, 0)").alias(
                "null_rows"
            ),
            F.expr("count_if(line IS NOT NULL AND copies > 1) AS duplicate_groups"),
            *quality.value_profile("quantity"),
            *quality.value_profile("unit_price"),
            *[
                sum_or_zero(f"IF({condition}, copies, 0)").alias(f"{rule}_rows")
                for rule, condition in VALUE_RULES.items()
            ],
        )


def run_audit(sales: DataFrame, output: str) -> DataFrame:
    """Write the rows that fail each check under `output` and return a one-row audit summary.

    The tables are `null_rows`, `non_positive_quantity_rows`, `zero_price_rows` and `duplicate_groups`.
    """
    spark = sales.sparkSession
    findings = AuditFindings(sales)
    results = {f"{rule}_rows": findings.lines(rule) for rule in LINE_RULES}
    results["duplicate_groups"] = findings.duplicate_groups()
    run_concurrently(
        spark,
        *[
            partial(Table(spark, f"{output}/{name}").replace, df)
            for name, df in results.items()
        ],
    )
    return findings.summary()


def publish_clean(
    sales: DataFrame, output: str, namespace: str = "bakery", view: str = "clean_sales"
) -> DataFrame:
    """Overwrite `published` with deduplicated valid rows, and `quarantine` with all other rows and a reason.

    Every input row ends up in exactly one of the two tables. The valid rows are returned through the
    view `namespace.view`, which can also be queried with SQL.
    """
    spark = sales.sparkSession
    published = Table(spark, f"{output}/published", BY_SALE_MONTH)
    quarantine = Table(spark, f"{output}/quarantine")
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{rule}'" for rule, condition in LINE_RULES.items()
    )
    classified = quality.collapse_duplicates(sales.select(*LINE_COLUMNS)).withColumn(
        "fault", F.expr(f"CASE {when_clauses} END")
    )
    with cached(classified):
        valid_rows = classified.filter("fault IS NULL").select(*LINE_COLUMNS)
        rejected_rows = classified.selectExpr(
            *LINE_COLUMNS,
            "coalesce(fault, 'duplicate') AS reason",
            "copies - IF(fault IS NULL, 1, 0) AS copies",
        )
        run_concurrently(
            spark,
            lambda: published.replace(published.clustered(valid_rows)),
            lambda: quarantine.replace(quality.expand_duplicates(rejected_rows)),
        )
    return publish_view(published, namespace, view)


def match_refunds(sales: DataFrame, within_days: int = 7) -> DataFrame:
    """Match each refund to the latest sale of the same article, price and quantity in the preceding `within_days` days.

    This is an as-of join: candidate sales are unioned with the refunds and scanned in time order,
    so the work stays linear even for an article that accounts for a third of all rows.
    """
    line_cols = ["ticket_number", "sale_datetime", "article", "quantity", "unit_price"]
    line_items = sales.selectExpr(*line_cols, "abs(CAST(quantity AS BIGINT)) AS units")
    spark = sales.sparkSession
    refunds = checkpoint(line_items.filter("quantity < 0"))
    refund_keys = refunds.select(*_REFUND_JOIN_KEYS, "sale_datetime").dropna()
    lookback_days, hot_keys, row_count = run_concurrently(
        spark,
        partial(_build_lookback_days, refund_keys, within_days),
        partial(find_hot_keys, refunds, _REFUND_JOIN_KEYS),
        sales.count,
    )
    candidates = _find_candidate_sales(
        line_items.filter("quantity > 0").dropna(),
        refund_keys,
        lookback_days,
        num_partitions_for_rows(spark, row_count),
    )
    with_prior_sale = preceding_max(
        union_by_name([checkpoint(candidates) if hot_keys else candidates, refunds]),
        "sale",
        "sold",
        partition_by=_REFUND_JOIN_KEYS,
        order_by=["sale_datetime", F.isnull("sold")],
        hot=hot_keys,
    )
    is_recent = f"sale.sale_datetime >= sale_datetime - INTERVAL {within_days} DAYS"
    return with_prior_sale.filter("quantity < 0").selectExpr(
        *line_cols,
        f"IF({is_recent}, sale.sale_datetime, NULL) AS sold_at",
        f"IF({is_recent}, sale.ticket_number, NULL) AS sold_ticket",
    )


def _build_lookback_days(refunds: DataFrame, within_days: int) -> DataFrame:
    """Map each day in a refund's lookback window to a bitmask of its refund hours, per join key and `period`.

    The result size is bounded by the price list and the calendar, regardless of the number of refunds.
    """
    return checkpoint(
        refunds.groupBy(*_REFUND_JOIN_KEYS, F.expr(f"{_DAY} AS refund_day"))
        .agg(F.expr(f"bit_or({_HOUR_BIT}) AS hours"))
        .repartition(*_REFUND_JOIN_KEYS)
        .withColumn("back", steps(0, within_days))
        .groupBy(*_REFUND_JOIN_KEYS, *_period_and_day("refund_day - back"))
        .agg(F.expr("bit_or(IF(back = 0, hours, 0)) AS refund_hours"))
        .groupBy(*_REFUND_JOIN_KEYS, "period")
        .agg(
            F.expr("map_from_entries(collect_list(struct(day, refund_hours))) AS days")
        )
    )


def _period_and_day(day_sql: str) -> list[Column]:
    return [
        F.expr(f"floor(({day_sql}) / {_DAYS_PER_PERIOD}) AS period"),
        F.expr(f"pmod({day_sql}, {_DAYS_PER_PERIOD}) AS day"),
    ]


def _find_candidate_sales(
    sales: DataFrame, refunds: DataFrame, lookback_days: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the last sale per join key before each refund, hour with refunds or midnight on the lookback days."""
    lookback_sales = lookup_join(
        sales.select("*", *_period_and_day(_DAY)),
        lookback_days,
        [*_REFUND_JOIN_KEYS, "period"],
        tasks=num_partitions,
    ).withColumn("refund_hours", F.expr("days[day]"))
    latest_outside_refund_hours = (
        lookback_sales.filter(f"refund_hours & {_HOUR_BIT} = 0")
        .groupBy(
            *_REFUND_JOIN_KEYS,
            "period",
            "day",
            F.expr(f"bit_count(refund_hours & ({_HOUR_BIT} - 1))"),
        )
        .agg(F.expr(f"max({_ENCODED_SALE_KEY}) AS number"))
        .selectExpr(*_REFUND_JOIN_KEYS, *_DECODED_SALE_COLUMNS)
    )
    refund_hour_sales = lookback_sales.filter(
        f"refund_hours & {_HOUR_BIT} != 0"
    ).select(*latest_outside_refund_hours.columns)
    return union_by_name(
        [
            latest_outside_refund_hours,
            _latest_sales_before_refunds(refund_hour_sales, refunds),
        ]
    ).selectExpr(
        *_REFUND_JOIN_KEYS,
        "sale_datetime",
        "struct(sale_datetime, ticket_number) AS sold",
    )


def _latest_sales_before_refunds(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return the last sales before a matching refund or the end of the hour. Partition count scales with the sales."""
    partition_cols = ["hour", *_REFUND_JOIN_KEYS]
    hour = F.expr(f"24L * {_DAY} + hour(sale_datetime) AS hour")
    staged_sales = materialize_to_parquet(
        sales.select("*", hour), "sales-among-refunds"
    )
    refunds = refunds.select("*", hour)
    hot_keys, row_count = run_concurrently(
        sales.sparkSession,
        partial(find_hot_keys, staged_sales, partition_cols),
        staged_sales.count,
    )
    if hot_keys:
        staged_sales = hot_keys.scatter(staged_sales, "salt")
        refunds = hot_keys.replicate(refunds, "salt")
        partition_cols = [*partition_cols, "salt"]
    window = Window.partitionBy(*partition_cols).orderBy(
        "sale_datetime", F.asc_nulls_last("ticket_number")
    )
    return (
        union_by_name([staged_sales, refunds])
        .repartition(
            num_partitions_for_rows(sales.sparkSession, row_count), *partition_cols
        )
        .withColumn("next_ticket", F.lead("ticket_number").over(window))
        .filter("ticket_number IS NOT NULL AND next_ticket IS NULL")
        .select(*sales.columns)
    )


def find_quantity_outliers(sales: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return line items whose quantity is more than `iqr_multiplier` interquartile ranges above their article's Q3.

    Quartiles are exact and are computed from each article's quantity histogram rather than its raw rows.
    """
    valid_sales = sales.filter("article IS NOT NULL AND quantity > 0")
    histogram = checkpoint(
        valid_sales.groupBy("article", "quantity").agg(F.expr("count(*) AS lines"))
    )
    hot_keys = find_hot_keys(histogram, ["article"])
    cumulative_counts = running_sum(
        histogram,
        "reached",
        "lines",
        partition_by=["article"],
        order_by=["quantity"],
        hot=hot_keys,
    )
    article_counts = histogram.groupBy("article").agg(F.expr("sum(lines) AS size"))
    upper_fences = (
        salted_join(cumulative_counts, article_counts, ["article"], hot=hot_keys)
        .groupBy("article")
        .agg(
            F.expr(
                "min(CAST(quantity AS BIGINT)) FILTER (WHERE 4 * reached >= size) AS q1"
            ),
            F.expr(
                "min(CAST(quantity AS BIGINT)) FILTER (WHERE 4 * reached >= 3 * size) AS q3"
            ),
        )
        .selectExpr(
            "article", f"q3 + {iqr_multiplier} * greatest(q3 - q1, 1) AS upper_fence"
        )
    )
    # Most rows fall below the lowest possible fence, so filter them out at the scan.
    candidates = valid_sales.filter(f"quantity > {1 + iqr_multiplier}")
    outliers = lookup_join(candidates, checkpoint(upper_fences), ["article"]).filter(
        "quantity > upper_fence"
    )
    return outliers.select(*LINE_COLUMNS, "upper_fence")


def find_price_outliers(sales: DataFrame, factor: int = 10) -> DataFrame:
    """Return line items priced at least `factor` times above or below their article's monthly `usual_price`.

    The usual price is the mode, with ties going to the lowest price. A misplaced decimal point passes
    all other checks and distorts revenue more than any of their findings.
    """
    group_cols = ["article", "month"]
    priced_sales = sales.filter("unit_price > 0").withColumn(
        "month", F.trunc("sale_date", "month")
    )
    price_counts = checkpoint(
        priced_sales.groupBy(*group_cols, "unit_price").agg(F.expr("count(*) AS lines"))
    )
    modal_prices = deduplicate_by_key(
        price_counts, group_cols, ["lines", "-unit_price"]
    ).selectExpr(*group_cols, "unit_price AS usual_price")
    is_outlier = (
        f"unit_price >= usual_price * {factor} OR unit_price * {factor} <= usual_price"
    )
    outlier_prices = checkpoint(
        price_counts.join(modal_prices, group_cols).filter(is_outlier)
    )
    return lookup_join(
        priced_sales, outlier_prices, [*group_cols, "unit_price"]
    ).select(*LINE_COLUMNS, "usual_price")


def compute_clock_drift(sales: DataFrame) -> DataFrame:
    """Count line items by sale date and non-zero drift, in seconds, of their timestamp from their date and time."""
    recorded_at = F.expr("try_cast(concat(sale_date, ' ', sale_time) AS TIMESTAMP_NTZ)")
    return (
        sales.filter(hour_of_day("sale_time").isNotNull())
        .select(
            "sale_date",
            (F.col("sale_datetime") - recorded_at)
            .cast("bigint")
            .alias("drift_seconds"),
        )
        .filter("drift_seconds != 0")
        .groupBy("sale_date", "drift_seconds")
        .agg(F.expr("count(*) AS lines"))
    )


def find_article_name_variants(sales: DataFrame) -> DataFrame:
    """Return article names that differ from a more frequent `usual_spelling` only in case, spaces or Unicode form.

    The reports compare names exactly, so such variants split an article's sales.
    """
    name_window = Window.partitionBy(
        F.expr("collate(replace(article, ' ', ''), 'UNICODE_CI')")
    )
    return (
        sales.filter("article IS NOT NULL")
        .groupBy("article")
        .agg(F.expr("count(*) AS lines"))
        .withColumn(
            "usual_spelling",
            F.first("article").over(name_window.orderBy(F.desc("lines"), "article")),
        )
        .filter("article != usual_spelling")
    )
