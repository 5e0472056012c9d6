"""Data integrity checks and account identity resolution for the customer-360 view."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.functions.amounts import sum_or_zero
from tillwind.operators.components import connected_components, star_edges
from tillwind.operators.skew import find_hot_keys, salted_join
from tillwind.operators.stack import constant_rows, union_by_name
from tillwind.plans.customers.star import Star, with_week
from tillwind.workspace import checkpoint

# Maps each foreign key in the star schema to the column it references.
FOREIGN_KEYS = {
    "conversions.fk_customer": "customer_dimension.sk_customer",
    "conversions.fk_product": "product_dimension.sk_product",
    "conversions.fk_conversion_date": "date_dimension.sk_date",
    "conversions.order_number": "order_facts.order_number",
    "order_facts.fk_customer": "customer_dimension.sk_customer",
    "order_facts.fk_product": "product_dimension.sk_product",
    "order_facts.fk_order_date": "date_dimension.sk_date",
}


def count_orphan_keys(star: Star) -> DataFrame:
    """Count rows with null or orphaned keys for each foreign key (`link`) in the star schema.

    All referencing and referenced keys are unioned into one aggregation, so there is no join and
    each table is scanned once.
    """
    tables = {
        "conversions": star.conversions,
        "order_facts": star.orders,
        "customer_dimension": star.accounts,
        "product_dimension": star.products,
        "date_dimension": star.dates,
    }

    def unpivot_keys(table_name: str) -> DataFrame:
        key_structs = [
            f"struct('{foreign_key}' AS link, {column} AS key, {column == foreign_key} AS refers)"
            for foreign_key, referenced_key in FOREIGN_KEYS.items()
            for column in (foreign_key, referenced_key)
            if column.startswith(f"{table_name}.")
        ]
        return (
            tables[table_name]
            .alias(table_name)
            .selectExpr(f"inline(array({', '.join(key_structs)}))")
        )

    key_counts = (
        union_by_name(map(unpivot_keys, tables))
        .groupBy("link", "key")
        .agg(
            F.expr("count_if(refers) AS uses"),
            F.expr("key IS NOT NULL AND every(refers) AS orphan"),
        )
    )
    all_foreign_keys = constant_rows(
        star.dates.sparkSession, f"explode(array{tuple(FOREIGN_KEYS)}) AS link"
    )
    return (
        union_by_name([key_counts, all_foreign_keys])
        .groupBy("link")
        .agg(
            sum_or_zero("uses").alias("total_rows"),
            sum_or_zero("IF(key IS NULL, uses, 0)").alias("null_rows"),
            sum_or_zero("IF(orphan, uses, 0)").alias("orphan_rows"),
            F.expr("count_if(orphan) AS orphan_keys"),
        )
    )


def misdated_facts(star: Star) -> DataFrame:
    """Count the rows in each fact table whose date key and date column resolve to different weeks."""
    facts = union_by_name(
        [
            star.conversions.selectExpr(
                "'conversions' AS fact",
                "fk_conversion_date AS key",
                "conversion_date AS day",
            ),
            star.orders.selectExpr(
                "'order_facts' AS fact", "fk_order_date AS key", "order_date AS day"
            ),
        ]
    )
    week_lookup = star.dates.groupBy(F.expr("calendar_date AS day")).agg(
        F.expr("min(year_week) AS dated_week")
    )
    return (
        with_week(
            facts.groupBy("fact", "key", "day").count(),
            star.dates,
            "key",
            "booked_week",
        )
        .join(week_lookup, "day")
        .filter("booked_week != dated_week")
        .groupBy("fact", "booked_week", "dated_week")
        .agg(F.expr("sum(count) AS misdated_rows"))
    )


def reconcile_first_orders(star: Star) -> DataFrame:
    """Reconcile each conversion with its first order, returning each `issue` and the number of affected `lines`.

    Conversions are joined to pre-aggregated counts, never to individual lines. The mismatch count is
    the number of lines with a non-null value minus the number that match the conversion's value.
    """
    orders = star.orders.selectExpr(
        "order_number",
        "fk_customer",
        "order_date AS conversion_date",
        "price_paid != unit_price - discount_value AS mismatch",
    )
    first_order_lines = checkpoint(
        salted_join(orders, star.first_orders, ["order_number"], "semi")
    )
    line_counts = first_order_lines.groupBy("order_number").agg(
        F.expr("count(*) AS all_lines"),
        F.expr("count(fk_customer) AS with_customer"),
        F.expr("count(conversion_date) AS with_date"),
        F.expr("count_if(mismatch) AS mismatched"),
    )
    hot_keys = find_hot_keys(star.conversions, ["order_number"])
    with_counts = salted_join(
        star.conversions, line_counts, ["order_number"], "left", hot_keys
    )
    for column, alias in [
        ("fk_customer", "same_customer"),
        ("conversion_date", "same_date"),
    ]:
        match_counts = first_order_lines.groupBy("order_number", column).agg(
            F.expr(f"count(*) AS {alias}")
        )
        with_counts = salted_join(
            with_counts, match_counts, ["order_number", column], "left", hot_keys
        )
    issues_expr = """stack(5,
        'no_order', IF(all_lines IS NULL, 0L, NULL),
        'several_lines', IF(all_lines > 1, all_lines, NULL),
        'other_customer', IF(fk_customer IS NULL, NULL, nullif(with_customer - coalesce(same_customer, 0), 0)),
        'other_date', IF(conversion_date IS NULL, NULL, nullif(with_date - coalesce(same_date, 0), 0)),
        'amount_mismatch', nullif(mismatched, 0)) AS (issue, lines)"""
    return with_counts.selectExpr("conversion_id", issues_expr).filter(
        "lines IS NOT NULL"
    )


def linked_accounts(star: Star) -> DataFrame:
    """Find connected components of accounts sharing a customer id or order; `group_id` is the lowest account key."""
    accounts = star.accounts.selectExpr("sk_customer AS node", "customer_id")
    refs = union_by_name(
        facts.selectExpr("fk_customer AS node", "order_number")
        for facts in (star.conversions, star.orders)
    )
    valid_refs = checkpoint(
        salted_join(refs.dropna(), accounts, ["node"], "semi").distinct()
    )
    edges = [
        star_edges(accounts.dropna(), "node", ["customer_id"]),
        star_edges(valid_refs, "node", ["order_number"]),
    ]
    return connected_components(
        accounts.select("node"), union_by_name(edges)
    ).selectExpr("node AS sk_customer", "component AS group_id", "size AS group_size")


def find_hot_accounts(orders: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Return heavy-hitter accounts with at least `1 / share_denominator` of the order lines.

    Each task keeps one small frequent-items sketch instead of shuffling per-customer counts.
    The count error is under a tenth of the threshold. Accounts above half the threshold may also be returned.
    """
    sketch_size = 30 * share_denominator
    merged_sketch = (
        orders.filter("fk_customer IS NOT NULL")
        # Merge the per-task sketches in two stages so that no single task receives them all.
        .withColumn("branch", F.spark_partition_id() % 256)
        .groupBy("branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(fk_customer, {sketch_size}) AS sketch"),
            F.expr("count(*) AS lines"),
        )
        # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.expr("sum(lines) AS total_lines"),
        )
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * share_denominator}))",
            "total_lines",
        )
        .filter(f"count >= total_lines / {1.5 * share_denominator}D")
        .selectExpr("item AS fk_customer", "count AS estimated_lines", "total_lines")
    )
