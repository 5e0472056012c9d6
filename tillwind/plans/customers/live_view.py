"""The customer-360 view as a catalog view that is computed from its source tables at query time.

A catalog view is defined by SQL text only, so it can't sample its input for hot keys. It relies on adaptive query
execution to handle join skew. To limit window skew, customers with very many conversions are split into blocks, as in
`view`, and weekly rows are exploded after the last shuffle. Prefer the materialized view for frequent queries.
"""

from string import Template

from pyspark.sql import DataFrame, SparkSession

from tillwind.plans.customers.stretches import CLOSING_WEEK
from tillwind.sinks.views import publish_query, quote_identifier
from tillwind.sources.files import Folder
from tillwind.sources.tables import table_path

TABLES = [
    "conversions",
    "order_facts",
    "customer_dimension",
    "product_dimension",
    "date_dimension",
]

CONVERSIONS_PER_BLOCK = 4096

_VIEW_TEMPLATE = Template("""
WITH days AS (SELECT sk_date, year_week FROM $date_dimension),
successors AS (
    SELECT fk_customer, conversion_date,
           min(min(fk_conversion_date)) OVER (
               PARTITION BY fk_customer ORDER BY conversion_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS fk_next_date
    FROM $conversions
    WHERE fk_customer IS NOT NULL AND conversion_date IS NOT NULL
    GROUP BY fk_customer, conversion_date
),
spending AS (
    SELECT fk_customer, map_from_entries(collect_list(struct(year_week, totals))) AS spend
    FROM (
        SELECT fk_customer, year_week,
               struct(sum(unit_price) AS listed, sum(discount_value) AS discounted, sum(price_paid) AS paid) AS totals
        FROM $order_facts JOIN days ON sk_date = fk_order_date
        GROUP BY fk_customer, year_week
    )
    GROUP BY fk_customer
),
pairs AS (
    SELECT conversion.*, account.*, conversion_id DIV $block AS tranche,
           line.order_number AS first_order_number, order_date, fk_order_date, unit_price, discount_value, price_paid
    FROM $conversions AS conversion
    LEFT JOIN $customer_dimension AS account ON sk_customer = conversion.fk_customer
    LEFT JOIN $order_facts AS line ON line.order_number = conversion.order_number
),
tranches AS (
    SELECT customer_id, tranche,
           sum(count(*)) OVER (PARTITION BY customer_id ORDER BY tranche) - count(*) AS pairs_before,
           sum(count(*)) OVER (PARTITION BY customer_id) > $block AS is_split
    FROM pairs
    GROUP BY customer_id, tranche
),
spans AS (
    SELECT pairs.*, pairs_before, is_split, pairs_before DIV $block AS block, spend, product_name,
           converted.year_week AS conversion_week, succeeded.year_week AS next_conversion_week,
           ordered.year_week AS first_order_week,
           IF(sk_customer IS NULL, NULL, coalesce(succeeded.year_week, '$closing_week')) AS end_week
    FROM pairs
    JOIN tranches ON tranches.customer_id <=> pairs.customer_id AND tranches.tranche = pairs.tranche
    LEFT JOIN successors
        ON successors.fk_customer = pairs.fk_customer AND successors.conversion_date = pairs.conversion_date
    LEFT JOIN spending ON spending.fk_customer = pairs.fk_customer
    LEFT JOIN $product_dimension ON sk_product = fk_product
    LEFT JOIN days AS converted ON converted.sk_date = fk_conversion_date
    LEFT JOIN days AS succeeded ON succeeded.sk_date = fk_next_date
    LEFT JOIN days AS ordered ON ordered.sk_date = fk_order_date
),
block_weeks AS (
    SELECT customer_id, block, order_week, coalesce(sum(spend[order_week].paid), 0) AS paid
    FROM (SELECT *, (SELECT collect_set(year_week) FROM days) AS calendar FROM spans WHERE is_split)
    LATERAL VIEW explode(calendar) AS order_week
    WHERE order_week >= conversion_week AND order_week < end_week
    GROUP BY customer_id, block, order_week
),
carries AS (
    SELECT customer_id, block, map_from_entries(collect_list(struct(order_week, paid_by_others))) AS carried
    FROM (
        SELECT *, sum(paid) OVER (PARTITION BY customer_id ORDER BY order_week, block)
                  - sum(paid) OVER (PARTITION BY customer_id, block ORDER BY order_week) AS paid_by_others
        FROM block_weeks
    )
    GROUP BY customer_id, block
),
numbered AS (
    SELECT spans.*, carried,
           min(pairs_before) OVER by_conversion + rank() OVER by_conversion AS conversion_number,
           row_number() OVER (
               PARTITION BY spans.customer_id, spans.block
               ORDER BY conversion_id, order_date, first_order_week, unit_price, discount_value, price_paid
           ) AS turn
    FROM spans
    LEFT JOIN carries ON carries.customer_id <=> spans.customer_id AND carries.block = spans.block
    WINDOW by_conversion AS (PARTITION BY spans.customer_id, spans.block ORDER BY conversion_id)
),
weeks AS (
    SELECT *, spend[order_week] AS totals
    FROM (SELECT *, (SELECT collect_set(year_week) FROM days) AS calendar FROM numbered)
    LATERAL VIEW explode(calendar) AS order_week
    WHERE order_week >= conversion_week AND order_week < end_week
)
SELECT customer_id, first_name, last_name,
       conversion_id, conversion_number, conversion_type, conversion_date, conversion_week,
       conversion_channel, next_conversion_week,
       first_order_number, order_date AS first_order_date, first_order_week, product_name AS first_order_product,
       unit_price AS first_order_unit_price, discount_value AS first_order_discount,
       price_paid AS first_order_total_paid,
       CAST(rank() OVER (PARTITION BY customer_id, block, conversion_id ORDER BY order_week) AS bigint) AS week_counter,
       order_week,
       CAST(totals IS NOT NULL AS int) AS orders_placed,
       CAST(coalesce(totals.listed, 0) AS decimal(38, 2)) AS total_before_discounts,
       CAST(coalesce(totals.discounted, 0) AS decimal(38, 2)) AS total_discounts,
       CAST(coalesce(totals.paid, 0) AS decimal(38, 2)) AS total_paid_in_week,
       sum(coalesce(totals.paid, 0)) OVER (PARTITION BY customer_id, block, conversion_id ORDER BY order_week, turn)
           AS conversion_cumulative_revenue,
       sum(coalesce(totals.paid, 0)) OVER (PARTITION BY customer_id, block ORDER BY order_week, turn)
           + coalesce(carried[order_week], 0) AS lifetime_cumulative_revenue
FROM weeks
""")


def publish_live_view(
    spark: SparkSession,
    data_dir: str,
    closing_week: str = CLOSING_WEEK,
    namespace: str = "customer360",
    view: str = "customer360_live",
) -> DataFrame:
    """Publish the view over the five tables in `data_dir`; each query reads their current data."""
    base_path = Folder(spark, data_dir).path
    table_refs = {
        name: f"parquet.{quote_identifier(table_path(base_path, name))}"
        for name in TABLES
    }
    escaped_week = closing_week.replace("\\", "\\\\").replace("'", "\\'")
    query = _VIEW_TEMPLATE.substitute(
        table_refs, block=CONVERSIONS_PER_BLOCK, closing_week=escaped_week
    )
    return publish_query(spark, query, namespace, view)
