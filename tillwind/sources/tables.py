"""Schemas and readers for the input tables. Each table is stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwind.operators.skew import repartition_small_scan

LOCATION_SCHEMA = "postal_code string, longitude decimal(10,7), latitude decimal(10,7), city string, province string"
WEATHER_RESPONSE_SCHEMA = (
    f"response_id bigint, queried_at timestamp_ntz, {LOCATION_SCHEMA}, body string"
)

SCHEMAS = {
    "bakery_sales": """
        sale_datetime timestamp_ntz, sale_date date, sale_time string, ticket_number bigint,
        article string, quantity int, unit_price decimal(10,2)""",
    "customer_dimension": "sk_customer bigint, customer_id bigint, first_name string, last_name string",
    "product_dimension": "sk_product bigint, product_name string",
    "date_dimension": "sk_date bigint, calendar_date date, year_week string",
    "conversions": """
        conversion_id bigint, fk_customer bigint, fk_product bigint, fk_conversion_date bigint,
        conversion_date date, conversion_type string, conversion_channel string, order_number bigint""",
    "order_facts": """
        order_number bigint, fk_customer bigint, fk_product bigint, fk_order_date bigint, order_date date,
        unit_price decimal(18,2), discount_value decimal(18,2), price_paid decimal(18,2)""",
    "death_responses": "response_id bigint, queried_at timestamp_ntz, body string",
    "postal_locations": LOCATION_SCHEMA,
    "current_responses": WEATHER_RESPONSE_SCHEMA,
    "forecast_responses": WEATHER_RESPONSE_SCHEMA,
    "history_responses": WEATHER_RESPONSE_SCHEMA,
}

RESPONSE_TABLES = {name for name in SCHEMAS if name.endswith("_responses")}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema.

    JSON bodies compress well, so even a small file can be expensive to parse. Response tables
    with fewer input splits than cores are repartitioned to use all cores.
    """
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
    return (
        repartition_small_scan(df, "response_id")
        if table_name in RESPONSE_TABLES
        else df
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
