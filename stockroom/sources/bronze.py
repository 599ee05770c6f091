"""The four bronze feed tables, read from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

CUSTOMERS = "customers_raw"
PRODUCTS = "products_raw"
SUPPLIERS = "suppliers_raw"
SALES = "sales_raw"
FEED_LINES = "feed_lines"
BRONZE_TABLES = (CUSTOMERS, PRODUCTS, SUPPLIERS, SALES)

# Columns each feed delivers, in feed order (without the landing columns).
FEED_COLUMNS = {
    CUSTOMERS: ["customer_id", "name", "email", "city", "state", "signup_date", "phone"],
    PRODUCTS: ["product_id", "product_name", "category", "price", "supplier_id"],
    SUPPLIERS: ["supplier_id", "supplier_name", "contact_email", "country"],
    SALES: ["sale_id", "customer_id", "product_id", "quantity", "sale_amount",
            "sale_date", "region"],
}
LANDING_COLUMNS = ["load_ts", "source_file"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def latest_load_ts(raw: DataFrame):
    """The newest ``load_ts`` of a feed as a literal, the default run time.

    Read as epoch microseconds so no time zone conversion happens on the way
    through Python.
    """
    micros = raw.agg(F.unix_micros(F.max("load_ts"))).first()[0]
    return F.timestamp_micros(F.lit(micros)) if micros is not None else F.lit(None).cast("timestamp")
