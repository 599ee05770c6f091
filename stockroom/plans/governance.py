"""Governed access: secure views, masks by reader group, and table annotations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from stockroom.functions.masking import email_for, masked_email, masked_phone, phone_for
from stockroom.plans.silver import SALES_COLUMNS


def sales_secure(sales: DataFrame) -> DataFrame:
    """Cleaned sales for general readers: the feed columns, no audit stamp.

    Filters no rows; :func:`sales_row_filter` restricts regions.
    """
    return sales.select(*SALES_COLUMNS)


def sales_secure_sql(sales_table: str) -> str:
    """The secure sales view as SQL over a stored cleaned-sales table: a live
    projection, so publishing it copies no fact rows."""
    return f"SELECT {', '.join(SALES_COLUMNS)} FROM {sales_table}"


def sales_row_filter(sales: DataFrame, allowed: Iterable[str]) -> DataFrame:
    """Sales whose region is exactly one of ``allowed`` (NULL never shown)."""
    allowed = sorted(set(allowed))
    keep = F.col("region").isin(allowed) if allowed else F.lit(False)
    return sales_secure(sales).where(keep)


def customers_masked(customers: DataFrame, groups: Iterable[str] | None = None) -> DataFrame:
    """The customer dimension with email and phone masked for the reader."""
    groups = list(groups or ())
    return customers.select("customer_id", "name",
                            email_for(groups, F.col("email")).alias("email"),
                            "city", "state",
                            phone_for(groups, F.col("phone")).alias("phone"),
                            "signup_date")


def mask_report_email(report: DataFrame, groups: Iterable[str] | None = None) -> DataFrame:
    """Any report with an ``email`` column, masked for the reader; order kept."""
    return report.withColumn("email", email_for(list(groups or ()), F.col("email")))


def email_masks(customers_raw: DataFrame) -> DataFrame:
    """Every distinct stored email and its mask for a reader without groups."""
    emails = customers_raw.where(F.col("email").isNotNull()).select("email").distinct()
    return emails.select("email", masked_email(F.col("email")).alias("masked_email"))


def phone_masks(customers_raw: DataFrame) -> DataFrame:
    """Every distinct stored phone and its mask for a reader without groups."""
    phones = customers_raw.where(F.col("phone").isNotNull()).select("phone").distinct()
    return phones.select("phone", masked_phone(F.col("phone")).alias("masked_phone"))


# Classification tags, comments and column tags published with each object.
# Tag names and values are the classification the catalog carries.
TABLE_TAGS = {
    "customers_clean": {"pii_level": "high", "data_classification": "confidential"},
    "sales_summary": {"pii_level": "none", "data_classification": "internal"},
}
COLUMN_TAGS = {
    "customers_clean": {"email": {"pii_level": "high"}, "phone": {"pii_level": "high"}},
}
COMMENTS = {
    "customers_clean": ("Customer dimension, type 1: one row per customer with its latest "
                        "attributes. Owner: data engineering. Refreshed with each customer "
                        "load. Lineage: bronze customers_raw."),
    "customer_metrics": ("Customer lifetime value, type and value segment. Owner: analytics. "
                         "Refreshed daily. Lineage: silver sales_clean and customers_clean."),
}
COLUMN_TAG_PREFIX = "column."


def annotation_properties(object_name: str) -> dict[str, str]:
    """Table properties carrying an object's table and column tags."""
    props = dict(TABLE_TAGS.get(object_name, {}))
    for column, tags in COLUMN_TAGS.get(object_name, {}).items():
        for tag, value in tags.items():
            props[f"{COLUMN_TAG_PREFIX}{column}.{tag}"] = value
    return props


def with_column_tags(df: DataFrame, object_name: str) -> DataFrame:
    """Attach column tags as field metadata, so they travel with the files."""
    for column, tags in COLUMN_TAGS.get(object_name, {}).items():
        df = df.withMetadata(column, {**df.schema[column].metadata, **tags})
    return df


def read_tags(spark, store, targets: Iterable[tuple[str, str]]) -> DataFrame:
    """Tags as rows ``(object_name, column_name, tag, value)`` read back from
    the catalog; ``column_name`` is NULL for a table tag."""
    rows = []
    known = set(TABLE_TAGS["customers_clean"]) | set(TABLE_TAGS["sales_summary"])
    for layer, name in targets:
        for key, value in store.properties(layer, name).items():
            if key.startswith(COLUMN_TAG_PREFIX):
                column, tag = key[len(COLUMN_TAG_PREFIX):].rsplit(".", 1)
                rows.append((name, column, tag, value))
            elif key in known:
                rows.append((name, None, key, value))
    return spark.createDataFrame(
        rows, "object_name string, column_name string, tag string, value string")
