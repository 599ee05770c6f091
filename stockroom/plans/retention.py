"""Data retention: names, emails and phone numbers of customers who stopped buying leave every layer."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, functions as F

from stockroom.plans import refresh
from stockroom.sources.bronze import CUSTOMERS
from stockroom.sources.store import TableStore

BRONZE = "bronze"
PERSONAL = ("name", "email", "phone")
TASKS_PER_PART = 32


def inactive_customers(sales: DataFrame, as_of: datetime.date | None, days: int) -> DataFrame:
    """Ids of customers whose latest dated sale is more than ``days`` days before ``as_of``."""
    last = sales.where("customer_id is not null and sale_date is not null").groupBy("customer_id").agg(
        F.max("sale_date").alias("last"))
    return last.where(F.datediff(F.lit(as_of).cast("date"), "last") > days).select("customer_id")


def _publish(store: TableStore, rows: DataFrame, parts: int, touched: list[int], whole: bool = False) -> DataFrame:
    return store.publish_parts(BRONZE, CUSTOMERS, rows, refresh.part_of("customer_id", parts), touched, whole,
                               properties={refresh.PARTS: str(parts)}, tasks=TASKS_PER_PART)


def store_customers(store: TableStore, raw: DataFrame, part_rows: int = refresh.PART_ROWS) -> DataFrame:
    """The customer feed as a bronze table in parts by customer, so that erasing rewrites only some of them."""
    parts = raw.count() // part_rows + 1
    return _publish(store, raw, parts, list(range(parts)), whole=True)


def erase_personal_data(store: TableStore, customer_ids: DataFrame) -> DataFrame | None:
    """The stored customer feed with the personal columns of ``customer_ids`` set to NULL.

    Only parts that still hold such a value are read whole and written anew.
    Copies and all loads of a customer are covered; rows without a customer id
    stay. None, and nothing is written, if there is nothing left to erase.
    """
    raw = store.read(BRONZE, CUSTOMERS)
    parts = int(store.properties(BRONZE, CUSTOMERS)[refresh.PARTS])
    left = raw.where(F.coalesce(*PERSONAL).isNotNull()).join(customer_ids, "customer_id", "left_semi")
    touched = [row[0] for row in left.select(refresh.part_of("customer_id", parts)).distinct().collect()]
    if not touched:
        return None
    ids = customer_ids.select(F.col("customer_id").alias("_erased_id"))
    rows = store.read_parts(BRONZE, CUSTOMERS, touched, raw.schema).join(
        ids, F.col("customer_id") == F.col("_erased_id"), "left")
    return _publish(store, rows.select(*[
        F.when(F.col("_erased_id").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
        for c in raw.columns]), parts, touched)


def erase_inactive(store: TableStore, as_of: datetime.date | None = None, days: int = 180) -> DataFrame:
    """Erase long inactive customers from the feed, the dimension and the reports; returns the feed.

    ``as_of`` is by default the latest sale date. The dimension and the reports
    on customers are built anew from the erased feed. States that this store
    object wrote before are deleted; those of earlier runs belong to the
    retention rule of the storage. A second run finds nothing and writes nothing.
    """
    sales = store.read(refresh.SILVER, "sales_clean")
    as_of = as_of or sales.agg(F.max("sale_date")).first()[0]
    erased = erase_personal_data(store, inactive_customers(sales, as_of, days))
    if erased is not None or not store.exists(refresh.SILVER, "customers_clean"):
        customers = refresh.refresh_customers(store.read(BRONZE, CUSTOMERS), store, rebuild=True)
        refresh.publish_reports(store, refresh.customer_reports(sales, customers))
        store.drop_old_states()
    return store.read(BRONZE, CUSTOMERS)
