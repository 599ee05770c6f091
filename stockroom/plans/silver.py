"""Silver layer: cleaned sales and suppliers, and the two dimensions.

Customers are a type 1 dimension, products a type 2 dimension. Each has a
per-batch form (what a scheduled run applies to the stored table) and a
replay form that rebuilds the state after all loads in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockroom.functions.money import PRICE
from stockroom.operators.dedup import ASC, DESC, top_one_per_key
from stockroom.operators.scd1 import scd1_latest, scd1_merge
from stockroom.operators.scd2 import empty_dimension, scd2_merge, scd2_replay
from stockroom.sources.bronze import FEED_COLUMNS, PRODUCTS, SALES, SUPPLIERS, CUSTOMERS

SALES_COLUMNS = FEED_COLUMNS[SALES]
CUSTOMER_COLUMNS = FEED_COLUMNS[CUSTOMERS]
CUSTOMER_DIM_COLUMNS = CUSTOMER_COLUMNS + ["is_email_missing", "updated_at"]
PRODUCT_TRACKED = ["product_name", "category", "price", "supplier_id"]
PRODUCT_DIM_COLUMNS = ["product_id", *PRODUCT_TRACKED,
                       "effective_date", "end_date", "is_current", "version"]

# Within one customer load: latest signup first, then the other attributes.
CUSTOMER_ORDER = [("signup_date", DESC), ("name", ASC), ("email", ASC), ("city", ASC),
                  ("state", ASC), ("phone", ASC)]
# Of the rows of one sale id.
SALE_ORDER = [("sale_date", DESC), ("load_ts", DESC)] + [
    (c, ASC) for c in ("customer_id", "product_id", "quantity", "sale_amount", "region")]
# Within one product load the survivor is the first by its attributes.
PRODUCT_ORDER = [(c, ASC) for c in PRODUCT_TRACKED]


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def _ts(value):
    return value if isinstance(value, F.Column) else F.lit(value).cast("timestamp")


# --- sales and suppliers -------------------------------------------------

def clean_sales(raw: DataFrame, run_ts) -> DataFrame:
    """Sales with a quantity, stamped with the run time.

    Repeated sale ids, NULL customers or dates, odd regions and orphan keys
    all stay; reports that must not double count use :func:`dedup_sales`.
    """
    return (raw.where(F.col("quantity").isNotNull())
            .select(*SALES_COLUMNS, _ts(run_ts).alias("updated_at")))


def dedup_sales(raw: DataFrame, run_ts) -> DataFrame:
    """Cleaned sales with one row per sale id.

    The survivor has the latest sale date, then the latest load, then the
    smallest remaining values; re-sent and corrected copies collapse.
    """
    kept = raw.where(F.col("quantity").isNotNull()).select(*SALES_COLUMNS, "load_ts")
    return (top_one_per_key(kept, ["sale_id"], SALE_ORDER)
            .select(*SALES_COLUMNS, _ts(run_ts).alias("updated_at")))


def clean_suppliers(raw: DataFrame, run_ts) -> DataFrame:
    """Suppliers with an id, flagged for a missing email, stamped."""
    return (raw.where(F.col("supplier_id").isNotNull())
            .select("supplier_id", "supplier_name", "contact_email", "country",
                    F.col("contact_email").isNull().alias("is_email_missing"),
                    _ts(run_ts).alias("updated_at")))


# --- customers: type 1 ---------------------------------------------------

def customers_batch(raw: DataFrame, run_ts) -> DataFrame:
    """One customer load cleaned: keyed rows, latest per id, flagged, stamped."""
    keyed = raw.where(F.col("customer_id").isNotNull()).select(*CUSTOMER_COLUMNS)
    return (top_one_per_key(keyed, ["customer_id"], CUSTOMER_ORDER)
            .select(*CUSTOMER_COLUMNS,
                    F.col("email").isNull().alias("is_email_missing"),
                    _ts(run_ts).alias("updated_at")))


def customers_by_load(raw: DataFrame) -> DataFrame:
    """:func:`customers_batch` of every load at once, each stamped with its own ``load_ts``, which is kept."""
    keyed = raw.where(F.col("customer_id").isNotNull()).select(*CUSTOMER_COLUMNS, "load_ts")
    return (top_one_per_key(keyed, ["customer_id", "load_ts"], CUSTOMER_ORDER)
            .select(*CUSTOMER_COLUMNS, F.col("email").isNull().alias("is_email_missing"),
                    F.col("load_ts").alias("updated_at"), "load_ts"))


def apply_customer_batch(dim: DataFrame | None, batch: DataFrame, small: bool = False) -> DataFrame:
    """Upsert a cleaned batch. New ids get a NULL email flag until seen again."""
    if dim is None:
        return batch
    return scd1_merge(dim, batch, "customer_id", insert_nulls=["is_email_missing"], small=small)


def customers_dimension(raw: DataFrame, first_load: int | None = None) -> DataFrame:
    """The customer dimension after replaying every load in ``load_ts`` order.

    Equal to applying :func:`customers_batch` load by load with
    :func:`apply_customer_batch`, at the cost of one aggregate. ``first_load``
    (microseconds) is the feed's first load where ``raw`` holds only some keys.
    """
    if first_load is None:
        first_load = raw.agg(F.unix_micros(F.min("load_ts"))).first()[0]
    latest = scd1_latest(raw.select(*CUSTOMER_COLUMNS, "load_ts"), "customer_id",
                         "load_ts", CUSTOMER_ORDER)
    inserted_once = ((F.col("_first_batch") == F.col("_last_batch"))
                     & (F.unix_micros("_first_batch") != F.lit(first_load)))
    return latest.select(
        *CUSTOMER_COLUMNS,
        F.when(inserted_once, F.lit(None).cast("boolean"))
        .otherwise(F.col("email").isNull()).alias("is_email_missing"),
        F.col("_last_batch").alias("updated_at"))


def customers_snapshot(raw: DataFrame, run_ts) -> DataFrame:
    """All customer rows deduplicated at once, ignoring load order."""
    return customers_batch(raw, run_ts)


# --- products: type 2 ----------------------------------------------------

def products_batch(raw: DataFrame, by_load: bool = False) -> DataFrame:
    """Product rows cleaned: keyed, one per id (per load with ``by_load``), typed.

    Ids become strings and prices ``decimal(10,2)`` rounded half-up, the
    dimension's types, so a three-decimal price is compared once rounded.
    """
    keys = ["product_id"] + (["load_ts"] if by_load else [])
    keyed = raw.where(F.col("product_id").isNotNull()).select(*keys, *PRODUCT_TRACKED)
    return _typed_products(top_one_per_key(keyed, keys, PRODUCT_ORDER))


def _typed_products(df: DataFrame) -> DataFrame:
    rest = [c for c in df.columns if c not in ("product_id", *PRODUCT_TRACKED)]
    return df.select(F.col("product_id").cast("string").alias("product_id"),
                     "product_name", "category",
                     F.col("price").cast(PRICE).alias("price"),
                     F.col("supplier_id").cast("string").alias("supplier_id"), *rest)


def apply_product_batch(dim: DataFrame | None, batch: DataFrame, run_date,
                        null_safe: bool = False) -> DataFrame:
    """Close changed versions and open new ones for one cleaned batch."""
    batch = batch.select("product_id", *PRODUCT_TRACKED)
    if dim is None:
        dim = empty_dimension(batch, "product_id", PRODUCT_TRACKED)
    return scd2_merge(dim, batch, "product_id", PRODUCT_TRACKED, run_date, null_safe)


def products_dimension(raw: DataFrame, null_safe: bool = False) -> DataFrame:
    """The product dimension after replaying every load in ``load_ts`` order.

    A load's run date is the UTC date of its ``load_ts``. Equal to applying
    the loads one by one with :func:`apply_product_batch`.
    """
    batches = products_batch(raw, by_load=True)
    return scd2_replay(batches.withColumn("_run_date", utc_date("load_ts")), "product_id",
                       PRODUCT_TRACKED, "load_ts", "_run_date", null_safe).select(*PRODUCT_DIM_COLUMNS)


def loads_in_order(raw: DataFrame) -> list[tuple[int, str, int]]:
    """The loads of a feed, oldest first: ``load_ts`` in microseconds since
    1970, its UTC date, and the number of rows that have landed."""
    loads = (raw.groupBy(F.unix_micros("load_ts").alias("us"),
                         F.date_format(utc_date("load_ts"), "yyyy-MM-dd").alias("day"))
             .count().orderBy("us").collect())
    return [(r["us"], r["day"], r["count"]) for r in loads]


def load_time(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def load_rows(raw: DataFrame, micros: int) -> DataFrame:
    """The rows of one load."""
    return raw.where(F.col("load_ts") == load_time(micros))
