"""Bronze layer checks: row counts, defect profiles and orphan audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from stockroom.operators.profile import key_profile
from stockroom.plans.gold import product_totals


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count (empty tables give 0)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_quality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing keys, exact copies and repeated keys of each feed.

    The key is each table's first column.
    """
    parts = [key_profile(df, df.columns[0]).select(F.lit(name).alias("table_name"), "*")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales naming a customer or product that no load of its feed delivered.

    The key sets are distinct ids of the dimension feeds; NULL ids are not
    orphans. Copies of a sale are listed as often as they occur. A task holds its
    share of the key sets and lets the sales pass, however many one customer has.
    """
    cust = (customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
            .withColumn("_known_customer", F.lit(True)))
    prod = (products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
            .withColumn("_known_product", F.lit(True)))
    flagged = (sales.select("sale_id", "customer_id", "product_id", "sale_date", "source_file")
               .join(cust.hint("shuffle_hash"), "customer_id", "left")
               .join(prod.hint("shuffle_hash"), "product_id", "left")
               .withColumn("missing_customer",
                           F.col("customer_id").isNotNull() & F.col("_known_customer").isNull())
               .withColumn("missing_product",
                           F.col("product_id").isNotNull() & F.col("_known_product").isNull()))
    return (flagged.where(F.col("missing_customer") | F.col("missing_product"))
            .select("sale_id", "customer_id", "product_id", "sale_date", "source_file",
                    "missing_customer", "missing_product"))


LATENESS_DAYS = (1, 30, 150)


def late_sales_by_file(sales: DataFrame, thresholds=LATENESS_DAYS) -> DataFrame:
    """Per landing file: rows, rows without a sale date, the largest delay,
    and rows landing more than each threshold of days after their sale.

    The delay is the UTC date of ``load_ts`` minus ``sale_date``; it watches
    feed latency, which decides how far back daily revenue must be revised.
    """
    load_day = F.date_from_unix_date(
        F.floor(F.unix_micros("load_ts") / F.lit(86_400_000_000)).cast("int"))
    delay = F.datediff(load_day, F.col("sale_date"))
    return (sales.withColumn("_delay", delay)
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("sale_date").isNull(), 1)).alias("undated_rows"),
                 F.max("_delay").alias("max_delay_days"),
                 *[F.count(F.when(F.col("_delay") > t, 1)).alias(f"later_than_{t}d") for t in thresholds]))


def supplier_orphan_products(products: DataFrame, suppliers_raw: DataFrame, sales: DataFrame) -> DataFrame:
    """Open products naming a supplier that no supplier load delivered,
    with their exact revenue over cleaned sales (0 when unsold)."""
    known = (suppliers_raw.where(F.col("supplier_id").isNotNull())
             .select(F.col("supplier_id").cast("string").alias("supplier_id")).distinct())
    totals = product_totals(sales).select(F.col("product_id").cast("string").alias("product_id"), "r")
    orphans = (products.where(F.col("is_current") & F.col("supplier_id").isNotNull())
               .join(known, "supplier_id", "left_anti"))
    return (orphans.join(totals, "product_id", "left")
            .select("product_id", "product_name", "category", "supplier_id",
                    F.coalesce(F.col("r"), F.lit(0).cast("decimal(28,2)")).cast("double").alias("revenue")))


CANONICAL_REGIONS = ("North", "South", "East", "West", "Central")


def region_spellings(sales: DataFrame, canonical=CANONICAL_REGIONS, max_distance: int = 2) -> DataFrame:
    """Stored region spellings that are not canonical, with their row counts
    and the canonical region each most likely means.

    A spelling maps to the canonical name nearest to it after trimming and
    case folding (Levenshtein distance, ties to the earlier name), when that
    distance is at most ``max_distance``; otherwise NULL. NULL regions are
    counted as their own spelling.
    """
    names = F.array(*[F.lit(c) for c in canonical])
    folded = F.lower(F.trim(F.col("region")))
    scored = F.transform(names, lambda c, i: F.struct(
        F.levenshtein(folded, F.lower(c)).alias("d"), i.alias("i"), c.alias("name")))
    best = F.array_min(scored)
    counts = sales.groupBy("region").agg(F.count(F.lit(1)).alias("rows"))
    return (counts.where(~F.col("region").isin(list(canonical)) | F.col("region").isNull())
            .select("region", "rows",
                    F.when(best["d"] <= max_distance, best["name"]).alias("canonical_region"),
                    best["d"].alias("distance")))
