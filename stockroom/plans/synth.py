"""Synthetic feeds of any size and reproducible defect injection.

Generators start from ``spark.range``; every value is drawn from a seeded
hash of the row's id and a salt, so the same parameters give the same rows
at any partitioning and any cluster size. Defects that must hit an exact
number of rows use :func:`stockroom.operators.pick.pick_rows`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stockroom.operators.pick import dense_index, pick_rows

# Value lists of the generated feeds.
FIRST_NAMES = ["Amara", "Bjorn", "Chiara", "Dmitri", "Elif", "Farid", "Greta", "Hiro", "Ines", "Jonas",
               "Keira", "Luca", "Mei", "Noor", "Oskar", "Priya"]
LAST_NAMES = ["Abara", "Bergstrom", "Castellan", "Dufresne", "Eriksen", "Fontaine", "Grigoryan", "Haddad",
              "Ivanova", "Jansson", "Kowalczyk", "Lindqvist", "Moreau", "Nakagawa", "Okonkwo"]
CITIES = [("Albany", "NY"), ("Boise", "ID"), ("Cheyenne", "WY"), ("Duluth", "MN"), ("Eugene", "OR"),
          ("Fargo", "ND"), ("Green Bay", "WI"), ("Helena", "MT"), ("Juneau", "AK"), ("Knoxville", "TN"),
          ("Lubbock", "TX"), ("Mobile", "AL"), ("Norfolk", "VA"), ("Omaha", "NE"), ("Provo", "UT")]
CATEGORIES = ["Garden", "Stationery", "Toys", "Kitchen", "Outdoor", "Music", "Hardware", "Bedding"]
PRODUCT_NAMES = ["Trowel", "Notebook", "Puzzle", "Skillet", "Tent", "Ukulele", "Hammer", "Lantern", "Stapler",
                 "Kite", "Colander", "Hammock", "Metronome", "Wrench", "Planter", "Fountain pen", "Yo-yo"]
COUNTRIES = ["Chile", "Denmark", "Estonia", "Ghana", "Iceland", "Kenya", "Norway", "Peru", "Uruguay", "Vietnam"]
REGIONS = ["North", "South", "East", "West", "Central"]

FIRST_DAY = "2025-01-01"
SIGNUP_DAYS = 577      # 2025-01-01 .. 2026-07-31
SALE_DAYS = 576        # 2025-01-01 .. 2026-07-30
ROWS_PER_PARTITION = 1_000_000


def round_half_up(x: float) -> int:
    return int(math.floor(x + 0.5))


def draw(seed: int, salt: str, *cols) -> Column:
    """A seeded 64-bit hash of the columns."""
    return F.xxhash64(F.lit(seed), F.lit(salt), *cols)


def uniform_int(seed, salt, lo: int, hi: int, *cols) -> Column:
    """Uniform integer in ``lo..hi`` (inclusive)."""
    return F.lit(lo) + F.pmod(draw(seed, salt, *cols), F.lit(hi - lo + 1))


def uniform01(seed, salt, *cols) -> Column:
    return F.pmod(draw(seed, salt, *cols), F.lit(1 << 53)) / float(1 << 53)


def choice(values, seed, salt, *cols) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.pmod(draw(seed, salt, *cols), F.lit(len(values))) + 1).cast("int"))


def ids(spark: SparkSession, n: int, name: str) -> DataFrame:
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    return spark.range(1, n + 1, numPartitions=parts).withColumnRenamed("id", name)


def shuffled(df: DataFrame, seed: int, *cols) -> DataFrame:
    """Rows in a seeded pseudo-random order (a distributed sort on a hash)."""
    return df.orderBy(draw(seed, "order", *[F.col(c) for c in cols]), *cols)


# --- generators ------------------------------------------------------------

def gen_customers(spark, n: int, seed: int = 42, domain: str = "email.com") -> DataFrame:
    """Customers 1..n plus round(n/20) exact copies of rows among the first
    5n/6 ids, shuffled. Emails NULL with probability 0.12, phones 0.10."""
    cid = F.col("customer_id")
    first = choice(FIRST_NAMES, seed, "first", cid)
    last = choice(LAST_NAMES, seed, "last", cid)
    pair = (F.pmod(draw(seed, "city", cid), F.lit(len(CITIES))) + 1).cast("int")
    base = ids(spark, n, "customer_id").select(
        "customer_id",
        F.concat_ws(" ", first, last).alias("name"),
        F.when(uniform01(seed, "email_null", cid) < 0.12, F.lit(None)).otherwise(
            F.concat(F.lower(first), F.lit("."), F.lower(last), cid.cast("string"),
                     F.lit("@" + domain))).alias("email"),
        F.element_at(F.array(*[F.lit(c) for c, _ in CITIES]), pair).alias("city"),
        F.element_at(F.array(*[F.lit(s) for _, s in CITIES]), pair).alias("state"),
        F.date_add(F.lit(FIRST_DAY).cast("date"),
                   uniform_int(seed, "signup", 0, SIGNUP_DAYS - 1, cid).cast("int")).alias("signup_date"),
        F.when(uniform01(seed, "phone_null", cid) < 0.10, F.lit(None)).otherwise(
            F.concat(F.lit("555-"), uniform_int(seed, "phone", 1000, 9999, cid).cast("string")))
        .alias("phone"))
    pool = (5 * n) // 6
    copies = round_half_up(n / 20) if pool > 0 else 0
    dup_ids = (spark.range(copies, numPartitions=max(1, -(-copies // ROWS_PER_PARTITION)))
               .select(F.col("id").alias("_draw"),
                       uniform_int(seed, "dup", 1, max(pool, 1), F.col("id")).alias("customer_id")))
    dups = dup_ids.join(base, "customer_id").select("_draw", *base.columns)
    rows = base.withColumn("_draw", F.lit(-1).cast("bigint")).unionByName(dups)
    return shuffled(rows, seed, "customer_id", "_draw").drop("_draw")


def gen_products(spark, n: int, seed: int = 42, suppliers: int | None = None) -> DataFrame:
    """Exactly n products: round(0.04n) NULL prices and round(0.03n) ids
    overwritten with one of 1..min(50, n), so ids collide."""
    s = suppliers or max(1, n // 5)
    pid = F.col("product_id")
    base = ids(spark, n, "product_id").select(
        "product_id",
        choice(PRODUCT_NAMES, seed, "name", pid).alias("product_name"),
        choice(CATEGORIES, seed, "category", pid).alias("category"),
        (uniform_int(seed, "price", 10000, 500000, pid) / 100).alias("price"),
        uniform_int(seed, "supplier", 1, s, pid).alias("supplier_id"))
    nulls = pick_rows(base, round_half_up(0.04 * n), seed, "null_price", key=["product_id"], flag="_null")
    both = pick_rows(nulls, round_half_up(0.03 * n), seed, "collide", key=["product_id"], flag="_collide")
    return both.select(
        F.when(F.col("_collide"), uniform_int(seed, "collide_to", 1, min(50, n), pid)).otherwise(pid)
        .alias("product_id"),
        "product_name", "category",
        F.when(F.col("_null"), F.lit(None)).otherwise(F.col("price")).alias("price"),
        "supplier_id")


def gen_sales(spark, n: int, seed: int = 42, keys: int = 500) -> DataFrame:
    """Exactly n sales with ids 1..n: round(n/100) orphan customers and as
    many orphan products (ids in keys+1..keys+keys/10), round(n/50) NULL
    quantities, amounts fixed before quantities are blanked."""
    sid = F.col("sale_id")
    qty = uniform_int(seed, "quantity", 1, 10, sid)
    cents = uniform_int(seed, "unit_price", 10000, 500000, sid)
    base = ids(spark, n, "sale_id").select(
        "sale_id",
        uniform_int(seed, "customer", 1, keys, sid).alias("customer_id"),
        uniform_int(seed, "product", 1, keys, sid).alias("product_id"),
        qty.cast("double").alias("quantity"),
        (qty * cents).cast("decimal(20,0)").alias("_cents"),
        F.date_add(F.lit(FIRST_DAY).cast("date"),
                   uniform_int(seed, "date", 0, SALE_DAYS - 1, sid).cast("int")).alias("sale_date"),
        choice(REGIONS, seed, "region", sid).alias("region"))
    orphan_hi = keys + max(1, keys // 10)
    k = round_half_up(n / 100)
    step = pick_rows(base, k, seed, "orphan_customer", key=["sale_id"], flag="_oc")
    step = pick_rows(step, k, seed, "orphan_product", key=["sale_id"], flag="_op")
    step = pick_rows(step, round_half_up(n / 50), seed, "null_quantity", key=["sale_id"], flag="_nq")
    return step.select(
        "sale_id",
        F.when(F.col("_oc"), uniform_int(seed, "orphan_customer_id", keys + 1, orphan_hi, sid))
        .otherwise(F.col("customer_id")).alias("customer_id"),
        F.when(F.col("_op"), uniform_int(seed, "orphan_product_id", keys + 1, orphan_hi, sid))
        .otherwise(F.col("product_id")).alias("product_id"),
        F.when(F.col("_nq"), F.lit(None)).otherwise(F.col("quantity")).alias("quantity"),
        (F.col("_cents") / 100).cast("decimal(20,2)").cast("double").alias("sale_amount"),
        "sale_date", "region")


def gen_suppliers(spark, n: int, seed: int = 42, domain: str = "company.com") -> DataFrame:
    """Exactly n suppliers; round(n/10) contact emails NULL."""
    sid = F.col("supplier_id")
    base = ids(spark, n, "supplier_id").select(
        "supplier_id",
        F.concat(F.lit("Supplier_"), sid.cast("string")).alias("supplier_name"),
        F.concat(F.lit("supplier"), sid.cast("string"), F.lit("@" + domain)).alias("contact_email"),
        choice(COUNTRIES, seed, "country", sid).alias("country"))
    picked = pick_rows(base, round_half_up(n / 10), seed, "null_email", key=["supplier_id"], flag="_null")
    return picked.select("supplier_id", "supplier_name",
                         F.when(F.col("_null"), F.lit(None)).otherwise(F.col("contact_email"))
                         .alias("contact_email"), "country")


# --- injectors ---------------------------------------------------------------

def inject_nulls(df: DataFrame, column: str, k: int, seed: int = 42) -> DataFrame:
    """Every row once; exactly min(k, rows) of them with ``column`` NULL."""
    picked = pick_rows(df, k, seed, f"null:{column}")
    blank = F.lit(None).cast(df.schema[column].dataType)
    return picked.withColumn(column, F.when(F.col("_picked"), blank).otherwise(F.col(column))) \
        .drop("_picked").select(*df.columns)


def inject_key_collisions(df: DataFrame, key: str, k: int, lo: int = 1, hi: int = 50,
                          seed: int = 42, salt: str = "collide") -> DataFrame:
    """Every row once; exactly min(k, rows) of them get ``key`` in lo..hi."""
    picked = pick_rows(df, k, seed, f"{salt}:{key}")
    # The replacement is drawn from the row's content, so it is stable.
    value = uniform_int(seed, f"{salt}/value", lo, hi,
                        F.array(*[F.col(c).isNull() for c in df.columns]), *df.columns)
    return (picked.withColumn(key, F.when(F.col("_picked"), value.cast(df.schema[key].dataType))
                              .otherwise(F.col(key)))
            .select(*df.columns))


def inject_orphan_keys(df: DataFrame, key: str, k: int, lo: int, hi: int, seed: int = 42) -> DataFrame:
    """As :func:`inject_key_collisions`, into a range meant to have no parent."""
    return inject_key_collisions(df, key, k, lo, hi, seed, salt="orphan")


def inject_duplicates(df: DataFrame, k: int, pool: Column | None = None, seed: int = 42,
                      order_by: str | None = None) -> DataFrame:
    """Every row plus k exact copies of pool rows drawn with replacement, shuffled.

    The pool is numbered densely in seeded hash order and each draw picks a
    number, so the copies do not depend on partitioning.
    """
    src = df.where(pool) if pool is not None else df
    numbered = dense_index(src, seed, "pool")
    size = numbered.count()
    out = df.withColumn("_draw", F.lit(-1).cast("bigint"))
    if k > 0 and size > 0:
        draws = df.sparkSession.range(k, numPartitions=max(1, -(-k // ROWS_PER_PARTITION))).select(
            F.col("id").alias("_draw"), uniform_int(seed, "draw", 0, size - 1, F.col("id")).alias("_index"))
        copies = draws.join(numbered, "_index").select("_draw", *df.columns)
        out = out.unionByName(copies)
    return shuffled(out, seed, "_draw", *df.columns).drop("_draw")
