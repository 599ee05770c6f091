"""Key and duplicate profile of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

_MEASURES = ["rows", "distinct_rows", "null_key_rows", "keyed_rows", "distinct_keys"]


def _measures(df: DataFrame, **values) -> DataFrame:
    return df.select(*[values.get(m, F.lit(None).cast("bigint")).cast("bigint").alias(m)
                       for m in _MEASURES])


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Row count, NULL keys, distinct keys, exact copies and repeated keys.

    Exact copies compare every column with NULL equal to NULL (a grouping
    over all columns, partially aggregated so large copy groups shrink on
    the map side). The two one-row aggregates are combined by a union and a
    final sum, so an empty table still gives one row of zeros.
    """
    copies = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.sum("n").alias("r"), F.count(F.lit(1)).alias("d")))
    keys = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.sum(F.when(F.col(key).isNull(), F.col("n"))).alias("nk"),
                 F.sum(F.when(F.col(key).isNotNull(), F.col("n"))).alias("kr"),
                 F.count(key).alias("dk")))
    both = _measures(copies, rows=F.col("r"), distinct_rows=F.col("d")).unionByName(
        _measures(keys, null_key_rows=F.col("nk"), keyed_rows=F.col("kr"), distinct_keys=F.col("dk")))
    total = both.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in _MEASURES])
    return total.select(
        F.col("rows").cast("bigint").alias("row_count"),
        F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_copy_rows"),
        (F.col("keyed_rows") - F.col("distinct_keys")).cast("bigint").alias("repeated_key_rows"))
