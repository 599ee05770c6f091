"""Ranks within groups of which a few may hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

STEPS = 64   # parts per doubling of the value


def _part(value: Column) -> Column:
    """Which part of the scale a value lies in; greater values never lie in a smaller part."""
    number = value.cast("double")
    return (F.signum(number) * F.floor(F.log2(F.abs(number) + 1) * STEPS)).cast("int")


def with_rank(df: DataFrame, group: str, value: str, rank: str, share: str | None = None) -> DataFrame:
    """``df`` with each row's rank in its group, greatest value first, equal values alike.

    The same as ``rank()`` over a window per group (``share`` adds ``percent_rank()``),
    but no task holds a whole group: equal values are counted first, values are
    numbered within parts of the scale, and a small table of the parts' sizes gives
    where each begins. NULL groups form one group; ``value`` must not be NULL.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_part", _part(F.col(value)))
    above = W.partitionBy(group).orderBy(F.col("_part").desc()).rowsBetween(W.unboundedPreceding, -1)
    parts = counts.groupBy(group, "_part").agg(F.sum("_n").alias("_n")).select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"),
        F.sum("_n").over(W.partitionBy(group)).alias("_rows"))
    greater = W.partitionBy(group, "_part").orderBy(F.col(value).desc()).rowsBetween(W.unboundedPreceding, -1)
    places = counts.withColumn("_greater", F.coalesce(F.sum("_n").over(greater), F.lit(0))).join(
        parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))).select(
        "_group", F.col(value).alias("_value"), (F.col("_above") + F.col("_greater") + 1).alias(rank), "_rows")
    ranked = df.join(places, F.col(group).eqNullSafe(F.col("_group")) & (F.col(value) == F.col("_value")))
    if share:
        ranked = ranked.withColumn(share, F.when(F.col("_rows") > 1, (F.col(rank) - 1) / (F.col("_rows") - 1)).otherwise(0.0))
    return ranked.drop("_group", "_value", "_rows")
