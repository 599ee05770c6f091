"""What differs between the tables and reports of two environments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from stockroom.plans import refresh
from stockroom.sources.store import TableStore

OBJECTS = [(refresh.SILVER, name) for name in refresh.SILVER_OBJECTS] + [
    (refresh.GOLD, name) for name in refresh.GOLD_OBJECTS]


def row_differences(source: DataFrame, target: DataFrame, ignored: Sequence[str] = ("updated_at",)) -> DataFrame:
    """One row: the rows of each side, and those without a partner on the other.

    Partners agree in every column but the ``ignored`` ones, NULL equal to NULL,
    and each row has one partner at most. Equal rows are counted within each
    task first, so many copies cost no more than one. A column that only one
    side has counts as NULL on the other.
    """
    def counted(side: DataFrame, in_source: int) -> DataFrame:
        values = [c for c in side.columns if c not in ignored]
        return side.select(*values, F.lit(in_source).alias("_source"), F.lit(1 - in_source).alias("_target"))

    both = counted(source, 1).unionByName(counted(target, 0), allowMissingColumns=True)
    values = [c for c in both.columns if c not in ("_source", "_target")]
    groups = both.groupBy(*values).agg(F.sum("_source").alias("s"), F.sum("_target").alias("t"))

    def total(rows):
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    return groups.agg(total(F.col("s")).alias("source_rows"), total(F.col("t")).alias("target_rows"),
                      total(F.greatest(F.col("s") - F.col("t"), F.lit(0))).alias("source_only"),
                      total(F.greatest(F.col("t") - F.col("s"), F.lit(0))).alias("target_only"))


def compare_environments(source: TableStore, target: TableStore) -> DataFrame:
    """:func:`row_differences` of every cleaned table and report, one row each; neither side is changed."""
    return reduce(DataFrame.unionAll, [
        row_differences(source.read(layer, name), target.read(layer, name)).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("object_name"), "*") for layer, name in OBJECTS])
