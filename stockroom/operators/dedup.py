"""Keep one row per key by an explicit ordering.

The survivor is row 1 of a ``row_number`` window. Spark cuts each task's rows to
the first per key before the shuffle, so a key that holds a large share of the
rows sends one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window as W, functions as F, types as T

ASC = "asc"
DESC = "desc"


def _descending(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return -F.unix_micros(col)
    if isinstance(dtype, T.NumericType):
        return -col
    raise TypeError(f"descending order is supported for numbers and dates, not {dtype}")


def ordering_key(df: DataFrame, order: Sequence[tuple[str, str]]) -> Column:
    """A struct whose minimum is the first row under ``order``, NULLs last."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for i, (name, direction) in enumerate(order):
        col = F.col(name)
        parts.append(col.isNull().alias(f"n{i}"))
        value = col if direction == ASC else _descending(col, types[name])
        parts.append(value.alias(f"v{i}"))
    return F.struct(*parts)


def top_one_per_key(df: DataFrame, keys: Sequence[str],
                    order: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per distinct ``keys``: the first under ``order`` (NULLs last).

    Rows tied on every ordering column are interchangeable only when the
    ordering covers all non-key columns; callers list them to make the
    result deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    columns = {ASC: Column.asc_nulls_last, DESC: Column.desc_nulls_last}
    ranked = W.partitionBy(*keys).orderBy(*[columns[direction](F.col(name)) for name, direction in order])
    return df.withColumn("_row", F.row_number().over(ranked)).where("_row = 1").drop("_row")
