"""Type 2 slowly changing dimension: one row per key and version.

A version is open (``is_current``, ``end_date`` NULL) until a later batch
brings different values; then it closes on that batch's date and the next
version opens the same day with the batch's values. Nothing is deleted.

* :func:`scd2_merge` applies one batch to a stored dimension.
* :func:`scd2_replay` computes the dimension after replaying all batches in
  order. The change test depends on the open version's values, so it is a
  fold: each key's batches (at most one per batch) are folded JVM-side with
  ``aggregate`` over a sorted array, with no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

VERSION_COLUMNS = ["effective_date", "end_date", "is_current", "version"]


def changed(old, new, tracked: Sequence[str], null_safe: bool) -> Column:
    """True when a tracked value differs.

    By default a change to or from NULL is no change (plain ``<>``); with
    ``null_safe`` NULL equals only NULL.
    """
    tests = []
    for c in tracked:
        o, n = old(c), new(c)
        if null_safe:
            tests.append(~o.eqNullSafe(n))
        else:
            tests.append(o.isNotNull() & n.isNotNull() & (o != n))
    result = tests[0]
    for t in tests[1:]:
        result = result | t
    return result


def _as_date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def scd2_merge(dim: DataFrame, batch: DataFrame, key: str, tracked: Sequence[str],
               run_date, null_safe: bool = False) -> DataFrame:
    """Apply one batch (one row per key, dimension types) to ``dim``.

    An open row whose tracked values changed closes on ``run_date`` and the next
    version opens; a new key opens version 1. Each key of ``dim`` has one open
    row, its latest version, as this function leaves it. So only open rows meet
    the batch, in one join that gives the closed row and its successor at once;
    closed rows are passed on as they are.
    """
    run_date = _as_date(run_date)
    cols = dim.columns
    types = {f.name: f.dataType for f in dim.schema.fields}

    def row(**values) -> Column:
        return F.struct(*[values.get(c, F.col(f"_old.{c}")).cast(types[c]).alias(c) for c in cols])

    met = dim.where("is_current").select(F.col(key), F.struct(*cols).alias("_old")).join(
        batch.select(F.col(key), F.struct(*tracked).alias("_new")), key, "full_outer")
    old, new = F.col("_old"), F.col("_new")
    opened = row(**{key: F.col(key)}, **{c: new[c] for c in tracked}, effective_date=run_date, end_date=F.lit(None),
                 is_current=F.lit(True), version=F.coalesce(old["version"], F.lit(0)) + 1)
    differs = new.isNotNull() & F.coalesce(changed(lambda c: old[c], lambda c: new[c], tracked, null_safe), F.lit(False))
    rows = (F.when(old.isNull(), F.array(opened))
            .when(differs, F.array(row(end_date=run_date, is_current=F.lit(False)), opened))
            .otherwise(F.array(row())))
    return dim.where("not is_current").unionByName(met.select(F.inline(rows)))


def empty_dimension(batch: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """An empty dimension with the batch's key and tracked column types."""
    return (batch.select(key, *tracked).where(F.lit(False))
            .withColumn("effective_date", F.lit(None).cast("date"))
            .withColumn("end_date", F.lit(None).cast("date"))
            .withColumn("is_current", F.lit(None).cast("boolean"))
            .withColumn("version", F.lit(None).cast("int")))


def scd2_replay(batches: DataFrame, key: str, tracked: Sequence[str], batch_col: str,
                run_date_col: str, null_safe: bool = False) -> DataFrame:
    """The dimension after applying every batch in ``batch_col`` order.

    ``batches`` holds at most one row per (key, batch) with the dimension's
    types; ``run_date_col`` is the date a batch opens and closes versions on.
    The same as calling :func:`scd2_merge` batch by batch from empty.
    """
    types = {f.name: f.dataType for f in batches.schema.fields}
    version_type = T.StructType(
        [T.StructField(c, types[c]) for c in tracked]
        + [T.StructField("effective_date", T.DateType()),
           T.StructField("end_date", T.DateType()),
           T.StructField("version", T.IntegerType())])

    def opened(x, version):
        return F.struct(*[x[c].alias(c) for c in tracked],
                        x["_d"].alias("effective_date"),
                        F.lit(None).cast("date").alias("end_date"),
                        version.cast("int").alias("version"))

    def step(acc, x):
        n = F.size(acc)
        last = F.try_element_at(acc, F.lit(-1))
        close_last = F.transform(
            acc, lambda e, i: F.when(i == n - 1, e.withField("end_date", x["_d"])).otherwise(e))
        return (F.when(n == 0, F.array(opened(x, F.lit(1))))
                .when(changed(lambda c: last[c], lambda c: x[c], tracked, null_safe),
                      F.concat(close_last, F.array(opened(x, last["version"] + 1))))
                .otherwise(acc))

    history = (batches
               .groupBy(key)
               .agg(F.array_sort(F.collect_list(F.struct(
                   F.col(batch_col).alias("_b"), F.col(run_date_col).cast("date").alias("_d"),
                   *tracked))).alias("_seq")))
    zero = F.array().cast(T.ArrayType(version_type))
    folded = history.select(key, F.explode(F.aggregate("_seq", zero, step)).alias("_v"))
    return folded.select(
        key, *[F.col("_v")[c].alias(c) for c in tracked],
        F.col("_v.effective_date").alias("effective_date"),
        F.col("_v.end_date").alias("end_date"),
        F.col("_v.end_date").isNull().alias("is_current"),
        F.col("_v.version").alias("version"))
