"""Type 1 slowly changing dimension: one row per key, overwritten in place.

Two forms with one meaning:

* :func:`scd1_merge` applies one batch to a stored dimension (the daily job).
* :func:`scd1_latest` computes the state after replaying many batches in
  order, in a single aggregate; it rebuilds a dimension from its history
  without one job per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from stockroom.operators.dedup import DESC, ordering_key


def scd1_merge(target: DataFrame, source: DataFrame, key: str,
               insert_nulls: Sequence[str] = (), small: bool = False) -> DataFrame:
    """Upsert ``source`` (one row per key) into ``target``.

    A key in both takes every column from the source, NULLs included; a new
    key is inserted with ``insert_nulls`` left NULL; a key only in the target
    keeps its row. Nothing is deleted. The whole row is chosen at once, so an
    update to NULL is not lost as it would be with per-column ``coalesce``.

    With ``small``, the source's keys fit into each task's memory. They are sent
    to the target's rows then, which are neither shuffled nor sorted.
    """
    cols = target.columns
    types = {f.name: f.dataType for f in target.schema.fields}
    rows = source.select(key, *[F.col(c).cast(types[c]).alias(c) for c in cols if c != key])
    keys = F.broadcast(rows.select(key)) if small else rows.select(key)
    known = target.select(key).join(keys, key, "left_semi").withColumn("_known", F.lit(True))
    put = rows.join(known, key, "left").select(*[
        F.when(F.col("_known"), F.col(c)).alias(c) if c in insert_nulls else F.col(c) for c in cols])
    return target.join(keys, key, "left_anti").select(*cols).unionByName(put)


def scd1_latest(rows: DataFrame, key: str, batch_col: str,
                order: Sequence[tuple[str, str]]) -> DataFrame:
    """Per key, the row a batch-by-batch replay would leave in place.

    ``rows`` holds every batch, tagged by ``batch_col`` (later batches
    overwrite earlier ones); ``order`` picks one row within a batch. Adds
    ``_first_batch`` and ``_last_batch``: the earliest and latest batch
    holding the key. NULL keys are dropped.
    """
    others = [c for c in rows.columns if c != key]
    ranked = ordering_key(rows, [(batch_col, DESC), *order])
    return (rows.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min_by(F.struct(*others), ranked).alias("_top"),
                 F.min(batch_col).alias("_first_batch"),
                 F.max(batch_col).alias("_last_batch"))
            .select(key, *[F.col("_top")[c].alias(c) for c in others],
                    "_first_batch", "_last_batch"))
