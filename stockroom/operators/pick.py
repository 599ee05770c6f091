"""Reproducible exact choices of rows, independent of partitioning.

Rows are ordered by a seeded 64-bit hash of their content. The k-th smallest
hash is found by refining a fixed-size histogram (65,536 buckets per 16 bits),
so no step sorts the table or moves it to one place; the driver only sees
histograms. Exact copies hash alike and stand side by side in that order, so a
choice can end amid one group of copies only, and only that group is shuffled
to tell its copies apart. They are regenerated from counts in chunks spread over
tasks, so even a group holding a large share of the table is not expanded by one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window as W, functions as F

COPY = "_copy"
ORDER, TIE = "_o", "_o2"
BITS = 16
CHUNK = 1 << 16


def with_copy_index(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """The same multiset of rows, each with a 0-based index among its copies."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    chunks = counted.select(*cols, "_n", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / CHUNK))).alias("_chunk"))
    spread = chunks.repartition(partitions, F.xxhash64(*cols, "_chunk")) if partitions else \
        chunks.repartition(F.xxhash64(*cols, "_chunk"))
    return spread.select(*cols, F.explode(F.sequence(
        F.col("_chunk") * CHUNK,
        F.least(F.col("_n"), (F.col("_chunk") + 1) * CHUNK) - 1)).alias(COPY))


def content_hash(cols: Sequence[str], seed: int, salt: str) -> Column:
    """Seeded hash of the given columns, telling NULLs apart by position."""
    nulls = F.array(*[F.col(c).isNull() for c in cols])
    return F.xxhash64(F.lit(seed), F.lit(salt), nulls, *[F.col(c) for c in cols])


def with_order(df: DataFrame, cols: Sequence[str], seed: int, salt: str) -> DataFrame:
    """Add the ordering hash and a second, independent hash for ties."""
    return (df.withColumn(ORDER, content_hash(cols, seed, salt))
            .withColumn(TIE, content_hash(cols, seed, salt + "/tie")))


def _histogram(df: DataFrame, shift: int, prefix_shift: int | None, prefix: int | None):
    bucket = F.shiftright(F.col(ORDER), shift)
    if prefix_shift is not None:
        df = df.where(F.shiftright(F.col(ORDER), prefix_shift) == F.lit(prefix))
        bucket = F.shiftright(F.col(ORDER), shift).bitwiseAND(F.lit((1 << BITS) - 1))
    rows = df.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    return sorted((r["b"], r["n"]) for r in rows)


def kth_order(df: DataFrame, k: int) -> tuple[int, int, int] | None:
    """The ``(ORDER, TIE)`` pair of the k-th smallest row (1-based) and how many
    rows of that pair are among the k; None when k exceeds the row count.
    ``df`` carries both hash columns."""
    remaining, prefix, prefix_shift = k, None, None
    for level in range(64 // BITS):
        shift = 64 - BITS * (level + 1)
        hist = _histogram(df, shift, prefix_shift, prefix)
        total = sum(n for _, n in hist)
        if total < remaining:
            return None
        for b, n in hist:
            if remaining <= n:
                break
            remaining -= n
        prefix = b if prefix is None else (prefix << BITS) | b
        prefix_shift = shift
        if n <= CHUNK:
            break
    inside = df.where(F.shiftright(F.col(ORDER), prefix_shift) == F.lit(prefix))
    for order, tie, n in sorted(tuple(r) for r in inside.groupBy(ORDER, TIE).count().collect()):
        if remaining <= n:
            return order, tie, remaining
        remaining -= n
    return None


def pick_rows(df: DataFrame, k: int, seed: int, salt: str, key: Sequence[str] | None = None,
              flag: str = "_picked") -> DataFrame:
    """``df`` with a flag set on exactly ``min(k, rows)`` rows chosen by ``seed``.

    ``key`` names columns that order the rows instead of their whole content.
    Each row is as likely to be picked as any other, but exact copies are picked
    together. The table is read, not shuffled; only the copies of the last
    picked row are.
    """
    ordered = with_order(df, list(key or df.columns), seed, salt)
    edge = kth_order(ordered, k) if k > 0 else None
    if edge is None:
        return df.withColumn(flag, F.lit(k > 0))
    order, tie, taken = edge
    last = (F.col(ORDER) == F.lit(order)) & (F.col(TIE) == F.lit(tie))
    before = (F.col(ORDER) < F.lit(order)) | ((F.col(ORDER) == F.lit(order)) & (F.col(TIE) < F.lit(tie)))
    told_apart = with_copy_index(ordered.where(last).drop(ORDER, TIE)).withColumn(flag, F.col(COPY) < taken)
    return ordered.where(~last).withColumn(flag, before).drop(ORDER, TIE).unionByName(told_apart.drop(COPY))


def dense_index(df: DataFrame, seed: int, salt: str, name: str = "_index") -> DataFrame:
    """Number every row 0..n-1 in seeded hash order (copies told apart).

    A bucket histogram gives each bucket its offset; rows are numbered within
    their bucket, and buckets are balanced because hashes are uniform.
    """
    base = with_order(with_copy_index(df), [*df.columns, COPY], seed, salt)
    bucket = F.shiftright(F.col(ORDER), 64 - BITS)
    keyed = base.withColumn("_b", bucket)
    offsets = (keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(
                   W.orderBy("_b").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
               .select("_b", "_offset"))
    rn = F.row_number().over(W.partitionBy("_b").orderBy(ORDER, TIE)) - 1
    return (keyed.join(F.broadcast(offsets), "_b")
            .withColumn(name, F.col("_offset") + rn)
            .drop("_b", "_offset", ORDER, TIE, COPY))
