"""Mixing sources to target weights by repeating whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.tables import settle

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                   max_repeats: float = 3) -> DataFrame:
    """Target size and repetition rate of each source, from rows ``(source, size)``.

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size by weight. No target exceeds ``max_repeats`` times its
    source's size; what that leaves over is shared again by weight. In the
    end each target is the smaller of its cap and weight times one common
    level. With sources in order of cap per weight, the level is the largest
    of the levels found when the first k of them are capped.

    The running sums work on one row per source. A source without words gets
    target and rate 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    caps = totals.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), in_turn + 1).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("cap"))
    upto = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("source_size").over(everything)
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(upto)
    levels = caps.select(
        "*", (total / F.sum("weight").over(everything)).alias("uncapped"),
        F.when(open_weight > 1e-9, (total - F.sum("cap").over(upto)) / open_weight).alias("level"))
    level = F.greatest("uncapped", F.max("level").over(everything))
    return levels.select("source", "source_size",
                         F.least("cap", level * F.col("weight")).alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0.0))


def copies(rate: Column, key: Column, seed: Column) -> Column:
    """floor(rate), plus one with probability of the fraction, drawn by a hash of the key."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(1 << 53))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def _seeds(sizes: DataFrame, sources: DataFrame, seed: int, draws: int) -> DataFrame:
    """``(source, seed)``: of ``draws`` seeds the one by which a source comes nearest to its target.

    All draws are summed in one pass over the sizes.
    """
    rows = sizes.join(sources, sizes.source.eqNullSafe(sources.source)).select(
        sources.source, "size", "rate", "target", "key")
    seeds = range(seed, seed + draws)
    missed = rows.groupBy("source").agg(F.first("target").alias("target"), *[
        F.sum(F.col("size") * copies(F.col("rate"), F.col("key"), F.lit(s))).alias(f"taken{s}") for s in seeds])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{s}") - F.col("target")), F.lit(s).alias("seed"))
                                    for s in seeds]))
    return missed.select("source", nearest["seed"].alias("seed"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3,
             seed: int = 42, draws: int = 32) -> DataFrame:
    """``(doc, size, source_size, target, copies)`` for each row; ``doc`` holds the whole row.

    Needs ``doc_id``, ``text`` and ``source``; other columns, whatever their
    names, stay inside ``doc``. Reruns draw the same copies. Repeated rows of
    one ``doc_id`` draw alike; null texts have size 0 and are drawn like others.
    An empty table gives no rows.

    A source of few documents can miss its target by a document's size or more.
    So each source has ``draws`` draws, and the one nearest to its target counts.
    """
    rows = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    sizes = settle(rows.select("doc.source", "size", F.col("doc.doc_id").alias("key")), "sizes")
    sources = settle(source_targets(sizes, weights, max_repeats), "source-targets")
    seeds = _seeds(sizes, sources, seed, draws)
    drawn = settle(sources.join(seeds, sources.source.eqNullSafe(seeds.source), "left").select(
        sources["*"], F.coalesce("seed", F.lit(seed)).alias("seed")), "source-draws")
    return rows.join(drawn, F.col("doc.source").eqNullSafe(drawn.source), "left").select(
        "doc", "size", "source_size", "target",
        copies(F.col("rate"), F.col("doc.doc_id"), F.col("seed")).alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3,
                seed: int = 42) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    planned = plan_mix(docs, weights, max_repeats, seed).where("copies > 0")
    return planned.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")
