"""Reversible removal of lines that several documents share.

A :class:`LineIndex` remembers which documents hold which lines. Documents can
be inserted and deleted batch by batch; :func:`clean` then drops each shared
line everywhere but in the smallest ``doc_id`` that holds it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockroom.llm.tables import settle, utf8_rows

SHORTEST = 10
SLOTS = 4
BUCKETS = 1 << 14
KEYS_PER_SHARD = BUCKETS * SLOTS * 3 // 4
MOST_KICKS = 500
FILTER_BYTES = 64 << 20


def line_keys(text: bytes | None) -> list[bytes | None]:
    """A 128-bit key for each line; None for lines too short to judge.

    Lines are compared without ASCII white space at their ends and with ASCII
    letters in lower case; they need ten code points then.
    """
    keys: list[bytes | None] = []
    for line in (text or b"").lower().split(b"\n"):
        line = line.strip()
        short = len(line) < SHORTEST or len(line) < 4 * SHORTEST and len(line.decode()) < SHORTEST
        keys.append(None if short else xxhash.xxh3_128_digest(line))
    return keys


class CuckooFilter:
    """One shard's approximate key set: 16-bit marks in buckets of four, with deletion.

    A filter that cannot place a key is full; from then on it holds every key.
    """

    def __init__(self, state: bytes | None = None):
        self.full = state == b""
        self.slots = (np.frombuffer(state, "<u2").reshape(BUCKETS, SLOTS).copy() if state
                      else np.zeros((BUCKETS, SLOTS), "<u2"))

    def state(self) -> bytes:
        return b"" if self.full else self.slots.tobytes()

    @staticmethod
    def places(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(keys), "<u4").reshape(-1, 4)
        marks = (words[:, 0] % 65535 + 1).astype("<u2")
        first = words[:, 1] % BUCKETS
        return marks, first, first ^ CuckooFilter.jump(marks)

    @staticmethod
    def jump(marks: np.ndarray) -> np.ndarray:
        return (marks.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(7)) % np.uint32(BUCKETS)

    def insert(self, keys: list[bytes]) -> None:
        for mark, *options in zip(*(x.tolist() for x in self.places(keys))) if keys else ():
            place = options[mark & 1]
            for kick in range(MOST_KICKS):
                free = [(b, s) for b in ([*options] if kick == 0 else [place])
                        for s in np.flatnonzero(self.slots[b] == 0)[:1]]
                if free:
                    self.slots[free[0]] = mark
                    break
                slot = kick % SLOTS
                mark, self.slots[place, slot] = int(self.slots[place, slot]), mark
                place ^= int(self.jump(np.array([mark], "<u2"))[0])
            else:
                self.full = True
                return

    def delete(self, keys: list[bytes]) -> None:
        for mark, *options in zip(*(x.tolist() for x in self.places(keys))) if keys and not self.full else ():
            held = [(b, s) for b in options for s in np.flatnonzero(self.slots[b] == mark)[:1]]
            if held:
                self.slots[held[0]] = 0

    def holds(self, keys: list[bytes]) -> np.ndarray:
        if self.full or not keys:
            return np.ones(len(keys), bool)
        marks, first, second = self.places(keys)
        return ((self.slots[first] == marks[:, None]) | (self.slots[second] == marks[:, None])).any(axis=1)


class FilterShards:
    """Cuckoo filters of several shards, asked together."""

    def __init__(self, states: dict[int, bytes], shards: int):
        self.shards = shards
        self.slots = np.zeros((shards, BUCKETS, SLOTS), "<u2")
        self.open = np.ones(shards, bool)
        for shard, state in states.items():
            known = CuckooFilter(state)
            self.slots[shard], self.open[shard] = known.slots, known.full

    def holds(self, keys: list[bytes], shards: int) -> np.ndarray:
        """Whether each key may be held; always so in shards beyond those at hand."""
        if not keys:
            return np.zeros(0, bool)
        at = np.array([shard_of(k, shards) for k in keys])
        known = np.where(at < self.shards, at, 0)
        marks, first, second = CuckooFilter.places(keys)
        found = ((self.slots[known, first] == marks[:, None])
                 | (self.slots[known, second] == marks[:, None])).any(axis=1)
        return found | self.open[known] | (at >= self.shards)


def shard_of(key: bytes, shards: int) -> int:
    return zlib.crc32(key) % shards


@dataclass(frozen=True)
class LineIndex:
    """Tables of one state of the index; each change writes the next state.

    held: ``(doc_id, keys)``, a document's distinct line keys.
    counts: ``(key, docs, first_doc)``, exact number of holders and the smallest.
    filters: ``(shard, state)``, cuckoo filters of the keys with several holders.
    """

    held: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def _held(docs: DataFrame) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list({k for k in line_keys(t) if k}) for t in utf8_rows(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.list_(pa.binary()))], ["doc_id", "keys"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(of_batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                       "keys array<binary>")


def _counts(held: DataFrame) -> DataFrame:
    """Holders per key; a task sends one row per key, however common the line."""
    return held.select("doc_id", F.explode("keys").alias("key")).groupBy("key").agg(
        F.count("*").alias("docs"), F.min("doc_id").alias("first_doc"))


def _with_filters(held: DataFrame, counts: DataFrame, changes: DataFrame,
                  before: LineIndex | None) -> LineIndex:
    """The next state: ``changes`` ``(key, enters)`` brought into the filters.

    When the shards would become too full, all are built anew from the exact
    counts, over twice as many shards or more.
    """
    needed = -(-counts.where("docs > 1").count() // KEYS_PER_SHARD)
    shards = before.shards if before else 1
    while shards < needed:
        shards *= 2
    if before and shards == before.shards:
        old = before.filters
    else:
        old = counts.sparkSession.createDataFrame([], "shard int, state binary")
        changes = counts.where("docs > 1").select("key", F.lit(True).alias("enters"))

    def of_shard(shard: tuple, known: pd.DataFrame, now: pd.DataFrame) -> pd.DataFrame:
        kept = CuckooFilter(known["state"].iloc[0] if len(known) else None)
        enters = now["enters"].astype(bool)
        kept.delete(now.loc[~enters, "key"].tolist())
        kept.insert(now.loc[enters, "key"].tolist())
        return pd.DataFrame({"shard": [shard[0]], "state": [kept.state()]})

    placed = changes.withColumn("shard", (F.crc32("key") % shards).cast("int"))
    filters = old.groupBy("shard").cogroup(placed.groupBy("shard")).applyInPandas(
        of_shard, "shard int, state binary")
    return LineIndex(held, counts, settle(filters, "line-filters"), shards)


def insert(docs: DataFrame, index: LineIndex | None = None) -> LineIndex:
    """The index with the documents of ``docs`` added; without ``index``, a new one.

    Needs ``doc_id`` and ``text``. A ``doc_id`` must not be in the index yet.
    """
    added = settle(_held(docs), "held-lines")
    counts = _counts(added).withColumn("before", F.lit(0).cast("long"))
    held = added
    if index:
        held = index.held.unionByName(added)
        counts = counts.unionByName(index.counts.withColumn("before", F.col("docs"))).groupBy("key").agg(
            F.sum("docs").alias("docs"), F.min("first_doc").alias("first_doc"),
            F.sum("before").alias("before"))
    counts = settle(counts, "line-counts")
    enters = counts.where("docs > 1 and before < 2").select("key", F.lit(True).alias("enters"))
    return _with_filters(held, counts.drop("before"), enters, index)


def delete(index: LineIndex, gone: DataFrame) -> LineIndex:
    """The index without the documents whose ``doc_id`` is in ``gone``.

    Lines that the deleted documents held are counted again over the others,
    so a line's next smallest holder shows it again.
    """
    ids = gone.select("doc_id").distinct()
    held = settle(index.held.join(ids, "doc_id", "left_anti"), "held-lines")
    touched = settle(index.held.join(ids, "doc_id", "left_semi").select(
        F.explode("keys").alias("key")).distinct(), "touched-lines")
    recounted = settle(held.select("doc_id", F.explode("keys").alias("key"))
                       .join(touched, "key", "left_semi").groupBy("key").agg(
        F.count("*").alias("docs"), F.min("doc_id").alias("first_doc")), "recounted-lines")
    counts = settle(index.counts.join(touched, "key", "left_anti").unionByName(recounted), "line-counts")
    leaves = index.counts.where("docs > 1").join(touched, "key", "left_semi").join(
        recounted.where("docs > 1"), "key", "left_anti").select("key", F.lit(False).alias("enters"))
    return _with_filters(held, counts, leaves, index)


def dropped_lines(index: LineIndex, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``(doc_id, keys)``: the lines each document loses to one with a smaller id.

    Keys that the filters do not hold have one holder and end there. The
    others are looked up in the exact counts. Tasks get the filters of as many
    shards as ``filter_bytes`` allows; keys of further shards are all looked up.
    """
    sent = max(1, min(index.shards, filter_bytes // (BUCKETS * SLOTS * 2)))
    states = {r.shard: bytes(r.state) for r in index.filters.where(F.col("shard") < sent).collect()}
    filters = index.held.sparkSession.sparkContext.broadcast(states)
    shards = index.shards

    def maybe_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FilterShards(filters.value, sent)
        for batch in batches:
            keys = batch.column(1)
            row = np.repeat(np.arange(len(keys)), np.diff(keys.offsets.to_numpy()))
            flat = keys.flatten()
            hit = np.flatnonzero(known.holds(flat.to_pylist(), shards))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[hit])), flat.take(pa.array(hit))], ["doc_id", "key"])

    kind = index.held.schema["doc_id"].dataType.simpleString()
    hits = index.held.mapInArrow(maybe_shared, f"doc_id {kind}, key binary")
    return hits.join(index.counts.where("docs > 1"), "key").where("doc_id <> first_doc").groupBy(
        "doc_id").agg(F.collect_list("key").alias("keys"))


def clean(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` with dropped lines cut from ``text``, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts lines before the cut. A null text counts as one empty
    line and comes back empty. Documents that are not in the index keep all
    lines. Columns of ``docs`` named like the two counts are replaced.
    """
    rows = docs.drop("n_lines", "n_dropped")
    holder = "_" * (1 + max(map(len, rows.columns)))  # longer than any name in use
    dropped = settle(dropped_lines(index), "dropped-lines").toDF(holder, f"{holder}_")
    texts = rows.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, before, lost = [], [], []
            for text, gone in zip(utf8_rows(batch.column(texts)), batch.columns[-1]):
                text = text or b""
                total = text.count(b"\n") + 1
                if gone.is_valid:
                    out = set(gone.as_py())
                    lines = [line for line, key in zip(text.split(b"\n"), line_keys(text)) if key not in out]
                    text = b"\n".join(lines)
                    lost.append(total - len(lines))
                else:
                    lost.append(0)
                kept.append(text)
                before.append(total)
            columns = batch.columns[:-1]
            columns[texts] = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(before, pa.int64()), pa.array(lost, pa.int64())], names=names)

    schema = StructType([*rows.schema.fields, StructField("n_lines", LongType()),
                         StructField("n_dropped", LongType())])
    names = schema.names
    return rows.join(dropped, F.col("doc_id") == F.col(holder), "left").drop(holder).mapInArrow(
        cut, schema)
