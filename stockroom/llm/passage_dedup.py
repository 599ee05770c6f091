"""Cuts passages of words that an earlier place of the corpus already has.

A window is ``words`` consecutive words of one document; a word goes if a
window over it also starts earlier. Equal windows hold equal short runs of
words, and the run with the smallest hash is the window's key. So all windows
of one key are compared among themselves, and no others:

* Neighbouring windows of one key form a passage. Passages whose key occurs
  once in the corpus are settled by a count of keys.
* Equal passages are searched once, for the first of them.
* Passages go to shards by key. Each shard has a compressed full-text index of
  its passages, against which every window is searched backwards.
* A key with very many different passages (say, a phrase that a third of all
  documents use) would fill one shard. Its windows are compared by their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.fm_index import FmIndex
from stockroom.llm.tables import settle, utf8_rows

RUN_WORDS = 5
MOST_WINDOWS = 64       # of one passage
SHARD_WORDS = 400_000
CROWD = 5_000           # different passages of one key, from which on windows are compared by hash
BATCH_WORDS = 200_000
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word; words are parted by ASCII white space."""
    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)), dtype=np.uint64)


class Stretches:
    """Hashes of any stretch of a row of words: equal for equal words, wherever they stand."""

    def __init__(self, hashes: np.ndarray):
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * _powers(_ODD, len(hashes))[:-1], dtype=np.uint64))
        self.back = _powers(_INVERSE, len(hashes))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


def passages(hashes: np.ndarray, document: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, key, digest and times of each passage of some documents' words, laid end to end.

    ``times`` is over 1 if the key's run of words stands in the passage more
    than once, so that windows of the passage may equal each other.
    """
    windows = len(hashes) - words + 1
    if windows < 1:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64), none
    run = min(RUN_WORDS, words)
    hashed = Stretches(hashes)
    at = np.arange(len(hashes) - run + 1)
    runs, width, target = hashed(at, at + run), 1, words - run + 1
    least = runs
    while width < target:
        step = min(width, target - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = document[:windows] == document[words - 1:]
    new = np.ones(windows, bool)
    new[1:] = (least[1:] != least[:-1]) | (document[1:windows] != document[:windows - 1]) | ~inside[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(windows), 0))
    new |= (np.arange(windows) - first) % MOST_WINDOWS == 0
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, windows))
    kept = inside[starts]
    starts, sizes = starts[kept], sizes[kept]
    # The last windows of a passage may reach into the next document.
    ends = np.searchsorted(document, document[starts], side="right")
    sizes = np.minimum(sizes, ends - words + 1 - starts)
    reach = sizes + target - 1
    before = np.cumsum(reach) - reach
    same = runs[np.arange(reach.sum()) + np.repeat(starts - before, reach)] == np.repeat(least[starts], reach)
    times = np.add.reduceat(same, before, dtype=np.int64) if len(starts) else starts
    return starts, sizes, least[starts], hashed(starts, starts + sizes + words - 1), times


def _passages_of(docs: DataFrame, words: int) -> DataFrame:
    """``(id, start, size, key, digest, times)`` of every passage of ``docs`` (columns ``id``, ``text``)."""
    def found(ids: list[pa.Array], rows: list[np.ndarray]) -> pa.RecordBatch:
        lengths = np.array([len(r) for r in rows])
        document = np.repeat(np.arange(len(rows)), lengths)
        starts, sizes, keys, digests, times = passages(np.concatenate(rows), document, words)
        own = document[starts] if len(starts) else starts
        before = np.append(0, np.cumsum(lengths))
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids).take(pa.array(own)), pa.array((starts - before[own]).astype(np.int32)),
             pa.array(sizes.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(digests.view(np.int64)),
             pa.array(np.minimum(times, 2).astype(np.int8))],
            ["id", "start", "size", "key", "digest", "times"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, total = [], [], 0
            for i, text in enumerate(utf8_rows(batch.column(1))):
                ids.append(batch.column(0).slice(i, 1))
                rows.append(word_hashes(text))
                total += len(rows[-1])
                if total > BATCH_WORDS:
                    yield found(ids, rows)
                    ids, rows, total = [], [], 0
            if rows:
                yield found(ids, rows)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        of_batches, f"id {kind}, start int, size int, key long, digest long, times tinyint")


def _spelled(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The words of the ``wanted`` passages, as hashes; for those of a crowded key, the hash of each window.

    ``wanted`` has ``(id, start, size, key, crowded)``.
    """
    lists = wanted.groupBy("id").agg(F.sort_array(F.collect_list(
        F.struct("start", "size", "key", "crowded"))).alias("wanted"))
    kind = docs.schema["id"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, column, starts, sizes, keys, spelled = [], batch.column(2), [], [], [], []
            for i, text in enumerate(utf8_rows(batch.column(1))):
                hashes = word_hashes(text)
                whole = None
                for part in column[i].as_py():
                    start, size = part["start"], part["size"]
                    if part["crowded"]:
                        whole = whole or Stretches(hashes)
                        at = np.arange(start, start + size)
                        rows += [i] * size
                        starts += at.tolist()
                        sizes += [1] * size
                        keys += whole(at, at + words).view(np.int64).tolist()
                        spelled += [None] * size
                    else:
                        rows.append(i)
                        starts.append(start)
                        sizes.append(size)
                        keys.append(part["key"])
                        spelled.append(hashes[start:start + size + words - 1].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int32()),
                 pa.array(sizes, pa.int32()), pa.array(keys, pa.int64()), pa.array(spelled, pa.binary())],
                ["id", "start", "size", "key", "words"])

    return docs.join(lists, "id").select("id", "text", "wanted").mapInArrow(
        of_batches, f"id {kind}, start int, size int, key long, words binary")


def repeated_windows(spelled: list[bytes], words: int) -> list[np.ndarray]:
    """Which windows of each passage also start earlier, in this passage or one before it in the list."""
    rows = [np.frombuffer(s, np.uint64) for s in spelled]
    lengths = np.array([len(r) for r in rows])
    numbers = np.unique(np.concatenate(rows), return_inverse=True)[1] + 1
    starts = np.append(0, np.cumsum(lengths + 1))
    # A zero after each passage; no pattern holds one.
    text = np.zeros(starts[-1], np.int64)
    text[np.arange(len(numbers)) + np.repeat(np.arange(len(rows)), lengths)] = numbers
    index = FmIndex(text, words)
    counts = lengths - words + 1
    begins = np.concatenate([np.arange(s, s + n) for s, n in zip(starts, counts)])
    length, low, high = index.matches(begins + words, words)
    full = length >= words
    again = np.zeros(len(begins), bool)
    again[full] = index.earliest(low[full], high[full]) < begins[full]
    return np.split(again, np.cumsum(counts)[:-1])


def _search_shards(spelled: DataFrame, shards: int, words: int) -> DataFrame:
    """``(id, start, size)`` of the windows that each shard's index also finds earlier."""
    kind = spelled.schema["id"].dataType.simpleString()

    def searched(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("start", "ascending")]).combine_chunks()
        rows, starts, sizes = [], [], []
        found = repeated_windows(table["words"].to_pylist(), words)
        for i, (start, again) in enumerate(zip(table["start"].to_pylist(), found)):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]))).reshape(-1, 2)
            for begin, end in edges.tolist():
                rows.append(i)
                starts.append(start + begin)
                sizes.append(end - begin)
        return pa.table([table["id"].take(pa.array(rows, pa.int64())), pa.array(starts, pa.int32()),
                         pa.array(sizes, pa.int32())], ["id", "start", "size"])

    return spelled.groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")).applyInArrow(
        searched, f"id {kind}, start int, size int")


def _not_first(rows: DataFrame, *same: str) -> DataFrame:
    """``(id, start, size)`` of all ``rows`` but the first of those that agree in ``same``."""
    place = F.struct("id", "start")
    firsts = rows.groupBy(*same).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(firsts.drop("n"), list(same)).where(place != F.col("first")).select("id", "start", "size")


def repeated_passages(docs: DataFrame, words: int = 20, crowd: int = CROWD,
                      shard_words: int = SHARD_WORDS) -> DataFrame:
    """``(id, start, size)``: ``size`` windows from word ``start`` on that also start earlier.

    ``docs`` has ``id`` (not null) and ``text``. Earlier means under a smaller
    id, or in the same document further ahead.
    """
    found = settle(_passages_of(docs, words), "passages")
    shared = found.groupBy("key").agg(F.sum("times").alias("times")).where("times > 1").select("key")
    found = settle(found.drop("times").join(shared, "key"), "shared-passages")
    firsts = found.groupBy("key", "digest").agg(F.min(F.struct("id", "start", "size")).alias("first"))
    crowds = firsts.groupBy("key").count().where(F.col("count") > crowd).select("key", F.lit(True).alias("crowded"))
    wanted = settle(firsts.join(crowds, "key", "left").select(
        "first.*", "key", F.coalesce("crowded", F.lit(False)).alias("crowded")), "first-passages")
    spelled = settle(_spelled(docs, wanted, words), "spelled-passages")
    total = wanted.where("not crowded").agg(F.sum(F.col("size") + F.lit(words))).first()[0] or 0
    searched = _search_shards(spelled.where("words is not null"), total // shard_words + 1, words)
    return (searched.unionByName(_not_first(found, "key", "digest"))
            .unionByName(_not_first(spelled.where("words is null"), "key")))


def cut_repeats(docs: DataFrame, words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, n_words, n_removed)``: each document without the words that repeat an earlier passage.

    Windows are judged on the texts as given, not on what is left. The words
    that stay are joined by one space. Null, empty and white-space texts have
    no words and stay empty; a text of under ``words`` words loses none. Rows
    with a null id stay whole and cut nothing elsewhere. Rows that share an id
    count as one document: what is cut from one is cut from all at the same
    places. Other columns are not read; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    cuts = settle(repeated_passages(rows.where("id is not null"), words), "repeats").groupBy("id").agg(
        F.collect_list(F.struct("start", "size")).alias("cuts"))
    kind = rows.schema["id"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, cut in zip(utf8_rows(batch.column(1)), batch.column(2)):
                own = (text or b"").split()
                sizes.append(len(own))
                if cut.is_valid:
                    gone = np.zeros(len(own) + 1, np.int64)
                    spans = cut.values
                    starts = spans.field("start").to_numpy()
                    np.add.at(gone, np.minimum(starts, len(own)), 1)
                    np.add.at(gone, np.minimum(starts + spans.field("size").to_numpy() + words - 1, len(own)), -1)
                    own = [own[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
                removed.append(sizes[-1] - len(own))
                texts.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64())], ["id", "text", "n_words", "n_removed"])

    return rows.join(cuts, "id", "left").select("id", "text", "cuts").mapInArrow(
        of_batches, f"id {kind}, text string, n_words long, n_removed long")
