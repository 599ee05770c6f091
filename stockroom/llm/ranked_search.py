"""Ranked lexical search by sequential reads of lists sorted by impact (no random access).

Every document has its share of the work: a task takes some tens of thousands
of documents, sorts their postings by impact, and finds the best of them for
every query; the best of all tasks are ranked at the end. What the score needs
of the whole corpus (how many documents hold a term, and how long they are) is
counted over all documents before.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.tables import settle, utf8_rows

QUERY_BYTES = 8_000_000     # of query text searched at once; more goes in further passes
MOST_POSTINGS = 3_000_000   # held by a task at once
FIRST_READ = 256            # postings read of each list before the first look at the bounds

# Digits, letters and all bytes above 127 belong to terms; only A-Z change.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text: stretches of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Queries:
    """Queries by the numbers of their terms; ``ids`` has one id for each."""

    ids: pa.Array
    number: dict[bytes, int]
    terms: list[dict[int, int]]


def _gathered(queries: DataFrame) -> Queries:
    rows = queries.toArrow().combine_chunks()
    number: dict[bytes, int] = {}
    terms = [Counter(number.setdefault(t, len(number)) for t in terms_of(text)) for text in utf8_rows(rows["text"])]
    ids = rows["id"]
    return Queries(pa.concat_arrays(ids.chunks) if ids.num_chunks else pa.array([], ids.type), number, terms)


def postings(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``(id, size, terms, times)`` of each document: its length in terms, and how often it has each numbered one."""
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, ends, terms, times = [], [0], [], []
            for text in utf8_rows(batch.column(1)):
                own = terms_of(text)
                held = Counter(map(known.get, own))
                held.pop(None, None)
                sizes.append(len(own))
                terms += held.keys()
                times += held.values()
                ends.append(len(terms))
            at = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(at, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(at, pa.array(times, pa.int32()))], ["id", "size", "terms", "times"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(of_batches, f"id {kind}, size long, terms array<int>, times array<int>")


class ImpactLists:
    """The postings of some documents, term by term, greatest impact first."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, count: int, size: int):
        order = np.lexsort((-impacts, terms))
        self.docs, self.impacts, self.size = docs[order], impacts[order], size
        self.starts = np.append(0, np.cumsum(np.bincount(terms, minlength=count)))

    def best(self, weights: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that can be among the ``k`` best, ties included, with their scores.

        Each list is read from the top. What is read of a document is its
        lower bound; a list that has not shown it yet can add at most the impact
        read last. Reading goes on until no document outside can reach the k-th
        best and every one inside has equal bounds.
        """
        lists = [(self.starts[t], self.starts[t + 1], w) for t, w in weights.items()
                 if w > 0 and self.starts[t] < self.starts[t + 1]]
        lower, hidden = np.zeros(self.size), np.zeros(self.size)
        before, depth = 0, FIRST_READ
        while lists:
            hidden[:] = 0
            open_sum = 0
            for start, end, weight in lists:
                new = slice(min(start + before, end), min(start + depth, end))
                lower[self.docs[new]] += self.impacts[new] * weight
                if start + depth < end:
                    frontier = int(self.impacts[start + depth - 1]) * weight
                    open_sum += frontier
                    hidden[self.docs[start:start + depth]] += frontier
            upper = lower + (open_sum - hidden)
            bar = max(1, np.partition(lower, -k)[-k] if self.size >= k else 1)
            inside = upper >= bar
            if (upper[inside] == lower[inside]).all():
                break
            before, depth = depth, depth * 4
        found = np.flatnonzero(lower >= max(1, np.partition(lower, -k)[-k] if self.size >= k else 1))
        return found, lower[found].astype(np.int64)


def _best_of_tasks(lists: DataFrame, queries: Queries, weight: np.ndarray, documents: int, terms: int,
                   k: int, id_kinds: tuple[str, str]) -> DataFrame:
    """``(query, id, score)``: for each query the ``k`` best documents of each task."""
    shared = lists.sparkSession.sparkContext.broadcast((queries, weight))

    def best_of(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        asked, weights = shared.value
        rows = pa.Table.from_batches(parts).combine_chunks()
        held = pc.list_value_length(rows["terms"]).to_numpy()
        docs = np.repeat(np.arange(len(held)), held)
        numbers = pc.list_flatten(rows["terms"]).to_numpy()
        times = pc.list_flatten(rows["times"]).to_numpy().astype(np.int64)
        length = 25 + 75 * rows["size"].to_numpy() * documents // terms
        impacts = 1_000_000_000 * times // (1000 * times + 8 * length[docs])
        index = ImpactLists(numbers, docs, impacts, len(weights), len(held))
        # Of equal scores the smaller ids stay.
        order = np.empty(len(held), np.int64)
        order[pc.sort_indices(rows["id"], null_placement="at_start").to_numpy()] = np.arange(len(held))
        which, chosen, scores = [], [], []
        for i, own in enumerate(asked.terms):
            found, score = index.best({t: n * int(weights[t]) for t, n in own.items()}, k)
            top = np.lexsort((order[found], -score))[:k]
            which += [i] * len(top)
            chosen += found[top].tolist()
            scores += score[top].tolist()
        ids = rows["id"].combine_chunks()
        ids = pa.concat_arrays(ids.chunks) if isinstance(ids, pa.ChunkedArray) else ids
        return pa.RecordBatch.from_arrays(
            [pa.array(which, pa.int32()), asked.ids.take(pa.array(which, pa.int64())),
             ids.take(pa.array(chosen, pa.int64())), pa.array(scores, pa.int64())], ["row", "query", "id", "score"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, count = [], 0
        for batch in batches:
            parts.append(batch)
            count += len(batch.column(2).flatten())
            if count > MOST_POSTINGS:
                yield best_of(parts)
                parts, count = [], 0
        if parts:
            yield best_of(parts)

    return lists.mapInArrow(of_batches, f"row int, query {id_kinds[0]}, id {id_kinds[1]}, score long")


def _search_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    asked = _gathered(queries)
    lists = settle(postings(docs, asked.number), "postings")
    documents, terms = lists.agg(F.count(F.when(F.col("size") > 0, 1)), F.sum("size")).first()
    holding = np.zeros(len(asked.number), np.int64)
    for row in lists.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()],
                      np.int64)
    kinds = queries.schema["id"].dataType.simpleString(), docs.schema["id"].dataType.simpleString()
    best = _best_of_tasks(lists.where(F.size("terms") > 0), asked, weight, documents, terms or 1, k, kinds)
    ranked = Window.partitionBy("row").orderBy(F.col("score").desc(), F.col("id").asc_nulls_first())
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query", "rank", "id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text", query_bytes: int = QUERY_BYTES) -> DataFrame:
    """``(query, rank, id, score)``: the ``k`` best documents of all for each query.

    A term weighs more the fewer documents hold it; what a document adds for a
    term grows with its occurrences and shrinks with the document's length.
    Scores are whole numbers, so every run agrees. Only scores above 0 count,
    equal scores go by ascending id (null first), and a query whose terms occur
    nowhere gets no row. Null texts hold no term. Each row of ``queries`` is
    answered, repeated ones too; repeated documents each take a rank. Other
    columns are not read.

    Queries are searched in blocks of about ``query_bytes`` of text, each in one
    pass over the documents.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_col).alias("id"), F.col(query_text_col).cast("string").alias("text"))
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // query_bytes + 1
    found = [_search_block(rows, asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block), k)
             for block in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
