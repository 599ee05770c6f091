"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.components import connected_components
from stockroom.llm.tables import settle, utf8_rows

SEED = 42
FINGERPRINT_BYTES = 8
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTE_SLOT = np.arange(FINGERPRINT_BYTES, dtype=np.int64) * 256


def fingerprint(text: bytes | None, words: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased and words are split at ASCII white space. A
    bit is set if it is set in over half of the shingles' XXH64 values.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    spans = zip(starts[:len(tokens) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], dtype="<u8")
    seen = np.zeros(FINGERPRINT_BYTES * 256, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        seen += np.bincount((part.view(np.uint8).reshape(-1, 8) + _BYTE_SLOT).ravel(),
                            minlength=len(seen))
    ones = seen.reshape(FINGERPRINT_BYTES, 256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").tobytes(),
                          "little", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every whole text, the fingerprint as a signed long."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(t, words) for t in utf8_rows(batch.column(1))],
                                           pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(of_batches, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def shared_bytes(a: Column, b: Column) -> Column:
    """In how many of the eight byte positions two fingerprints agree."""
    differing = a.bitwiseXOR(b)
    return reduce(add, [(_byte(differing, i) == 0).cast("int") for i in range(FINGERPRINT_BYTES)])


def near_fingerprints(distinct: DataFrame, max_bits: int = 2, long_list: int = 64) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints at most ``max_bits`` (0 or 2) apart.

    Two bits touch at most two of the eight byte positions, so linked
    fingerprints agree in at least six. The inverted index posts a
    fingerprint under each choice of four positional bytes that two changed
    bytes can leave whole (six lists, rather than eight lists of one byte,
    whose lengths would grow with the square of the input). Fingerprints that
    meet in a list tally their shared positional bytes; pairs with six or more
    are verified by their differing bits.

    In lists of over ``long_list`` fingerprints no pairs are formed. Two
    values are at most two bits apart exactly when some value is at most one
    bit from both, so there each fingerprint is filed under itself and its
    one-bit changes, and those that share an entry link to the entry's
    smallest. That joins the same fingerprints with rows in proportion to
    the list.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    value = F.col("fingerprint")
    if max_bits == 0:
        return distinct.select(value.alias("a"), value.alias("b")).where("a <> b")
    masks = [sum(0xFFFF << (16 * part) for part in kept) for kept in combinations(range(4), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posted = distinct.select("fingerprint", F.posexplode(F.array(
        *[value.bitwiseAND(F.lit(m)) for m in signed])).alias("list", "shared"))
    lists = settle(posted.groupBy("list", "shared").agg(F.count("*").alias("length"))
                   .where("length > 1"), "posting-lists")
    postings = settle(posted.join(lists, ["list", "shared"]), "postings")

    short = postings.where(F.col("length") <= long_list)
    a, b = short.alias("a"), short.alias("b")
    left, right = F.col("a.fingerprint"), F.col("b.fingerprint")
    pairs = a.join(b, (F.col("a.list") == F.col("b.list")) & (F.col("a.shared") == F.col("b.shared"))
                   & (left < right)
                   & (shared_bytes(left, right) >= FINGERPRINT_BYTES - max_bits)
                   & (F.bit_count(left.bitwiseXOR(right)) <= max_bits)
                   ).select(left.alias("a"), right.alias("b"))

    crowded = postings.where(F.col("length") > long_list).select("fingerprint").distinct()
    flips = [0] + [1 << i for i in range(63)] + [-(1 << 63)]
    near = crowded.select("fingerprint", F.explode(F.array(
        *[value.bitwiseXOR(F.lit(f)) for f in flips])).alias("between"))
    meeting = settle(near.groupBy("between").agg(F.min("fingerprint").alias("smallest"),
                                                 F.count("*").alias("n")).where("n > 1"), "between")
    hubs = near.join(meeting, "between").where("fingerprint <> smallest").select(
        F.col("smallest").alias("a"), F.col("fingerprint").alias("b"))
    return pairs.unionByName(hubs).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(id, fingerprint, component)`` per document; component is the smallest id in reach.

    Fingerprints at most ``max_bits`` apart link, over any number of steps.
    Null, empty and white-space texts share fingerprint 0. Repeated rows stay
    repeated; an empty table gives no rows. Other columns of ``docs`` are not read.
    """
    marked = settle(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = settle(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")
    groups = connected_components(near_fingerprints(distinct, max_bits), "a", "b")
    rooted = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    labels = settle(rooted.join(smallest, "root").select("fingerprint", "component"), "labels")
    return marked.join(labels, "fingerprint").select("id", "fingerprint", "component")


def one_per_group(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates of one with a smaller ``doc_id``."""
    grouped = near_duplicates(docs, words=words, max_bits=max_bits)
    dropped = settle(grouped.where("id <> component").select(F.col("id").alias("doc_id")).distinct(),
                     "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
