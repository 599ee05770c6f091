"""Exact copies of documents, found by two passes over a Bloom filter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.tables import settle

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BITS_PER_ROW = 16
MOST_BITS = 1 << 28


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space; null as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def _positions(digest: Column, bits: int) -> list[Column]:
    spread = F.xxhash64(digest)
    return [spread.bitwiseAND(F.lit(bits - 1)),
            F.shiftrightunsigned(spread, 32).bitwiseAND(F.lit(bits - 1))]


def repeated_bits(digests: DataFrame, bits: int) -> DataFrame:
    """First pass: the filter's bits that at least two rows set, in words of 64 bits.

    A row sets two bits. Counting them per bit before the shuffle leaves one
    row per bit and task, however often one text repeats. The result has at
    most ``bits / 64`` rows.
    """
    at = F.explode(F.array_distinct(F.array(*_positions(F.col("digest"), bits)))).alias("at")
    twice = digests.select(at).groupBy("at").agg(F.count("*").alias("n")).where("n > 1")
    return twice.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(
        F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("set"))


def possible_copies(digests: DataFrame, bits: int) -> DataFrame:
    """Second pass: ``(id, digest, possible)``, false where the filter shows that no other row is equal."""
    repeated = settle(repeated_bits(digests, bits), "repeated-bits")
    found = digests
    hits = F.lit(True)
    for i, at in enumerate(_positions(F.col("digest"), bits)):
        words = F.broadcast(repeated.select(F.col("word").alias(f"word{i}"), F.col("set").alias(f"set{i}")))
        found = found.join(words, F.shiftright(at, 6) == F.col(f"word{i}"), "left")
        hits = hits & (F.getbit(F.coalesce(f"set{i}", F.lit(0).cast("long")),
                                at.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return found.select("id", "digest", hits.alias("possible"))


def digest_slices(digests: DataFrame, most_bits: int) -> tuple[list[DataFrame], int]:
    """Ranges of the digests, each small enough for a filter of ``most_bits``, and the bits that they need."""
    rows = digests.count()
    slices = 1 << (rows * BITS_PER_ROW // most_bits).bit_length()
    bits = min(most_bits, 1 << max(10, (rows // slices * BITS_PER_ROW).bit_length()))
    if slices == 1:
        return [digests], bits
    starts = [f"{i * 16 ** 8 // slices:08x}" for i in range(slices)]
    return [digests.where((F.col("digest") >= start) & (F.col("digest") < end))
            for start, end in zip(starts, [*starts[1:], "g"])], bits


def _judged(digests: DataFrame, bits: int) -> DataFrame:
    marked = possible_copies(digests, bits)
    possible = marked.where("possible").select("id", "digest")
    groups = settle(possible.groupBy("digest").agg(F.min("id").alias("keep_id"),
                                                   F.count("*").alias("group_size")), "copy-groups")
    judged = possible.join(groups, "digest").select("id", "keep_id", "group_size", "digest")
    unique = marked.where("not possible").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    return judged.unionByName(unique).select(
        "id", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "digest")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 most_bits: int = MOST_BITS) -> DataFrame:
    """``(id, keep_id, group_size, kept, digest)`` per row of ``docs``.

    Texts are equal when they are the same after :func:`text_digest`'s
    normalisation; of equal texts the smallest id stays. Texts are read once;
    both passes work on the written digests. Rows whose bits are not all set
    twice are surely unique and pass straight through. Only the others are
    shuffled, grouped and judged by the whole digest, so the filter's errors
    cost time, never correctness.

    A filter has 16 bits a row, so about one unique row in seventy is shuffled.
    Where all rows would need more than ``most_bits`` (a power of two), ranges
    of the digests are judged one after the other, each with its own filter.
    This bounds a broadcast to ``most_bits / 64`` rows. Each task writes its
    digests in order, so a range reads little more than its own rows.

    An empty table gives no rows. Repeated rows of one id count each, and all
    of them are kept if that id stays.
    """
    digests = settle(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
                     .sortWithinPartitions("digest"), "digests")
    slices, bits = digest_slices(digests, most_bits)
    if len(slices) == 1:
        return _judged(digests, bits)
    return reduce(DataFrame.unionByName, [settle(_judged(part, bits), "judged-digests") for part in slices])
