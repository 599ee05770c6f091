"""Language of a text by prediction by partial matching over its bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import utf8_rows

UNDETERMINED = "und"
DEPTH = 4
PIECE = 1000
CHUNK = 1 << 18


def _grams(text: bytes) -> np.ndarray:
    """At each byte, that byte and the ``DEPTH`` before it as one number; newlines stand before the text."""
    at = np.frombuffer(b"\n" * DEPTH + text, np.uint8).astype(np.int64)
    return sum(at[DEPTH - back:len(at) - back] << 8 * back for back in range(DEPTH + 1))


def _last(grams: np.ndarray, size: int) -> np.ndarray:
    return grams & ((1 << 8 * size) - 1)


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted number in the sorted ``known`` ones, and whether it is there."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


@dataclass(frozen=True)
class Order:
    """What all languages' trees know of contexts of one length.

    grams: each context with a byte that followed it in some language, sorted.
    bits: per gram and language, the bits that coding the byte takes.
    contexts, escapes: per context, the bits that it takes each language to
    say that none of the bytes known after it follows.
    """

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass(frozen=True)
class ByteModels:
    """Frozen context trees of several languages, an :class:`Order` per context length, shortest first."""

    languages: list[str]
    orders: list[Order]

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's model needs for the whole text."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(text), CHUNK):
            before = min(start, DEPTH)
            left = _grams(text[start - before:start + CHUNK])[before:]
            for length in range(DEPTH, -1, -1):
                order = self.orders[length]
                at, known = _find(order.grams, _last(left, length + 1))
                total += order.bits.take(at[known], axis=0).sum(axis=0, dtype=float)
                left = left[~known]
                if not len(left):
                    break
                at, known = _find(order.contexts, _last(left >> 8, length))
                total += order.escapes.take(at[known], axis=0).sum(axis=0, dtype=float)
            total += 8.0 * len(left)
        return total

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language with the shortest code and its share of all languages' likelihood."""
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum())


def fit_models(texts: dict[str, list[bytes]]) -> ByteModels:
    """Context trees of up to ``DEPTH`` bytes from each language's texts.

    A context with n followers of d kinds gives each known one count / (n + d)
    and escapes with d / (n + d) to the context one byte shorter. The empty
    context escapes to all 256 bytes. Only what some language has seen is stored.
    """
    languages = sorted(texts)
    seen = [np.concatenate([_grams(text) for text in texts[language]]) for language in languages]
    orders: list[Order] = []
    for length in range(DEPTH + 1 if languages else 0):
        of_language = [np.unique(_last(grams, length + 1), return_counts=True) for grams in seen]
        grams = np.unique(np.concatenate([own for own, _ in of_language]))
        counts = np.zeros((len(grams), len(languages)))
        for i, (own, times) in enumerate(of_language):
            counts[np.searchsorted(grams, own), i] = times
        contexts, first, context = np.unique(grams >> 8, return_index=True, return_inverse=True)
        kinds = np.add.reduceat(counts > 0, first, axis=0, dtype=float)
        total = np.add.reduceat(counts, first, axis=0) + kinds
        escape = np.where(total > 0, kinds / np.maximum(total, 1), 1.0)
        shorter = 8.0 if not orders else orders[-1].bits[np.searchsorted(orders[-1].grams, _last(grams, length))]
        bits = np.where(counts > 0, -np.log2(np.maximum(counts, 1) / np.maximum(total, 1)[context]),
                        shorter - np.log2(escape)[context])
        orders.append(Order(grams, bits.astype(np.float32), contexts, -np.log2(escape).astype(np.float32)))
    return ByteModels(languages, orders)


def learn_languages(docs: DataFrame, characters: int = 400_000, in_all: int = 8_000_000) -> ByteModels:
    """Models from ``text`` and non-null ``lang`` of ``docs``.

    Each language is learned from about ``characters`` characters, fewer if all
    languages together would pass ``in_all``; this bounds what the driver holds.
    Texts are cut into pieces of 1,000 characters, chosen by a hash of the piece:
    a long text gives more pieces, and copies of a piece count once.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    sizes = usable.groupBy("lang", F.xxhash64("text").alias("at")).agg(F.max(F.length("text")).alias("size")).groupBy(
        "lang").agg(F.sum("size").alias("size")).collect()
    if not sizes:
        return fit_models({})
    wanted = min(characters, in_all / len(sizes))
    share = F.create_map(*[F.lit(value) for row in sizes for value in (row.lang, min(1.0, wanted / row.size))])
    place = F.pmod(F.xxhash64("piece"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = usable.select(
        "lang", share[F.col("lang")].alias("share"), F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("piece")
    ).where(place < F.col("share")).select("lang", "piece").distinct()
    texts: dict[str, list[bytes]] = {}
    for row in sample.collect():
        texts.setdefault(row.lang, []).append(row.piece.encode())
    return fit_models({lang: sorted(own) for lang, own in texts.items()})


def language_of(text: Column, models: ByteModels) -> Column:
    """``struct(lang_pred, score)`` of a text; see :func:`identify`."""
    shared = SparkSession.active().sparkContext.broadcast(models)

    @F.arrow_udf("lang_pred string, score double")
    def found_in(texts: pa.Array) -> pa.Array:
        known = shared.value
        found = [(UNDETERMINED, 0.0) if text is None or not known.languages else known.predict(text)
                 for text in utf8_rows(texts)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return found_in(F.when(text.rlike(r"\p{L}"), text))


def identify(docs: DataFrame, models: ByteModels, id_col: str = "doc_id") -> DataFrame:
    """``(id, lang_pred, score)`` of every whole text; only the text decides.

    Null texts and texts without a letter are ``und`` with score 0, as are all
    texts if no language was learned. Of languages that code a text equally
    short, the first in code point order is given. Repeated rows stay repeated.
    """
    return docs.select(F.col(id_col).alias("id"), language_of(F.col("text"), models).alias("found")).select(
        "id", "found.*")
