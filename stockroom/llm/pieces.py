"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary, and back."""

from __future__ import annotations

import hashlib
import heapq
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.tables import utf8_rows

SPACE = "▁"
LETTER, MARK = "a-zA-ZÀ-ÖØ-öø-ɏ", ".,;:!?\n"
MOST_WORDS = 250_000
MOST_RANKED = 20_000
SLICE_BYTES = 1 << 22
Segmentation = tuple[float, list[int]]
Change = tuple[int, int, list[int]]


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Pieces by their characters; ``raw`` has each id's bytes for decoding.

    ``trie`` maps a piece's first character to ``(trie of what may follow, id
    in a list or None, score)``. A character without a piece, and U+2581
    itself, becomes its UTF-8 bytes. ``word`` matches stretches of text that
    no piece reaches across.
    """

    trie: dict[str, tuple]
    bytes_at: int
    byte_score: float
    raw: list[bytes]
    word: str


def _word_pattern(pieces: Iterable[str]) -> str:
    """Words with the spaces before them, parted from punctuation if no piece joins the two."""
    if any(re.search(f"[{LETTER}][{MARK}]|[{MARK}][{LETTER}]", piece) for piece in pieces):
        return " *[^ ]+| +"
    return f" *(?:[{LETTER}]++(?=[ {MARK}]|$)|[{MARK}]++(?=[ {LETTER}]|$)|[^ ]+)| +"


def _trie(pieces: dict[str, tuple[int, float]]) -> dict[str, tuple]:
    root: dict[str, tuple] = {}
    for piece in sorted(pieces, key=len, reverse=True):
        node = root
        for char in piece[:-1]:
            node = node.setdefault(char, ({}, None, 0.0))[0]
        number, score = pieces[piece]
        node[piece[-1]] = (node.get(piece[-1], ({},))[0], [number], score)
    return root


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte pieces.

    Where the file scores pieces by merge rank (whole numbers), a piece of
    rank r scores -ln(1 + r), as if pieces occurred in inverse proportion to
    their rank; log probabilities are taken as they are.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                    or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(s == int(s) for s in scores.values()):
        scores = {i: -math.log1p(-s) for i, s in scores.items()}
    pieces = {model.id_to_piece(i): (i, s) for i, s in scores.items()}
    raw = [b""] * len(ids)
    for piece, (i, _) in pieces.items():
        raw[i] = piece.replace(SPACE, " ").encode()
    bytes_at = model.piece_to_id("<0x00>")
    for value in range(256):
        raw[bytes_at + value] = bytes([value])
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("pieces that reach over a space are not supported")
    return Vocabulary(_trie(pieces), bytes_at, min(scores.values()) - 10, raw, _word_pattern(pieces))


def _as_bytes(char: str, vocabulary: Vocabulary) -> tuple[list[int], float]:
    coded = char.encode()
    return [vocabulary.bytes_at + b for b in coded], vocabulary.byte_score * len(coded)


def _marked(word: str) -> str:
    return word.replace(SPACE, "\0").replace(" ", SPACE)


def best_way(word: str, vocabulary: Vocabulary) -> tuple[list[int], float, float]:
    """Viterbi search: the best ids of a word, their score, and the second best score."""
    text, size, trie = _marked(word), len(word), vocabulary.trie
    best, second = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1)
    last: list[tuple] = [()] * (size + 1)
    for start in range(size):
        first_here, second_here = best[start], second[start]
        node = trie
        for end in range(start, size):
            step = node.get(text[end])
            if step:
                node, own, score = step
            else:
                own = None
            if own is None:
                if end == start:
                    own, score = _as_bytes(word[start], vocabulary)
                elif step:
                    continue
                else:
                    break
            total = first_here + score
            if total > best[end + 1]:
                second[end + 1] = max(best[end + 1], second_here + score)
                best[end + 1] = total
                last[end + 1] = (start, own)
            elif total > second[end + 1]:
                second[end + 1] = total
            if not step:
                break
    ids: list[int] = []
    at = size
    while at:
        at, own = last[at]
        ids = own + ids
    return ids, best[size], second[size]


def n_best(word: str, vocabulary: Vocabulary, n: int) -> list[Segmentation]:
    """The ``n`` best ``(score, ids)`` of a word, best first; fewer if there are no more.

    Forward, Viterbi search scores the best way to each position of the
    lattice. Backward from the end, A* search extends suffixes by one piece.
    The forward score of what is left is exactly what the best completion
    adds, so complete ways come out in order. Of ways that score alike (to six
    places) the one nearest to completion goes first, else long runs of one
    character would be searched in all their equal ways.
    """
    text = _marked(word)
    best = [0.0] + [-math.inf] * len(word)
    ending: list[list[tuple[int, list[int], float]]] = [[] for _ in best]
    for start in range(len(word)):
        step = vocabulary.trie.get(text[start])
        if not step or step[1] is None:
            ending[start + 1].append((start, *_as_bytes(word[start], vocabulary)))
        end = start + 1
        while step:
            if step[1]:
                ending[end].append((start, *step[1:]))
            step = step[0].get(text[end]) if end < len(text) else None
            end += 1
        # All ways that end here start earlier, so its best score is now final.
        best[start + 1] = max(best[at] + score for at, _, score in ending[start + 1])
    found: list[Segmentation] = []
    count = 0
    waiting: list[tuple] = [(0.0, len(word), 0, 0.0, None)]
    while waiting and len(found) < n:
        _, at, _, suffix, path = heapq.heappop(waiting)
        if at == 0:
            ids: list[int] = []
            while path:
                ids += path[0]
                path = path[1]
            found.append((suffix, ids))
            continue
        for start, own, score in ending[at]:
            count += 1
            total = suffix + score
            heapq.heappush(waiting, (round(-(total + best[start]), 6), start, count, total, (own, path)))
    return found


class _Words(dict):
    """A number for each word; the lists hold the words' best ids, scores and losses.

    The ids are packed in bytes, which join fast and which Python's garbage
    collector need not visit. A word's loss is what its second best way scores
    less than its best.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.ids: list[bytes] = []
        self.scores = array("d")
        self.losses = array("d")

    def __missing__(self, word: str) -> int:
        ids, score, second = best_way(word, self.vocabulary)
        self[word] = number = len(self.ids)
        self.ids.append(array("i", ids).tobytes())
        self.scores.append(score)
        self.losses.append(score - second)
        return number


class Encoder:
    """Segments whole texts.

    The lattice of a text is a chain of the lattices of its words, as no piece
    reaches across them, so a word's best way is found once for many
    occurrences.
    """

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n = vocabulary, n
        self.split = re.compile(vocabulary.word).findall
        self.words = _Words(vocabulary)
        self.n_best = lru_cache(MOST_RANKED)(lambda word: n_best(word, vocabulary, n))

    def encode(self, text: str) -> tuple[np.ndarray, list[float], list[list[Change]]]:
        """Best ids, the ``n`` best scores, and how each other segmentation differs from the best.

        A change ``(at, length, ids)`` puts ``ids`` in place of ``length``
        pieces from position ``at`` of the best.
        """
        if len(self.words) > MOST_WORDS:
            self.words = _Words(self.vocabulary)
        words, known = self.split(" " + text), self.words
        numbers = list(map(known.__getitem__, words))
        own = list(map(known.ids.__getitem__, numbers))
        row = np.array(numbers, np.int32)
        ids = np.frombuffer(b"".join(own), np.int32)
        losses = np.frombuffer(known.losses).take(row)
        total = float(np.frombuffer(known.scores).take(row).sum())
        ranked: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        ways: dict[int, list[Segmentation]] = {}
        # Only the n - 1 words that lose least by their second way can differ in the n best.
        others = min(self.n - 1, len(losses))
        for at in sorted(np.argpartition(losses, others - 1)[:others].tolist()) if others else ():
            ways[at] = self.n_best(words[at])
            ranked = heapq.nsmallest(self.n, (
                (lost + ways[at][0][0] - way[0], (*changes, (at, k)) if k else changes)
                for lost, changes in ranked for k, way in enumerate(ways[at])))
        changed = [[(sum(map(len, own[:at])) // 4, len(own[at]) // 4, ways[at][k][1]) for at, k in changes]
                   for _, changes in ranked[1:]]
        return ids, [total - lost for lost, _ in ranked], changed


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``SLICE_BYTES`` of text, so that what is made of one stays small."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column).cast(pa.binary())), 0).to_numpy()
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def _spelled(ids: pa.ListArray, raw: pa.Array) -> pa.Array:
    """The text of each list of ids, without the space that encoding put before it."""
    ends = np.append(0, np.cumsum(pc.list_value_length(ids)))
    joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), raw.take(ids.flatten())),
                            pa.scalar(b"", pa.large_binary()))
    return pc.utf8_slice_codeunits(joined.cast(pa.large_string()), 1).cast(pa.string())


def encode(docs: DataFrame, vocabulary: Vocabulary, n: int = 3, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``(id, ids, scores, others, decoded_sha256)`` of every whole text.

    ``ids`` is the best segmentation, ``scores`` the totals of the ``n`` best,
    and ``others`` tells how the second, third ... differ from the best; see
    :func:`other_ids`. Like the model, encoding puts one space before the
    text, and decoding removes it. ``decoded_sha256`` is the digest of the text
    that decoding ``ids`` gives, so a reader can tell that none was lost. Null
    counts as empty; repeated rows stay repeated.

    One worker does all of this for a text. It keeps the ways of up to
    ``MOST_WORDS`` words while its task lasts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    change = pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, raw = Encoder(shared.value, n), pa.array(shared.value.raw, pa.large_binary())
        for batch in (part for whole in batches for part in _slices(whole, 1)):
            found = [encoder.encode((text or b"").decode()) for text in utf8_rows(batch.column(1))]
            ends = np.cumsum([0] + [len(f[0]) for f in found])
            flat = np.concatenate([np.empty(0, np.int32), *(f[0] for f in found)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            digests = [hashlib.sha256(text).hexdigest() for text in utf8_rows(_spelled(ids, raw))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), ids, pa.array([f[1] for f in found], pa.list_(pa.float64())),
                pa.array([f[2] for f in found], pa.list_(pa.list_(change))), pa.array(digests, pa.string())],
                ["id", "ids", "scores", "others", "decoded_sha256"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(of_batches, (
        f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, scores array<double>, "
        "others array<array<struct<at:int,length:int,ids:array<int>>>>, decoded_sha256 string"))


def other_ids(ids: list[int], changes: list[Change]) -> list[int]:
    """The whole segmentation that ``changes`` to the best one describe."""
    out, at = [], 0
    for start, length, own in changes:
        out += ids[at:start] + list(own)
        at = start + length
    return out + ids[at:]


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with a column ``decoded`` (replacing one so named): the text of its ``ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        return _spelled(ids, pa.array(shared.value.raw, pa.large_binary()))

    return encoded.withColumn("decoded", text_of("ids"))
