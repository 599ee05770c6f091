"""Finds the cheapest edits that give a damaged conversation a regular order of turns.

A regular conversation has no turns, or an optional system turn and then pairs
of a user and an assistant turn. Each turn is reduced to one symbol for its role
and fault. Different conversations share most of their symbol sequences, so the
distinct sequences are compressed with a grammar whose rules stand for frequent
neighbours, and each rule's edits are worked out once for all that use it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.tables import settle

BLOCK_TURNS = 500       # of a long conversation; its blocks are joined afterwards
LEAST_USES = 4          # of a pair of symbols that gets a rule
BATCH_SYMBOLS = 200_000  # compressed together
SHORT = 64

# Kept or changed turns: role initials, capital if cut off; o is any other role. x must go.
SYMBOLS = "xsuaoSUAO"
# What stands so far: nothing, a system turn, a user turn last, an assistant turn last.
NOTHING, SYSTEM, ASKED, ANSWERED = STATES = range(4)
AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): ASKED, (SYSTEM, "u"): ASKED, (ANSWERED, "u"): ASKED,
         (ASKED, "a"): ANSWERED}
NEEDED = {NOTHING: "user", SYSTEM: "user", ANSWERED: "user", ASKED: "assistant"}
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3

Rope = str | tuple            # a text, or two ropes one after the other
Edits = tuple[int, Rope]      # cost and initials of edits
Transfer = dict[tuple[int, int], Edits]


def spelled(rope: Rope) -> str:
    """The text of a rope."""
    out, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            waiting += (part[1], part[0])
    return "".join(out)


def _tied(a: Rope, b: Rope) -> Rope:
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= SHORT else (a, b)


def _offer(best: Transfer, at: tuple[int, int], cost: int, initials: Rope) -> None:
    known = best.get(at)
    if known is None or cost < known[0] or cost == known[0] and spelled(initials) < spelled(known[1]):
        best[at] = cost, initials


def then(a: Transfer, b: Transfer) -> Transfer:
    """Edits of one stretch of turns and then another: the min-plus product of their matrices.

    Of equal costs the initials first in the alphabet win. Every stretch of
    turns ends with the edit of a turn, not with an insertion, so no initials
    are the beginning of others for the same turns, and the order stays the
    same whatever follows.
    """
    best: Transfer = {}
    for (start, middle), (cost, initials) in a.items():
        for end in STATES:
            if (middle, end) in b:
                more, rest = b[middle, end]
                known = best.get((start, end))
                if known is None or cost + more <= known[0]:
                    _offer(best, (start, end), cost + more, _tied(initials, rest))
    return best


def _insertions() -> Transfer:
    """Turns put in between two others: none, one or two (more would only repeat)."""
    found: Transfer = {(state, state): (0, "") for state in STATES}
    for state in STATES:
        at = state
        for count in (1, 2):
            at = AFTER[at, NEEDED[at][0]]
            if (state, at) not in found:
                found[state, at] = INSERT * count, "I" * count
    return found


INSERTED = _insertions()


def _of_turn(symbol: str) -> Transfer:
    """What can be done about one turn, with insertions before it."""
    edits: Transfer = {(state, state): (DELETE, "D") for state in STATES}
    if symbol != "x":
        extra = CUT_OFF if symbol.isupper() else 0
        for (state, initial), end in AFTER.items():
            if initial == symbol.lower():
                _offer(edits, (state, end), extra, "K")
            elif initial != "s":
                _offer(edits, (state, end), REROLE + extra, "R")
    return then(INSERTED, edits)


def compress(sequences: list[np.ndarray], least_uses: int = LEAST_USES) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: the most frequent pair of neighbours becomes a new symbol, again and again.

    Returns the pairs, numbered from ``len(SYMBOLS)`` on, and the shortened sequences.
    """
    flat = np.concatenate([part for s in sequences for part in (s, [-1])]).astype(np.int64)
    rules: list[tuple[int, int]] = []
    while True:
        kinds = len(SYMBOLS) + len(rules)
        joined = (flat[:-1] >= 0) & (flat[1:] >= 0)
        pairs = flat[:-1] * kinds + flat[1:]
        counts = np.bincount(pairs[joined], minlength=1)
        top = int(counts.argmax())
        if counts[top] < max(2, least_uses):
            break
        at = np.flatnonzero(joined & (pairs == top))
        if top // kinds == top % kinds:
            # In a run of one symbol every second place starts a pair.
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[(at - first) % 2 == 0]
        rules.append((top // kinds, top % kinds))
        flat[at] = kinds
        flat = np.delete(flat, at + 1)
    return rules, [part[:-1] for part in np.split(flat, np.flatnonzero(flat < 0) + 1)[:-1]]


def transfers(sequences: list[str]) -> list[Transfer]:
    """The cheapest edits of each symbol sequence between any two states."""
    number = {symbol: i for i, symbol in enumerate(SYMBOLS)}
    rules, short = compress([np.array([number[c] for c in s]) for s in sequences])
    known = [_of_turn(symbol) for symbol in SYMBOLS]
    for left, right in rules:
        known.append(then(known[left], known[right]))
    out = []
    for sequence in short:
        whole = known[sequence[0]]
        for symbol in sequence[1:].tolist():
            whole = then(whole, known[symbol])
        out.append(whole)
    return out


_TRANSFER = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))


def _transfers_of(sequences: DataFrame) -> DataFrame:
    """``(sequence, transfer)`` for a table of distinct symbol sequences."""
    def worked_out(rows: list[str]) -> pa.RecordBatch:
        found = [[(start, end, cost, spelled(rope)) for (start, end), (cost, rope) in t.items()] for t in transfers(rows)]
        return pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.string()),
             pa.array([[dict(zip(("start", "end", "cost", "edits"), e)) for e in t] for t in found], _TRANSFER)],
            ["sequence", "transfer"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = [], 0
        for batch in batches:
            for sequence in batch.column(0).to_pylist():
                rows.append(sequence)
                total += len(sequence)
                if total > BATCH_SYMBOLS:
                    yield worked_out(rows)
                    rows, total = [], 0
        if rows:
            yield worked_out(rows)

    return sequences.mapInArrow(
        of_batches, "sequence string, transfer array<struct<start:int,end:int,cost:long,edits:string>>")


def _cheapest(way: Transfer) -> Edits:
    """The best way from no turns to a regular conversation, with what must follow the last turn."""
    whole = then(way, INSERTED)
    ends = [(whole[NOTHING, end][0], spelled(whole[NOTHING, end][1])) for end in (NOTHING, ANSWERED)
            if (NOTHING, end) in whole]
    return min(ends)


def _edits(blocks: DataFrame) -> DataFrame:
    """``(conversation, cost, audit)`` from the transfers of its blocks, one block after the other."""
    kind = blocks.schema["conversation"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        way, current = None, None
        for batch in batches:
            done: list[tuple] = []
            for row in batch.select(["conversation", "block", "transfer"]).to_pylist():
                if row["block"] == 0:
                    if way:
                        done.append((current, *_cheapest(way)))
                    way, current = {(NOTHING, NOTHING): (0, "")}, row["conversation"]
                way = then(way, {(e["start"], e["end"]): (e["cost"], e["edits"]) for e in row["transfer"]})
            yield _columns(done, batch.schema.field("conversation").type)
        if way:
            yield _columns([(current, *_cheapest(way))], batch.schema.field("conversation").type)

    def _columns(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        ids, costs, audits = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(costs, pa.int64()),
                                           pa.array(audits, pa.string())], ["conversation", "cost", "audit"])

    ordered = blocks.repartition("conversation").sortWithinPartitions("conversation", "block")
    return ordered.mapInArrow(of_batches, f"conversation {kind}, cost long, audit string")


@dataclass
class _Report:
    """Counts the faults of one conversation and digests its repaired turns as they pass by."""

    conversation: object
    cost: int
    audit: str
    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    at: int = 0
    state: int = NOTHING
    last: str | None = None
    turns: list[int] = field(default_factory=list)   # first, latest, how many
    digest: object = field(default_factory=hashlib.sha256)
    written: bool = False

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
        self.written = True
        self.state = AFTER[self.state, role[0]]

    def insert(self) -> None:
        while self.at < len(self.audit) and self.audit[self.at] == "I":
            self.write(NEEDED[self.state], "")
            self.at += 1

    def take(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        initial = role[:1]
        if self.last is not None and self.last + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last = initial
        if turn is not None:
            if not self.turns:
                self.turns = [turn, turn, 1]
            elif turn != self.turns[1]:
                self.turns[1:] = [turn, self.turns[2] + 1]
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self.write(role if edit == "K" else NEEDED[self.state], text)

    def row(self) -> tuple:
        self.insert()
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return (self.conversation, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost,
                self.audit, self.digest.hexdigest())


_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _reports(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """One report per conversation. Its edits come first, then its turns in order.

    The digest of a conversation needs its texts one after the other, so one
    task reads them, batch by batch, and holds none.
    """
    kind = turns.schema["conversation"].dataType.simpleString()
    headed = turns.select("conversation", "at", "turn", "role", "text", "fault",
                          F.lit(None).cast("long").alias("cost"), F.lit(None).cast("string").alias("audit")).unionByName(
        edits.withColumn("at", F.lit(0)), allowMissingColumns=True)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, kinds = None, None
        for batch in batches:
            kinds = batch.schema.field(0).type
            done = []
            for conversation, at, turn, role, text, fault, cost, audit in zip(*(c.to_pylist() for c in batch.columns)):
                if at == 0:
                    if report:
                        done.append(report.row())
                    report = _Report(conversation, cost, audit)
                else:
                    report.take(turn, role, text, fault)
            yield _columns(done, kinds)
        if report:
            yield _columns([report.row()], kinds)

    def _columns(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
        columns = list(zip(*rows)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conversation", *_COLUMNS])

    ordered = headed.repartition("conversation").sortWithinPartitions("conversation", "at")
    return ordered.mapInArrow(of_batches, f"conversation {kind}, gaps long, blank long, duplicate long, truncated long, "
                                          "illegal long, cost long, audit string, repaired_sha256 string")


def repair(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by ``turn`` (null first), then role and text; null roles and texts
    count as empty. A turn's first fault counts: ``blank`` (only white space),
    ``duplicate`` (role and text stood earlier) or ``truncated`` (the last
    character is none of ``.!?``). ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles may not follow each other.

    Edits: keep a turn (K, costs 0), make it a user or assistant turn (R, 3),
    delete it (D, 4; blank and duplicate turns must go) and insert an empty turn
    (I, 3). A truncated turn that stays costs 3 more. ``audit`` has the initials
    of the cheapest edits in order, of equal ones the first in the alphabet;
    ``repaired_sha256`` is the digest of ``role:text`` of the repaired turns, one a
    line. Null is a conversation of its own; an empty table gives no rows.
    """
    rows = turns.select(F.col("conv_id").alias("conversation"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = settle(rows.withColumn("at", F.row_number().over(order)), "turns")
    same = Window.partitionBy("conversation", "said").orderBy("at")
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    faults = numbered.select("conversation", "at", F.substring("role", 1, 1).alias("initial"), end.alias("end"),
                             F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")).alias("said")).select(
        "conversation", "at", "initial",
        F.when(F.col("end") == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("end").isin(".", "!", "?"), "truncated").alias("fault"))
    faults = settle(faults, "faults")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(
        F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    blocks = settle(faults.groupBy("conversation", F.floor((F.col("at") - 1) / block_turns).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", symbol.alias("symbol")))).alias("turns")).select(
        "conversation", "block", F.array_join("turns.symbol", "").alias("sequence")), "blocks")
    known = settle(_transfers_of(blocks.select("sequence").distinct()), "transfers")
    edits = _edits(blocks.join(known, "sequence").select("conversation", "block", "transfer"))
    marked = numbered.join(faults.where("fault is not null").select(
        F.col("conversation").alias("c"), F.col("at").alias("a"), "fault"),
        F.col("conversation").eqNullSafe(F.col("c")) & (F.col("at") == F.col("a")), "left").drop("c", "a")
    return _reports(marked, edits).withColumnRenamed("conversation", "conv_id")
