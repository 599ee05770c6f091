"""Conversation repair against trying every edit. All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np

from stockroom.llm import conversation_repair as repairs

COLUMNS = "conv_id long, turn long, role string, text string"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen
                   else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def every_repair(turns):
    """Cost, initials and result of each way to edit up to three turns, with up to two insertions at a place."""
    choices = []
    for (role, text), fault in zip(turns, faults(turns)):
        own = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            cut = 3 if fault else 0
            own += [(cut, "K", [(role, text)])] + [(3 + cut, "R", [(new, text)]) for new in ("user", "assistant")]
        choices.append(own)
    added = [(3 * n, "I" * n, [(r, "") for r in roles]) for n in range(3)
             for roles in itertools.product(("user", "assistant"), repeat=n)]
    slots = [added] + [s for own in choices for s in (own, added)]
    for way in itertools.product(*slots):
        result = [turn for _, _, part in way for turn in part]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in result)):
            yield sum(w[0] for w in way), "".join(w[1] for w in way), result


def test_cheapest_of_every_edit(spark):
    pick = random.Random(4)
    turns = {i: [(pick.choice(["user", "assistant", "system", "tool", ""]), pick.choice(["Hi.", "no", " ", "Yes!"]))
                 for _ in range(pick.randint(1, 3))] for i in range(40)}
    rows = [(i, n, role, text) for i, own in turns.items() for n, (role, text) in enumerate(own)]
    found = {r.conv_id: r for r in repairs.repair(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert len(found) == 40
    for i, own in turns.items():
        cost, audit, result = min(every_repair(own), key=lambda way: way[:2])
        said = "\n".join(f"{role}:{text}" for role, text in result)
        assert (found[i].cost, found[i].audit) == (cost, audit)
        assert found[i].repaired_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert [found[i].blank, found[i].duplicate, found[i].truncated] == [
            faults(own).count(kind) for kind in ("blank", "duplicate", "truncated")]


def test_long_conversation_in_blocks(spark):
    pick = random.Random(6)
    rows = [(1, n, pick.choice(["user", "assistant"]), f"Turn {n}" + pick.choice([".", ""])) for n in range(700)]
    rows += [(None, None, None, None), (None, 5, "user", "Hi."), (None, 5, "user", "Hi."), (None, 8, "assistant", "Oh.")]
    table = spark.createDataFrame(rows, COLUMNS)
    whole, parts = [{r.conv_id: r for r in repairs.repair(table, n).collect()} for n in (1000, 7)]
    assert whole == parts and len(whole[1].audit) >= 700
    assert whole[None][1:8] == (2, 1, 1, 0, 2, 8, "DKDK")
    assert repairs.repair(table.limit(0)).count() == 0


def test_grammar_gives_the_sequences_back():
    draw = np.random.default_rng(3)
    sequences = [draw.integers(0, 3, draw.integers(1, 40)) for _ in range(50)] + [np.zeros(30, int)]
    rules, short = repairs.compress(sequences)

    def spread(symbol):
        if symbol < len(repairs.SYMBOLS):
            return [symbol]
        return [s for part in rules[symbol - len(repairs.SYMBOLS)] for s in spread(part)]

    assert [[s for symbol in own for s in spread(symbol)] for own in short] == [s.tolist() for s in sequences]
    assert sum(map(len, short)) < sum(map(len, sequences)) / 2
