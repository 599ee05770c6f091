"""Repeated passages against a plain search. All texts here are made up for the tests."""

import random
import re

import numpy as np

from stockroom.llm.fm_index import FmIndex
from stockroom.llm.passage_dedup import cut_repeats, repeated_passages


def plain(docs, words):
    """For each document, the words that stay, by looking up every window seen before."""
    seen, out = set(), {}
    for i, text in sorted(docs):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(own)
        for at in range(len(own) - words + 1):
            window = tuple(own[at:at + words])
            if window in seen:
                gone[at:at + words] = [True] * words
            seen.add(window)
        out[i] = (" ".join(w for w, g in zip(own, gone) if not g), len(own), sum(gone))
    return out


def made_up(seed):
    """Documents with copies, shared passages in new surroundings and texts that repeat themselves."""
    pick = random.Random(seed)
    word = lambda: pick.choice("abcdefghijklmnopqrstuvwxyz") * pick.randint(1, 3)
    shared = [" ".join(word() for _ in range(pick.randint(5, 40))) for _ in range(4)]
    docs = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(pick.randint(0, 30))), pick.choice(shared),
                 " ".join(word() for _ in range(pick.randint(0, 5))), pick.choice(shared)]
        docs.append((i, "\n".join(parts)))
    docs += [(60, docs[3][1]), (61, docs[3][1] + " end"), (62, None), (63, ""), (64, "a b " * 100), (65, "x " * 70),
             (66, " \t\n"), (67, "ß　ü é " * 12)]
    return docs


def test_index_finds_longest_matches_and_first_places():
    draw = np.random.default_rng(1)
    for _ in range(60):
        text = draw.integers(0, draw.integers(1, 6), draw.integers(4, 50))
        index, listed = FmIndex(text, 4), text.tolist()
        ends = np.arange(4, len(text) + 1)
        length, low, high = index.matches(ends, 4)
        places = lambda part: [i for i in range(len(text) - len(part) + 1) if listed[i:i + len(part)] == part]
        for end, found in zip(ends, length):
            longest = max((n for n in range(1, 5) if len(places(listed[end - n:end])) > 1), default=0)
            assert found == longest
        whole = length == 4
        assert index.earliest(low[whole], high[whole]).tolist() == [
            places(listed[end - 4:end])[0] for end in ends[whole]]


def test_cuts_equal_a_plain_search(spark):
    docs = made_up(5)
    # Columns that clash with names used inside.
    table = spark.createDataFrame([(i, t, "s", 1) for i, t in docs], "doc_id long, text string, key string, words int")
    found = {r.id: (r.text, r.n_words, r.n_removed) for r in cut_repeats(table, words=6).collect()}
    assert found == plain(docs, words=6)


def test_crowded_keys_and_small_shards_change_nothing(spark):
    docs = spark.createDataFrame(made_up(8), "id long, text string").where("text is not null")

    def windows(**limits):
        return {(r.id, at) for r in repeated_passages(docs, 6, **limits).collect() for at in range(r.start, r.start + r.size)}

    assert windows() == windows(crowd=0) == windows(crowd=3, shard_words=50) != set()


def test_null_ids_and_empty_tables(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (1, "a b c d")]
    found = cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"), words=3).collect()
    assert sorted(r.text for r in found) == ["a b c d"] * 3
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
