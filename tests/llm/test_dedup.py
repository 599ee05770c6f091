"""Deduplication of lines, texts, fingerprints and vectors against brute force.

All texts and vectors here are made up for the tests.
"""

import hashlib
import re

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from stockroom.llm import embedding_dedup, exact_dedup, line_dedup, simhash
from stockroom.llm.components import connected_components

DOCS = "doc_id long, text string, keys string"
SHARED, OTHER = "This line is in several texts", "another line that is shared"
TEXTS = [
    (5, f"{SHARED}\nonly here, in five\nshort", "x"), (2, f"  {SHARED.upper()} \t\n{OTHER}\n{OTHER}", None),
    (9, f"{OTHER}\nshort\n{SHARED}\n\n", "y"), (7, None, None), (8, "", "z"), (11, "short\nshort", ""),
    (12, "a  b\tc " * 3, ""), (13, "a b c " * 3, ""), (14, "é" * 9 + "\n" + "ü" * 10, ""), (15, "ü" * 10, ""),
]


def kept(texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line).strip(" \t\n\r\x0b\x0c")
    holders = {}
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    return {doc: "\n".join(line for line in (text or "").split("\n")
                           if len(key(line)) < 10 or min(holders[key(line)]) == doc) for doc, text in texts.items()}


def test_shared_lines_stay_in_the_smallest_document(spark):
    docs = spark.createDataFrame(TEXTS, DOCS)
    rows = line_dedup.clean(docs, line_dedup.insert(docs)).collect()
    texts = {doc: text for doc, text, _ in TEXTS}
    assert {r.doc_id: r.text for r in rows} == kept(texts)
    assert {r.doc_id: r.n_lines for r in rows} == {d: (t or "").count("\n") + 1 for d, t in texts.items()}
    assert {r.doc_id: r["keys"] for r in rows} == {doc: other for doc, _, other in TEXTS}


def test_inserts_and_deletions_equal_a_new_index(spark):
    docs = spark.createDataFrame(TEXTS, DOCS)
    index = line_dedup.insert(docs.where("doc_id > 8"), line_dedup.insert(docs.where("doc_id <= 8")))
    left = docs.where("doc_id not in (2, 15)")
    rows = line_dedup.clean(left, line_dedup.delete(index, docs.where("doc_id in (2, 15)"))).collect()
    assert {r.doc_id: r.text for r in rows} == kept({d: t for d, t, _ in TEXTS if d not in (2, 15)})
    assert line_dedup.clean(docs.limit(0), line_dedup.insert(docs.limit(0))).count() == 0


def test_cuckoo_filter_holds_what_was_inserted_and_fills_up_safely():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(70_000)]
    known = line_dedup.CuckooFilter()
    known.insert(keys[:20_000])
    known.delete(keys[:5_000])
    known = line_dedup.CuckooFilter(known.state())
    assert known.holds(keys[5_000:20_000]).all()
    assert known.holds(keys[20_000:]).mean() < 0.01 and known.holds(keys[:5_000]).mean() < 0.01
    known.insert(keys[20_000:])
    assert known.full and line_dedup.CuckooFilter(known.state()).holds(keys).all()


def test_exact_copies_with_any_filter_size(spark):
    docs = spark.createDataFrame([*TEXTS, (1, "a b\nc" * 3, ""), (12, "a  b\tc " * 3, "")], DOCS)
    groups = {}
    for row in docs.collect():
        groups.setdefault(re.sub("[ \t\n\r\x0b\x0c]+", " ", row.text or ""), []).append(row.doc_id)
    wanted = sorted((d, min(g), len(g), d == min(g)) for g in groups.values() for d in g)
    for bits in (1 << 10, 64):  # the small filter takes nearly every row for a copy
        found = exact_dedup.exact_copies(docs, most_bits=bits).drop("digest").collect()
        assert sorted(map(tuple, found)) == wanted
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def test_few_unique_rows_are_shuffled_however_many_there_are(spark):
    for rows in (1_000, 20_000):
        digests = spark.range(rows).select("id", exact_dedup.text_digest(F.col("id").cast("string")).alias("digest"))
        parts, bits = exact_dedup.digest_slices(digests, 1 << 14)
        assert bits <= 1 << 14 and sum(part.count() for part in parts) == rows
        assert sum(exact_dedup.possible_copies(part, bits).where("possible").count() for part in parts) < 0.03 * rows


@settings(max_examples=30, deadline=None)
@given(st.lists(st.sampled_from(["A", "b", "cc", "É", "\n", "\t "]), max_size=12))
def test_fingerprint_follows_its_definition(parts):
    import xxhash
    text = " ".join(parts)
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42)
              for i in range(max(1, len(words) - 2))] if words else []
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 3) % (1 << 64) == bits


def test_near_fingerprints_link_like_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-2**63, 2**63 - 1, 12)
    values = sorted({int(c) ^ int(np.int64(1) << np.int64(a)) ^ int(np.int64(b > 20) << np.int64(b))
                     for c in centres for a, b in rng.integers(0, 64, (25, 2))} | {0, -1})
    groups = {v: v for v in values}
    for a in values:
        for b in values:
            if ((a ^ b) % (1 << 64)).bit_count() <= 2 and groups[a] != groups[b]:
                low, high = sorted((groups[a], groups[b]))
                groups = {v: low if g == high else g for v, g in groups.items()}
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for long_list in (1, 4, 1000):
        links = simhash.near_fingerprints(distinct, 2, long_list)
        found = {v: v for v in values} | {r.node: r.component for r in connected_components(links, "a", "b").collect()}
        assert found == groups


def test_components_of_long_chains(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = connected_components(chain.union(spark.createDataFrame([(90, 80), (80, 80)], "a long, b long")), "a", "b")
    assert {r.node: r.component for r in found.collect()} == {**{i: 0 for i in range(60)}, 80: 80, 90: 80}


def test_near_duplicate_documents_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(400))
    docs = spark.createDataFrame([(3, long), (4, long.upper().replace(" ", "\n")), (1, None), (2, " \n"), (6, "one two"), (6, "one two")],
                                 "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    assert sorted(r.doc_id for r in simhash.one_per_group(docs).collect()) == [1, 3, 6, 6]
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_vectors_link_like_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=8) * 0.25], i % 2) for i in range(240)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 0), (302, [2 * x for x in rows[0][1]], 0)]
    odd = [(400, None, 0), (401, [0.0] * 8, 0), (402, [float("nan")] * 8, 0), (403, rows[0][1], None),
           (404, [None, 1.0], 0), (405, [float("inf")] * 8, 0), (406, [], 0), (407, [1.0, 0.0], 0)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    links = {i: {j for j, _, other in rows if j != i and other == label and units[i] @ units[j] >= 0.93}
             for i, _, label in rows} | {i: set() for i, *_ in odd}
    reach = {i: i for i in links}
    while any(reach[j] < reach[i] for i in links for j in links[i]):
        reach = {i: min([reach[i], *(reach[j] for j in links[i])]) for i in links}
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    for sizes in ({}, {"per_cell": 20, "most_rows": 16}):
        found = embedding_dedup.near_vectors(vectors, 0.93, **sizes).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
            i: (len(links[i]), reach[i], reach[i] == i) for i in links}
    assert embedding_dedup.near_vectors(vectors.limit(0)).count() == 0
    named = vectors.where("vec_id < 40").withColumn("label", F.concat(F.lit("class "), "label"))
    same = lambda rows: sorted(map(tuple, embedding_dedup.near_vectors(rows, 0.93, per_cell=20).collect()))
    assert same(named) == same(vectors.where("vec_id < 40"))
