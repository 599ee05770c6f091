"""Stages of the document pipeline. All texts here are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

pytest.importorskip("stockroom.llm")

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def languages(spark, rows):
    docs = spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, (text, lang) in enumerate(rows)], COLUMNS)
    found = corpus_pipeline.known_language(spark, docs, "")
    assert found.columns == docs.columns
    return {r.doc_id: (r.text, r.lang) for r in found.collect()}


def test_predicted_language_is_written(spark):
    taught = [(f"tik tok tak {i}", "aa") for i in range(20)] + [(f"molo malu mila {i}", "bb") for i in range(20)]
    found = languages(spark, [*taught, ("tak tik tok tak", None), ("molo malu mila 21 molo malu mila", "aa"), ("12 !", "aa"), (None, "bb")])
    assert len(found) == 42
    assert found[40] == ("tak tik tok tak", "aa") and found[41] == ("molo malu mila 21 molo malu mila", "bb")


def test_documents_stay_if_no_language_can_be_learned(spark):
    found = languages(spark, [("tik tok", None), ("a" * 20_001, None), ("12", "aa")])
    assert {i: lang for i, (_, lang) in found.items()} == {0: None, 1: None}


def test_shared_lines_go_and_other_columns_stay(spark):
    docs = spark.createDataFrame(
        [(1, "a line that is shared\nown", "en", "s", 25, "x"), (2, "A line that is shared \nmine", "en", None, 27, None),
         (3, None, None, "s", None, "z")], COLUMNS + ", n_lines string").withColumn("_dropped", F.lit(7))
    found = corpus_pipeline.unique_lines(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [
        (1, "a line that is shared\nown", "en", "s", 25, "x", 7), (2, "mine", "en", None, 4, None, 7),
        (3, "", None, "s", 0, "z", 7)]


def test_stages_run_on_each_other(spark, tmp_path):
    words = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(30)]
    rows = [(i, text, "en", f"s{i % 2}", len(text or "")) for i, text in enumerate([*words, words[3], "12 34", None])]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} <= set(range(31)) and len({r.doc_id for r in found}) > 20
    for r in found:
        assert r.decoded_sha256 == hashlib.sha256((words[r.doc_id] if r.doc_id < 30 else "").encode()).hexdigest()


def test_encoding_gives_other_segmentations_and_the_text_back(spark):
    text = "naïve  cats, and dogs"
    row = corpus_pipeline.encoded(spark, spark.createDataFrame([(1, text, "en", "s", len(text))], COLUMNS), "").first()
    assert (row.doc_id, row.lang, row.source) == (1, "en", "s")
    assert len(row.scores) == 3 and len(row.others) == 2 and row.score == max(row.scores)
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
