"""What the jobs over text tables return. All texts here are made up for the tests."""

import zlib

from stockroom.llm import queries


def test_sources_come_near_their_targets(spark, tmp_path):
    docs = [(i, f"s{i % 3}" if i < 290 else None, "w " * (1 + i * 37 % 90)) for i in range(360)]
    spark.createDataFrame(docs, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sums = {}
    for r in queries.documents_in_source_mix(spark, str(tmp_path)).collect():
        assert r.taken <= 3 * r.size
        taken, target = sums.get(r.source, (0, r.target))
        sums[r.source] = taken + r.taken, target
    assert len(sums) == 4 and all(abs(taken - target) < 0.02 * target for taken, target in sums.values())
