"""Landing files load exactly once, with bad lines set aside, matching a
brute-force csv reading of the same lines."""

from stockroom.plans.ingest import FEEDS, LandingLoader
from stockroom.session import run_dir
from stockroom.sources.landing import FEED_TYPES, inferred_types

from tests import landing_check
from tests.conftest import data_dir


def test_ingest_matches_brute_force_and_reloads_nothing(spark):
    lines = spark.read.parquet(f"{data_dir('odd')}/feed_lines.parquet")
    plain = [r.asDict() for r in lines.collect()]
    loader = LandingLoader(spark, run_dir(spark, "test-landing"))
    for feed in FEEDS:
        loader.load(lines, feed)
        loader.load(lines, feed)
        good, bad = landing_check.expected(plain, feed)
        cols = [c for c, _ in FEED_TYPES[feed]] + ["file_name", "line_no"]
        got = sorted(repr(tuple(r[c] for c in cols)) for r in loader.bronze(feed).collect())
        assert got == sorted(repr(tuple(g.get(c) for c in cols)) for g in good)
        held = sorted((r.file_name, r.line_no) for r in loader.quarantine(feed).collect())
        assert held == sorted(bad)


def test_stop_before_commit_then_restart_loads_each_file_once(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/feed_lines.parquet")
    once = LandingLoader(spark, run_dir(spark, "test-once"))
    stopped = LandingLoader(spark, run_dir(spark, "test-stopped"))
    for feed in FEEDS:
        once.load(lines, feed)
        stopped.load(lines, feed, max_files=1)
        stopped.load(lines, feed, commit=False)
        stopped.load(lines, feed)
    a = sorted(tuple(r) for r in once.file_report().collect())
    b = sorted(tuple(r) for r in stopped.file_report().collect())
    assert a == b and len(a) > 0


def test_reordered_header_binds_by_name(spark):
    # Made-up landing lines: the second file lists price before category.
    rows = [("f1.csv", "products", 1, "product_id,product_name,category,price,supplier_id"),
            ("f1.csv", "products", 2, '1,"Lamp, big",Home,10.5,3'),
            ("f2.csv", "products", 1, "product_id,product_name,price,category,supplier_id"),
            ("f2.csv", "products", 2, "2,Desk,99.0,Office,4"),
            ("f2.csv", "products", 3, ""),
            ("f2.csv", "products", 4, "x,Chair,1.0,Office,4")]
    lines = spark.createDataFrame(rows, "file_name string, feed string, line_no int, line string")
    loader = LandingLoader(spark, run_dir(spark, "test-order"))
    loader.load(lines, "products")
    got = sorted((r.product_id, r.product_name, r.category, r.price) for r in loader.bronze("products").collect())
    assert got == [(1, "Lamp, big", "Home", 10.5), (2, "Desk", "Office", 99.0)]
    assert [(r.line_no, r.reason) for r in loader.quarantine("products").collect()] == [
        (4, "product_id is not a valid bigint")]
    types = {(r.column_name, r.data_type) for r in inferred_types(lines).collect()}
    assert ("product_id", "string") in types and ("price", "double") in types


def test_the_manifest_is_not_counted_by_one_task(spark):
    # Made-up landing lines.
    rows = [("f1.csv", "suppliers", 1, "supplier_id"), ("f1.csv", "suppliers", 2, "7"), ("f2.csv", "suppliers", 1, "supplier_id")]
    loader = LandingLoader(spark, run_dir(spark, "test-manifest"))
    run = loader.load(spark.createDataFrame(rows, "file_name string, feed string, line_no int, line string"), "suppliers")
    counts = loader._file_counts(spark.createDataFrame([("f1.csv",), ("f2.csv",)], "file_name string"), "suppliers", run)
    assert "Coalesce 1" not in counts._jdf.queryExecution().executedPlan().toString()
    assert counts.rdd.getNumPartitions() == 1
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, loader.manifest("suppliers").collect())) == [
        ("f1.csv", run, 1, 0), ("f2.csv", run, 0, 0)]
