"""Properties of the two dimensions: replay equals batch-by-batch, replays are
idempotent, keys have one open row and gapless versions, partitioning does
not matter."""

from pyspark.sql import functions as F

from stockroom.operators.scd1 import scd1_merge
from stockroom.plans import refresh, silver
from stockroom.session import run_dir
from stockroom.sources.bronze import read_table
from stockroom.sources.store import TableStore

from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


def store(spark):
    import uuid
    return TableStore(spark, run_dir(spark, "test-store"), f"t{uuid.uuid4().hex[:8]}")


def test_customer_replay_equals_load_by_load(spark):
    raw = read_table(spark, data_dir("odd"), "customers_raw")
    stepwise = refresh.refresh_customers(raw, store(spark))
    assert rows(stepwise) == rows(silver.customers_dimension(raw).select(*stepwise.columns))


def test_product_replay_equals_load_by_load_and_reapply_changes_nothing(spark):
    raw = read_table(spark, data_dir("odd"), "products_raw")
    st = store(spark)
    stepwise = refresh.refresh_products(raw, st)
    replay = silver.products_dimension(raw)
    assert rows(stepwise) == rows(replay.select(*stepwise.columns))
    again = refresh.refresh_products(raw, st, reapply_last=True)
    assert rows(again) == rows(stepwise)


def test_rerun_applies_no_new_load(spark):
    raw = read_table(spark, data_dir("sf0.001"), "customers_raw")
    st = store(spark)
    first = rows(refresh.refresh_customers(raw, st))
    assert rows(refresh.refresh_customers(raw, st)) == first


def test_one_open_row_and_gapless_versions(spark):
    for null_safe in (False, True):
        dim = silver.products_dimension(read_table(spark, data_dir("odd"), "products_raw"), null_safe)
        per_key = dim.groupBy("product_id").agg(
            F.sum(F.col("is_current").cast("int")).alias("open"),
            F.count(F.lit(1)).alias("n"), F.min("version").alias("lo"), F.max("version").alias("hi"))
        bad = per_key.where((F.col("open") != 1) | (F.col("lo") != 1) | (F.col("hi") != F.col("n")))
        assert bad.count() == 0
        closed = dim.where(~F.col("is_current") & F.col("end_date").isNull())
        assert closed.count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    raw = read_table(spark, data_dir("odd"), "products_raw")
    assert rows(silver.products_dimension(raw)) == rows(silver.products_dimension(raw.repartition(13)))
    craw = read_table(spark, data_dir("odd"), "customers_raw")
    assert rows(silver.customers_dimension(craw)) == rows(silver.customers_dimension(craw.repartition(7)))


def test_publish_keeps_tags_across_rewrites(spark):
    st = store(spark)
    raw = read_table(spark, data_dir("sf0.001"), "customers_raw")
    refresh.refresh_customers(raw.where(F.col("load_ts") < F.lit("2025-03-01").cast("timestamp")), st)
    refresh.refresh_customers(raw, st)
    props = st.properties("silver", "customers_clean")
    assert props["pii_level"] == "high" and props["column.email.pii_level"] == "high"
    assert "Owner" in (st.comment("silver", "customers_clean") or "")


def test_readers_see_whole_old_or_whole_new_state(spark):
    raw = read_table(spark, data_dir("sf0.001"), "products_raw")
    st = store(spark)
    loads = silver.loads_in_order(raw)
    first = raw.where(F.col("load_ts") <= silver.load_time(loads[0][0]))
    refresh.refresh_products(first, st)
    before = st.read("silver", "products_scd2")
    old_rows = rows(before)
    refresh.refresh_products(raw, st)
    assert rows(before) == old_rows
    after = st.read("silver", "products_scd2")
    assert rows(after) == rows(silver.products_dimension(raw))


def test_late_and_split_loads_are_not_lost(spark):
    for table, key, refreshed, whole in (
            ("customers_raw", "customer_id", refresh.refresh_customers, silver.customers_dimension),
            ("products_raw", "product_id", refresh.refresh_products, silver.products_dimension)):
        raw = read_table(spark, data_dir("sf0.001"), table)
        times = [load for load, *_ in silver.loads_in_order(raw)]
        part = F.pmod(F.xxhash64(key), F.lit(4)) == 1
        st = store(spark)
        for seen in (F.col("load_ts") < silver.load_time(times[3]),
                     ~((F.col("load_ts") == silver.load_time(times[2])) | (F.col("load_ts") == silver.load_time(times[4])) & part),
                     F.col("load_ts") > silver.load_time(times[0]), F.lit(True)):
            dim = refreshed(raw.where(seen), st)
        assert rows(dim) == rows(whole(raw).select(*dim.columns))


def test_an_empty_feed_gives_an_empty_dimension(spark):
    for table, refreshed in (("customers_raw", refresh.refresh_customers), ("products_raw", refresh.refresh_products)):
        assert refreshed(read_table(spark, data_dir("sf0.001"), table).limit(0), store(spark)).count() == 0


def test_loads_in_a_repeated_hour_stay_apart(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # 05:30 and 06:30 UTC are both 01:30 on that autumn day
        raw = spark.createDataFrame([(1, "a", 1762061400), (2, "b", 1762065000)], "customer_id long, name string, at long")
        raw = raw.select("customer_id", "name", *[F.lit(None).cast("string").alias(c) for c in ("email", "city", "state", "phone")],
                         F.lit(None).cast("date").alias("signup_date"), F.timestamp_seconds("at").alias("load_ts"))
        assert {r.customer_id for r in refresh.refresh_customers(raw, store(spark)).collect()} == {1, 2}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_load_rewrites_only_the_parts_with_its_keys(spark):
    columns = {"customers_raw": "customer_id", "products_raw": "product_id"}
    for table, refreshed, whole in (("customers_raw", refresh.refresh_customers, silver.customers_dimension),
                                    ("products_raw", refresh.refresh_products, silver.products_dimension)):
        raw = read_table(spark, data_dir("sf0.001"), table)
        name = {"customers_raw": "customers_clean", "products_raw": "products_scd2"}[table]
        st = store(spark)
        refreshed(raw, st, part_rows=10)
        before = st.parts("silver", name)
        assert len(before) >= 3
        # One known key arrives again in a load of its own, made up for the test.
        one = raw.where(F.col(columns[table]).isNotNull()).orderBy(columns[table]).limit(1)
        late = one.withColumn("load_ts", F.lit("2027-01-01").cast("timestamp"))
        both = raw.unionByName(late)
        dim = refreshed(both, st, part_rows=10, arrived=late)
        after = st.parts("silver", name)
        assert before.keys() == after.keys() and sum(before[n] != after[n] for n in before) == 1
        assert rows(dim) == rows(whole(both).select(*dim.columns)) == rows(st.read("silver", name))


def test_new_loads_are_merged_without_the_history(spark):
    raw = read_table(spark, data_dir("sf0.001"), "products_raw")
    cut = silver.load_time(silver.loads_in_order(raw)[4][0])
    st = store(spark)
    refresh.refresh_products(raw.where(F.col("load_ts") <= cut), st)
    # A history that cannot be read shows that it is not.
    broken = raw.withColumn("load_ts", F.raise_error(F.lit("history was read")).cast("timestamp"))
    dim = refresh.refresh_products(broken, st, arrived=raw.where(F.col("load_ts") > cut))
    assert rows(dim) == rows(silver.products_dimension(raw).select(*dim.columns))


def test_the_history_is_opened_only_for_late_loads(spark):
    raw = read_table(spark, data_dir("sf0.001"), "products_raw")
    loads = [load for load, *_ in silver.loads_in_order(raw)]
    last, newest = silver.load_time(loads[-2]), silver.load_time(loads[-1])
    st, opened = store(spark), []

    def history():
        opened.append(1)
        return raw

    refresh.refresh_products(raw.where(F.col("load_ts") < last), st)
    refresh.refresh_products(history, st, arrived=raw.where(F.col("load_ts") == newest))
    assert not opened
    dim = refresh.refresh_products(history, st, arrived=raw.where(F.col("load_ts") == last))
    assert opened and rows(dim) == rows(silver.products_dimension(raw).select(*dim.columns))


def test_a_single_part_is_written_by_all_tasks_that_hold_its_rows(spark):
    st = store(spark)
    df = spark.range(0, 100, 1, 4).withColumn("name", F.lit("x"))
    out = st.publish_parts("silver", "one_part", df, F.lit(0), [0])
    assert len(out.inputFiles()) == 4
    assert rows(out) == rows(df) == rows(st.read("silver", "one_part"))


def test_pending_loads_are_cleaned_in_one_pass(spark, monkeypatch):
    clean = silver.top_one_per_key
    for table, refreshed, whole in (("customers_raw", refresh.refresh_customers, silver.customers_dimension),
                                    ("products_raw", refresh.refresh_products, silver.products_dimension)):
        raw = read_table(spark, data_dir("sf0.001"), table)
        first = silver.load_time(silver.loads_in_order(raw)[0][0])
        st, passes = store(spark), []
        refreshed(raw.where(F.col("load_ts") == first), st)
        with monkeypatch.context() as patched:
            patched.setattr(silver, "top_one_per_key", lambda *args: passes.append(1) or clean(*args))
            dim = refreshed(raw, st)
        assert len(passes) == 1
        assert rows(dim) == rows(whole(raw).select(*dim.columns))


def test_a_small_load_is_merged_without_shuffling_the_dimension(spark):
    """Made-up rows: one known key, one new key and one that the load leaves alone."""
    columns = "customer_id long, name string, is_email_missing boolean"
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dim = spark.createDataFrame([(1, "old", True), (2, "kept", None)], columns)
        load = spark.createDataFrame([(1, None, False), (3, "new", True)], columns)
        for small in (True, False):
            out = scd1_merge(dim, load, "customer_id", insert_nulls=["is_email_missing"], small=small)
            assert rows(out) == [(1, None, False), (2, "kept", None), (3, "new", None)]
        plan = scd1_merge(dim, load, "customer_id", small=True)._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("BroadcastHashJoin") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
