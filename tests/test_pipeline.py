"""The whole run, CSV round trips, and plan properties."""

import uuid

import pytest

from stockroom import runs
from stockroom.plans import refresh
from stockroom.session import run_dir
from stockroom.sources import bronze
from stockroom.sources.store import TableStore

from tests.conftest import data_dir


def test_full_refresh_twice_and_gold_alone(spark):
    root = data_dir("sf0.001")
    tables = {n: bronze.read_table(spark, root, n) for n in bronze.BRONZE_TABLES}
    store = TableStore(spark, run_dir(spark, "test-run"), f"t{uuid.uuid4().hex[:8]}")
    ts = bronze.latest_load_ts(tables["sales_raw"])
    first = sorted(tuple(r) for r in refresh.full_refresh(spark, tables, store, ts).collect())
    again = sorted(tuple(r) for r in refresh.full_refresh(spark, tables, store, ts).collect())
    gold = sorted(tuple(r) for r in refresh.full_refresh(spark, tables, store, ts, layers=["gold"]).collect())
    assert first == again and gold == [r for r in first if r[0] == "gold"]
    counts = {name: n for _, name, n in first}
    assert counts["customers_clean"] == runs.customers_dimension(spark, root).count()
    assert counts["sales_secure"] == counts["sales_clean"]
    assert store.properties("gold", "sales_summary")["data_classification"] == "internal"
    # Tags and comments that were lost come back when the governance layer runs alone.
    name = store.name("gold", "customer_metrics")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name.replace('customer_metrics', 'sales_summary')}")
    assert store.comment("gold", "customer_metrics") is None
    refresh.full_refresh(spark, tables, store, ts, layers=["governance"])
    assert "Owner" in store.comment("gold", "customer_metrics")


def test_create_only_keeps_first_clean_tables(spark):
    root = data_dir("sf0.001")
    tables = {n: bronze.read_table(spark, root, n) for n in bronze.BRONZE_TABLES}
    store = TableStore(spark, run_dir(spark, "test-create"), f"t{uuid.uuid4().hex[:8]}")
    ts = bronze.latest_load_ts(tables["sales_raw"])
    refresh.full_refresh(spark, tables, store, ts, layers=["silver"])
    before = store.history_last(store.name("silver", "sales_clean"))
    refresh.full_refresh(spark, tables, store, ts, layers=["silver"], create_only=True)
    assert store.history_last(store.name("silver", "sales_clean")) == before


def test_orphan_audit_sorts_no_sales(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = runs.orphan_sales_audit(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Sort" not in plan and "ShuffledHashJoin" in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


@pytest.mark.parametrize("name", [
    "sales_summary_current_versions", "customer_purchase_sequence", "daily_kpis_calendar_windows",
    "product_percent_rank", "supplier_performance", "orphan_sales_audit", "feed_quality_report",
    "approx_daily_distinct_orders", "products_dimension", "customers_dimension", "dedup_sales_by_id",
    "infer_feed_schema"])
def test_plans_stay_in_the_jvm(spark, name):
    df = getattr(runs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_clean_tables_are_created_once(spark):
    root = data_dir("odd")
    created = runs.create_clean_tables_once(spark, root)
    assert _rows(created) == _rows(runs.clean_sales(spark, root, "2026-09-01 00:00:00Z"))


def test_only_the_missing_clean_table_is_created(spark):
    store = TableStore(spark, run_dir(spark, "test-once"), f"t{uuid.uuid4().hex[:8]}")
    sales, suppliers = (bronze.read_table(spark, data_dir("odd"), n) for n in ("sales_raw", "suppliers_raw"))
    refresh.publish_clean_tables(store, sales.limit(0), suppliers.limit(0), "2026-09-01")
    spark.sql(f"DROP VIEW {store.name('silver', 'suppliers_clean')}")
    refresh.publish_clean_tables(store, sales, suppliers, "2026-09-02", only_new=True)
    assert store.read("silver", "sales_clean").isEmpty()
    assert not store.read("silver", "suppliers_clean").isEmpty()


def test_promoted_dimension_is_the_built_one_each_time(spark):
    names = [f"t{uuid.uuid4().hex[:8]}" for _ in range(2)]
    for scale in ("odd", "sf0.001"):
        promoted = runs.promote_products_dimension(spark, data_dir(scale), *names)
        assert _rows(promoted) == _rows(runs.products_dimension(spark, data_dir(scale)))


def test_promotion_refuses_values_that_do_not_fit(spark):
    stores = [TableStore(spark, run_dir(spark, "test-promote"), f"t{uuid.uuid4().hex[:8]}") for _ in range(2)]
    runs_of = runs.products_dimension(spark, data_dir("odd"))
    stores[0].publish("silver", "products_scd2", runs_of)
    before = _rows(refresh.promote_products(*stores))
    wide = runs_of.selectExpr("* except (price)", "cast(123456789012.5 as decimal(20,2)) as price")
    stores[0].publish("silver", "products_scd2", wide)
    with pytest.raises(Exception):
        refresh.promote_products(*stores)
    assert _rows(stores[1].read("silver", "products_scd2")) == before


def test_governance_annotations_read_back(spark):
    tags = runs.governance_annotations(spark, data_dir("sf0.001"))
    assert {r.object_name for r in tags.collect()} == {"customers_clean", "sales_summary"}
