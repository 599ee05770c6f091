"""Generated feeds have exact defect counts and do not depend on partitioning;
injectors change exactly the rows they promise."""

from pyspark.sql import functions as F

from stockroom.operators.pick import dense_index, pick_rows
from stockroom.plans import synth
from stockroom.sources.bronze import read_table

from tests.conftest import data_dir


def multiset(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_customers_have_planted_copies(spark):
    n = 1200
    df = synth.gen_customers(spark, n, seed=7)
    assert df.count() == n + 60
    assert df.select("customer_id").distinct().count() == n
    extra = df.groupBy(*df.columns).count().where("count > 1")
    assert extra.agg(F.sum(F.col("count") - 1)).first()[0] == 60
    assert extra.where(F.col("customer_id") > 1000).count() == 0
    assert df.where(F.col("signup_date") > "2026-07-31").count() == 0


def test_products_have_exact_null_prices_and_collisions(spark):
    df = synth.gen_products(spark, 500, seed=7)
    assert df.count() == 500
    assert df.where(F.col("price").isNull()).count() == 20
    assert df.select("product_id").distinct().count() >= 485
    assert df.where((F.col("supplier_id") < 1) | (F.col("supplier_id") > 100)).count() == 0


def test_sales_have_exact_orphans_and_null_quantities(spark):
    df = synth.gen_sales(spark, 5000, seed=7)
    assert df.count() == 5000 and df.select("sale_id").distinct().count() == 5000
    assert df.where(F.col("quantity").isNull()).count() == 100
    assert df.where(F.col("customer_id") > 500).count() == 50
    assert df.where(F.col("product_id") > 500).count() == 50
    two_places = F.col("sale_amount").cast("decimal(20,2)").cast("double")
    assert df.where(two_places != F.col("sale_amount")).count() == 0


def test_suppliers_have_exact_null_emails(spark):
    df = synth.gen_suppliers(spark, 100, seed=7)
    assert df.count() == 100 and df.where(F.col("contact_email").isNull()).count() == 10


def test_generation_ignores_partitioning(spark):
    a = multiset(synth.gen_sales(spark, 3000, seed=3))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = multiset(synth.gen_sales(spark, 3000, seed=3))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_pick_is_exact_with_copies_and_partition_free(spark):
    base = spark.createDataFrame([(1, "a")] * 500 + [(i, None) for i in range(300)], "k int, v string")
    for k in (0, 1, 37, 799, 800, 900):
        n = pick_rows(base, k, 5, "t").where("_picked").count()
        assert n == min(k, 800)
    a = multiset(pick_rows(base.repartition(2), 37, 5, "t"))
    b = multiset(pick_rows(base.repartition(9), 37, 5, "t"))
    assert a == b


def test_dense_index_numbers_every_row_once(spark):
    base = spark.createDataFrame([(1,)] * 50 + [(i,) for i in range(70)], "k int")
    idx = sorted(r[0] for r in dense_index(base, 1, "x").select("_index").collect())
    assert idx == list(range(120))


def test_inject_nulls(spark):
    raw = read_table(spark, data_dir("odd"), "sales_raw")
    before = raw.where(F.col("quantity").isNull()).count()
    out = synth.inject_nulls(raw, "quantity", 500, seed=1)
    after = out.where(F.col("quantity").isNull()).count()
    assert out.count() == raw.count() and 500 <= after <= 500 + before
    assert multiset(out.drop("quantity")) == multiset(raw.drop("quantity"))
    assert multiset(synth.inject_nulls(raw.repartition(5), "quantity", 500, seed=1)) == multiset(out)


def test_inject_duplicates(spark):
    raw = read_table(spark, data_dir("sf0.001"), "customers_raw")
    out = synth.inject_duplicates(raw, 40, F.col("customer_id") <= 100, seed=2)
    assert out.count() == raw.count() + 40
    extra = out.exceptAll(raw)
    assert extra.count() == 40 and extra.where(~(F.col("customer_id") <= 100)).count() == 0
    again = synth.inject_duplicates(raw.repartition(3), 40, F.col("customer_id") <= 100, seed=2)
    assert multiset(again) == multiset(out)


def test_inject_key_collisions_and_orphans(spark):
    raw = read_table(spark, data_dir("sf0.001"), "products_raw")
    out = synth.inject_key_collisions(raw, "product_id", 15, 1, 50, seed=4)
    changed = out.exceptAll(raw)
    assert out.count() == raw.count() and changed.count() <= 15
    assert changed.where((F.col("product_id") < 1) | (F.col("product_id") > 50)).count() == 0
    assert multiset(out.drop("product_id")) == multiset(raw.drop("product_id"))
    sales = read_table(spark, data_dir("sf0.001"), "sales_raw")
    top = raw.agg(F.max("product_id")).first()[0]
    orphaned = synth.inject_orphan_keys(sales, "product_id", 50, top + 1, top + 50, seed=4)
    assert orphaned.where(F.col("product_id") > top).count() - sales.where(F.col("product_id") > top).count() == 50


def test_value_lists_have_the_published_lengths():
    assert len(set(synth.CATEGORIES)) == 8 and len(set(synth.COUNTRIES)) == 10


def test_picks_are_exact_among_heavy_copies_and_leave_the_table_in_place(spark):
    df = spark.range(3000).selectExpr("if(id < 2000, 0, id) a", "if(id % 2 = 0 and id > 2000, null, 'x') b")
    for k in (0, 1, 7, 900, 2500, 3000, 4000):
        picked = pick_rows(df, k, 5, "test")
        assert picked.where("_picked").count() == min(k, 3000)
        assert multiset(picked.drop("_picked")) == multiset(df)
        assert multiset(picked) == multiset(pick_rows(df.repartition(5), k, 5, "test"))
