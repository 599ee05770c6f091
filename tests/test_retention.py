"""Erasing personal data, and comparing environments."""

import datetime
import glob
import os
import uuid

from pyspark.sql import functions as F

from stockroom import runs
from stockroom.plans import compare, retention, silver
from stockroom.session import run_dir
from stockroom.sources.store import TableStore

from tests.conftest import data_dir

DAY = datetime.date(2024, 7, 1)


def store(spark):
    return TableStore(spark, run_dir(spark, "test-retention"), f"t{uuid.uuid4().hex[:8]}")


def test_erased_values_are_in_no_folder(spark):
    st = store(spark)
    # Made up for the test: customer 1 stopped buying 181 days before, customer 2 180 days before, 3 never bought.
    customers = spark.createDataFrame(
        [(i, f"Name{i}", f"n{i}@example.com", "Town", "XX", DAY, f"555-000{i}", load, "f")
         for i in (1, 2, 3, None) for load in (datetime.datetime(2024, 1, 1), datetime.datetime(2024, 2, 1)) * 2],
        "customer_id long, name string, email string, city string, state string, signup_date date, phone string, "
        "load_ts timestamp, source_file string")
    sales = spark.createDataFrame(
        [(1, 1, DAY - datetime.timedelta(181)), (2, 2, DAY - datetime.timedelta(180)), (3, None, DAY), (4, 1, None)],
        "sale_id long, customer_id long, sale_date date").select(
        "*", F.lit(1).alias("product_id"), F.lit(1.0).alias("quantity"), F.lit(2.0).alias("sale_amount"),
        F.lit("North").alias("region"), F.lit(None).cast("timestamp").alias("load_ts"), F.lit("s").alias("source_file"))
    st.publish("silver", "sales_clean", silver.clean_sales(sales, None))
    retention.store_customers(st, customers, part_rows=4)
    kept = st.parts("bronze", "customers_raw")
    found = retention.erase_inactive(st).collect()
    assert len(found) == 16
    for row in found:
        erased = [row.name, row.email, row.phone] == [None] * 3
        assert erased == (row.customer_id == 1) and row.city == "Town"
    now = st.parts("bronze", "customers_raw")
    assert len(kept) > 1 and sum(now[n] != kept[n] for n in kept) == 1
    for folder in {os.path.dirname(f) for f in glob.glob(f"{st.root}/**/*.parquet", recursive=True)}:
        rows = spark.read.parquet(folder)
        for column in {"name", "email", "phone"} & set(rows.columns):
            assert rows.where(F.col(column).contains("1")).isEmpty(), folder
    written = len(st.history)
    assert sorted(map(repr, retention.erase_inactive(st).collect())) == sorted(map(repr, found))
    assert len(st.history) == written


def test_row_differences_pair_copies_one_to_one(spark):
    left = spark.createDataFrame([("a", 1)] * 3 + [(None, 2), ("B", 3)], "k string, updated_at int")
    right = spark.createDataFrame([("a", 9)] * 2 + [(None, 7), ("b", 3)], "k string, updated_at int")
    assert tuple(compare.row_differences(left, right).first()) == (5, 4, 2, 1)
    assert tuple(compare.row_differences(right, left).first()) == (4, 5, 1, 2)
    assert tuple(compare.row_differences(left, left).first()) == (5, 5, 0, 0)
    assert tuple(compare.row_differences(left.limit(0), right.limit(0)).first()) == (0, 0, 0, 0)


def test_environments_differ_by_the_newest_load(spark):
    found = {r.object_name: r for r in runs.compare_environments(spark, data_dir("sf0.001")).collect()}
    assert len(found) == 11
    for r in found.values():
        assert r.source_rows - r.source_only == r.target_rows - r.target_only
    assert found["sales_clean"].source_only > 0 == found["sales_clean"].target_only
