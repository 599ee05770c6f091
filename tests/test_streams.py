"""Streams over many small landed files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockroom.sources.store import TableStore
from stockroom.streaming import feeds

SCHEMA = ("sale_id bigint, customer_id bigint, product_id bigint, quantity double, sale_amount double, "
          "sale_date date, region string, load_ts timestamp, source_file string")


@pytest.fixture
def landing(spark, tmp_path):
    """60 files of one made-up sale each, over three days."""
    rows = [(i, 2, 3, 1.0, 0.5, dt.date(2025, 1, 1 + i % 3), "North", dt.datetime(2025, 2, 1), f"{i}.csv") for i in range(60)]
    spark.createDataFrame(rows, SCHEMA).repartitionByRange(60, "sale_id").write.parquet(str(tmp_path / "landing"))
    return str(tmp_path / "landing")


def _batches(checkpoint):
    return len([f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()])


def test_daily_revenue_takes_small_files_at_once_and_keeps_days_in_few_tasks(spark, landing, tmp_path):
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        out = feeds.daily_revenue_stream(spark, landing, TableStore(spark, str(tmp_path / "store"), "small_files"),
                                         str(tmp_path / "checkpoint"), SCHEMA)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    assert sorted(map(tuple, out.collect())) == [(dt.date(2025, 1, d), 10.0, 20) for d in (1, 2, 3)]
    assert _batches(tmp_path / "checkpoint") == 1
    assert len([f for f in os.listdir(tmp_path / "checkpoint/state/0") if f.isdigit()]) == feeds.DATE_TASKS


def test_clean_sales_stream_takes_small_files_at_once(spark, landing, tmp_path):
    out = feeds.clean_sales_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "checkpoint"), SCHEMA)
    assert sorted(r.sale_id for r in out.collect()) == list(range(60))
    assert _batches(tmp_path / "checkpoint") == 1


def test_ingest_sales_stream_takes_small_files_at_once(spark, landing, tmp_path):
    out = feeds.ingest_sales_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "checkpoint"), SCHEMA)
    assert sorted(r.sale_id for r in out.collect()) == list(range(60))
    assert _batches(tmp_path / "checkpoint") == 1


def test_a_large_load_in_one_file_is_stored_by_many_tasks(spark, tmp_path):
    """One made-up load of 60,000 customers in a single file."""
    load = spark.range(60_000).select(
        F.col("id").alias("customer_id"), *[F.sha2(F.concat(F.lit(c), "id"), 512).alias(c) for c in ("name", "email", "city", "state")],
        F.lit(dt.date(2025, 1, 1)).alias("signup_date"), F.lit("1").alias("phone"), F.lit(dt.datetime(2025, 2, 1)).alias("load_ts"))
    load.coalesce(1).write.parquet(str(tmp_path / "landing"))
    out = feeds.customers_cdc_stream(spark, str(tmp_path / "landing"), TableStore(spark, str(tmp_path / "store"), "one_file"),
                                     str(tmp_path / "checkpoint"), load.schema)
    assert out.count() == 60_000
    stored = os.listdir(tmp_path / "checkpoint-history/batch=0")
    assert len([f for f in stored if f.endswith(".parquet")]) > 1
