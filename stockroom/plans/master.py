"""The whole pipeline in one run, from folders of CSV files to published reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stockroom.plans.ingest import LandingLoader
from stockroom.plans.refresh import LAYERS, full_refresh
from stockroom.sources.bronze import CUSTOMERS, FEED_COLUMNS, LANDING_COLUMNS, PRODUCTS, SALES, SUPPLIERS, latest_load_ts
from stockroom.sources.store import TableStore

TABLE_OF_FEED = {"customers": CUSTOMERS, "products": PRODUCTS, "suppliers": SUPPLIERS, "sales": SALES}


def load_times(files: DataFrame) -> DataFrame:
    """``(file_name, load_ts)``: one load per file, in the order of the names.

    A load takes the day written in its file's path (``2025-01-31``), or that of the
    file before it if the name has none or an earlier one; the first such files
    count from 1970. Microseconds keep the loads of a day apart.
    """
    before = Window.orderBy("file_name")  # one row per file
    day = F.try_to_date(F.regexp_extract("file_name", r"\d{4}-\d{2}-\d{2}", 0), "yyyy-MM-dd")
    micros = F.coalesce(F.max(F.unix_date(day)).over(before), F.lit(0)) * F.lit(86_400_000_000)
    return files.select("file_name", F.timestamp_micros(micros + F.row_number().over(before)).alias("load_ts"))


def bronze_table(loader: LandingLoader, feed: str) -> DataFrame:
    """A loaded feed with its load times, as the cleaning jobs read it."""
    times = load_times(loader.manifest(feed).select("file_name"))
    rows = loader.bronze(feed).join(times, "file_name").withColumnRenamed("file_name", "source_file")
    return rows.select(*FEED_COLUMNS[TABLE_OF_FEED[feed]], *LANDING_COLUMNS)


def run_from_folders(spark: SparkSession, folders: Mapping[str, str], loader: LandingLoader, store: TableStore,
                     base: str | None = None, layers: Iterable[str] = LAYERS) -> DataFrame:
    """Load the new files of each feed's folder, then clean, refresh and publish everything.

    ``folders`` maps feeds to their folders. Returns one row per object written with
    its row count: the bronze tables, then what :func:`full_refresh` writes. A feed
    without files gives empty tables.
    """
    for feed, folder in folders.items():
        loader.load_folder(folder, feed, base)
    counts = [("bronze", TABLE_OF_FEED[feed], loader.manifest(feed).agg(F.sum("rows_loaded")).first()[0] or 0)
              for feed in folders]
    tables = {TABLE_OF_FEED[feed]: bronze_table(loader, feed) for feed in folders}
    written = full_refresh(spark, tables, store, latest_load_ts(tables[SALES]), layers)
    return spark.createDataFrame(counts, written.schema).unionByName(written)
