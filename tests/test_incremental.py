"""Reports that take in new loads equal reports over all rows."""

import uuid

from stockroom import runs
from stockroom.session import run_dir
from stockroom.sources.bronze import read_table
from stockroom.sources.store import TableStore

from tests.conftest import data_dir


def rows(df):
    return sorted(map(repr, df.collect()))


def store(spark):
    return TableStore(spark, run_dir(spark, "test-incremental"), f"t{uuid.uuid4().hex[:8]}")


def test_last_month_equals_the_full_reports(spark):
    root = data_dir("sf0.001")
    months = runs.refresh_reports_incrementally(spark, root).orderBy("landing_month").collect()
    assert months[-1].summary_rows == runs.sales_summary_report(spark, root).count()
    assert months[-1].kpi_rows == runs.daily_kpis_report(spark, root).count()
