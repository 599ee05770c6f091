"""The command line runs jobs; scans read only the columns and rows they need."""

from stockroom import runs
from stockroom.__main__ import main
from stockroom.session import run_dir

from tests.conftest import data_dir


def test_cli_lists_and_writes(spark, capsys):
    main(["--list"])
    assert "sales_summary_report" in capsys.readouterr().out
    out = run_dir(spark, "test-cli")
    main(["daily_kpis_report", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == runs.daily_kpis_report(spark, data_dir("sf0.001")).count()


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "sales_raw" in line]


def test_quantity_filter_reaches_the_scan(spark):
    scans = _scans(runs.product_sales_totals(spark, data_dir("sf0.001")))
    assert scans and all("PushedFilters: [IsNotNull(quantity)]" in s for s in scans)


def test_reports_read_only_needed_columns(spark):
    for job in (runs.sales_summary_current_versions, runs.daily_kpis_calendar_windows,
                runs.customer_purchase_sequence):
        for scan in _scans(job(spark, data_dir("sf0.001"))):
            schema = scan.split("ReadSchema: ")[1]
            assert "source_file" not in schema and "load_ts" not in schema, (job.__name__, schema)
