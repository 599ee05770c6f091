"""Runnable jobs over a folder of bronze tables.

Each function takes ``(spark, bronze_dir)`` plus optional parameters, reads
the bronze Parquet tables it needs from ``bronze_dir``, and returns the
job's result as a DataFrame. Jobs that publish tables write them under the
session's shared folder (``spark.checkpoint.dir``) into a fresh store.
"""

from __future__ import annotations

import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockroom.plans import bronze as bronze_checks
from stockroom.plans import analysis, compare, forecast, gold, governance, incremental, refresh, retention, silver, synth
from stockroom.plans.ingest import FEEDS, LandingLoader
from stockroom.session import run_dir
from stockroom.sources import bronze
from stockroom.sources.csv_io import read_csv, write_csv, write_csv_per_value
from stockroom.sources.landing import inferred_types
from stockroom.sources.store import TableStore

CANONICAL_REGIONS = ("North", "South", "East", "West", "Central")


def _read(spark, root, name):
    return bronze.read_table(spark, root, name)


def _store(spark: SparkSession, env: str | None = None) -> TableStore:
    """A fresh store; without ``env`` its databases get a name of their own,
    so one-off runs in a session never see each other's tables."""
    return TableStore(spark, run_dir(spark, "store"), env or f"run{uuid.uuid4().hex[:8]}")


def _sales_clean(spark, root, run_ts=None) -> DataFrame:
    raw = _read(spark, root, bronze.SALES)
    return silver.clean_sales(raw, run_ts if run_ts is not None else bronze.latest_load_ts(raw))


def _suppliers_clean(spark, root, run_ts=None) -> DataFrame:
    raw = _read(spark, root, bronze.SUPPLIERS)
    return silver.clean_suppliers(raw, run_ts if run_ts is not None else bronze.latest_load_ts(raw))


def _customers(spark, root) -> DataFrame:
    return silver.customers_dimension(_read(spark, root, bronze.CUSTOMERS))


def _products(spark, root, null_safe=False) -> DataFrame:
    return silver.products_dimension(_read(spark, root, bronze.PRODUCTS), null_safe)


def _default_as_of(spark, root):
    return _read(spark, root, bronze.SALES).agg(F.max("sale_date")).first()[0]


def _published(store, layer, name, df, *order) -> DataFrame:
    out = store.publish(layer, name, df, comment=governance.COMMENTS.get(name),
                        properties=governance.annotation_properties(name))
    return out.orderBy(*order) if order else out


# --- silver ---------------------------------------------------------------

def clean_sales(spark, root, run_ts=None):
    """Cleaned sales, written as the silver ``sales_clean`` table."""
    return _published(_store(spark), "silver", "sales_clean", _sales_clean(spark, root, run_ts))


def clean_suppliers(spark, root, run_ts=None):
    """Cleaned suppliers, written as the silver ``suppliers_clean`` table."""
    return _published(_store(spark), "silver", "suppliers_clean",
                      _suppliers_clean(spark, root, run_ts))


def dedup_sales_by_id(spark, root, run_ts=None):
    """Cleaned sales with one row per sale id (latest date, then latest load)."""
    raw = _read(spark, root, bronze.SALES)
    return silver.dedup_sales(raw, run_ts if run_ts is not None else bronze.latest_load_ts(raw))


def customers_latest_snapshot(spark, root, run_ts=None):
    """All customer rows deduplicated at once into one latest row per id."""
    raw = _read(spark, root, bronze.CUSTOMERS)
    return silver.customers_snapshot(raw, run_ts if run_ts is not None else bronze.latest_load_ts(raw))


def customers_scd1_refresh(spark, root):
    """Replay the customer loads into a stored type 1 dimension, load by load."""
    return refresh.refresh_customers(_read(spark, root, bronze.CUSTOMERS), _store(spark))


def customers_dimension(spark, root):
    """The customer dimension rebuilt from all loads in one pass."""
    return _customers(spark, root)


def products_scd2_refresh(spark, root):
    """Replay the product loads into a stored type 2 dimension, load by load."""
    return refresh.refresh_products(_read(spark, root, bronze.PRODUCTS), _store(spark))


def products_dimension(spark, root):
    """The product dimension rebuilt from all loads in one pass."""
    return _products(spark, root)


def products_scd2_null_safe(spark, root):
    """The product dimension where a change to or from NULL opens a version."""
    return _products(spark, root, null_safe=True)


def scd2_reapply_idempotent(spark, root):
    """Build the product dimension, then apply the newest load once more."""
    raw = _read(spark, root, bronze.PRODUCTS)
    store = _store(spark)
    refresh.refresh_products(raw, store)
    return refresh.refresh_products(raw, store, reapply_last=True)


def create_clean_tables_once(spark, root, run_times=("2026-09-01 00:00:00Z", "2026-09-02 00:00:00Z")):
    """Create the cleaned sales and supplier tables; runs after the first leave them alone."""
    store = _store(spark)
    for run_ts in run_times:
        refresh.publish_clean_tables(store, _read(spark, root, bronze.SALES), _read(spark, root, bronze.SUPPLIERS),
                                     run_ts, only_new=True)
    return store.read("silver", "sales_clean")


def promote_products_dimension(spark, root, source="dev", target="uat"):
    """Build the product dimension in one environment and carry it into another."""
    stores = [TableStore(spark, run_dir(spark, "store"), env) for env in (source, target)]
    refresh.refresh_products(_read(spark, root, bronze.PRODUCTS), stores[0], rebuild=True)
    return refresh.promote_products(*stores)


# --- gold -----------------------------------------------------------------

def sales_summary_report(spark, root):
    """Revenue and growth by region, category and year, published to gold."""
    df = gold.sales_summary(_sales_clean(spark, root), _products(spark, root))
    return _published(_store(spark), "gold", "sales_summary", df,
                      F.col("region").asc_nulls_first(), F.col("category").asc_nulls_first(),
                      F.col("year").asc_nulls_first())


def sales_summary_current_versions(spark, root):
    """Revenue by region, category and year under each product's current version."""
    return gold.sales_summary(_sales_clean(spark, root), _products(spark, root), current_only=True)


def customer_metrics_report(spark, root):
    """Lifetime value, type and value segment per customer, published to gold."""
    df = gold.customer_metrics(_sales_clean(spark, root), _customers(spark, root))
    return _published(_store(spark), "gold", "customer_metrics", df,
                      F.col("customer_clv").desc_nulls_last())


def customer_last_purchase_report(spark, root):
    """Last purchase and activity for every customer, published to gold."""
    df = gold.customer_last_purchase(_customers(spark, root), _sales_clean(spark, root))
    return _published(_store(spark), "gold", "customer_last_purchase", df,
                      F.col("days_since_last_purchase").desc_nulls_last())


def customer_last_purchase_masked(spark, root, groups=()):
    """The last-purchase report with emails masked for the reader's groups."""
    report = gold.customer_last_purchase(_customers(spark, root), _sales_clean(spark, root))
    return governance.mask_report_email(report, groups).orderBy(F.col("days_since_last_purchase").desc_nulls_last())


def customer_recency_as_of(spark, root, as_of=None):
    """Days since each customer's last purchase, measured from a given date."""
    as_of = as_of or _default_as_of(spark, root)
    return gold.customer_recency(_customers(spark, root), _sales_clean(spark, root), as_of)


def customers_lapsed_90_days(spark, root, as_of=None):
    """Customers who bought before but not in the 90 days up to a given date."""
    as_of = as_of or _default_as_of(spark, root)
    return gold.lapsed_customers(_customers(spark, root), _sales_clean(spark, root), as_of)


def customer_purchase_sequence(spark, root):
    """Each customer's sales in order with previous and next dates and position."""
    return gold.purchase_sequence(_sales_clean(spark, root))


def signup_cohorts(spark, root):
    """Per signup month: customers, buyers, repeat buyers and revenue."""
    return gold.signup_cohorts(_customers(spark, root), _sales_clean(spark, root))


def segment_order_value(spark, root):
    """Average order value per value segment: revenue divided by orders."""
    return gold.segment_order_value(_sales_clean(spark, root))


def daily_kpis_report(spark, root):
    """Daily revenue with rolling, running and grand totals, published to gold."""
    df = gold.daily_kpis(_sales_clean(spark, root))
    return _published(_store(spark), "gold", "daily_kpis", df, F.col("sale_date").asc_nulls_first())


def daily_kpis_calendar_windows(spark, root):
    """Daily revenue with true 7-day and 30-day calendar windows."""
    return gold.daily_kpis(_sales_clean(spark, root), calendar=True)


def daily_moving_averages(spark, root):
    """Daily revenue with 7-row and 30-row moving averages."""
    return gold.daily_moving_averages(_sales_clean(spark, root))


def product_sales_totals(spark, root):
    """Units, revenue and distinct orders per sales product id."""
    return gold.product_sales_totals(_sales_clean(spark, root))


def supplier_performance(spark, root):
    """Per supplier of current products: counts, units, revenue, mean revenue."""
    return gold.supplier_performance(_products(spark, root), _sales_clean(spark, root))


def product_price_history(spark, root):
    """Every product version with the price before it and the change."""
    return gold.price_history(_products(spark, root))


def category_sales_rank(spark, root):
    """Rank of every current product in its category by units sold."""
    return gold.category_sales_rank(_products(spark, root), _sales_clean(spark, root))


def product_percent_rank(spark, root):
    """Percent rank, category share and mean of current products' revenue."""
    return gold.product_percent_rank(_products(spark, root), _sales_clean(spark, root))


def product_analytics_report(spark, root):
    """Per current product with sales: rank, price change, supplier totals."""
    df = gold.product_analytics(_sales_clean(spark, root), _products(spark, root),
                                _suppliers_clean(spark, root))
    return _published(_store(spark), "gold", "product_analytics", df)


def approx_daily_distinct_orders(spark, root):
    """Estimated distinct orders per sale date (HLL sketches)."""
    return gold.approx_daily_orders(_sales_clean(spark, root))


def approx_distinct_buyers_by_region(spark, root):
    """Estimated distinct buyers per region and month (HLL sketches)."""
    return gold.approx_buyers_by_region(_sales_clean(spark, root))


def approx_customer_value_quantiles(spark, root):
    """Approximate quantiles of customer lifetime value."""
    return gold.approx_value_quantiles(_sales_clean(spark, root))


# --- analyses -------------------------------------------------------------

def sales_fact_as_sold(spark, root):
    """Every sale once, with its product as it was that day and its customer's town."""
    return analysis.sales_as_sold(dedup_sales_by_id(spark, root), _products(spark, root), _customers(spark, root))


def supplier_monthly_statements(spark, root):
    """What was sold of each supplier's products per month, written as a CSV folder per supplier."""
    statements = analysis.supplier_statements(sales_fact_as_sold(spark, root), _read(spark, root, bronze.SUPPLIERS))
    path = run_dir(spark, "supplier-statements")
    write_csv_per_value(statements, path, "supplier_id")
    return read_csv(spark, f"{path}/*", statements.schema)


def customer_cohort_repeat_rate(spark, root):
    """Per signup month, buyers who bought again within 30, 90 and 180 days."""
    return analysis.cohort_repeat_rates(_customers(spark, root), dedup_sales_by_id(spark, root))


def revenue_reconciliation(spark, root):
    """Per month, why the revenue of the sales summary differs from what landed."""
    return analysis.revenue_reconciliation(_read(spark, root, bronze.SALES), dedup_sales_by_id(spark, root),
                                           _products(spark, root))


def price_change_effect(spark, root):
    """Units and revenue in the 30 days before and after each price change."""
    return analysis.price_change_effects(_products(spark, root), dedup_sales_by_id(spark, root))


def product_companions(spark, root):
    """Per product, the five others that most of its customers also bought."""
    return analysis.product_companions(_sales_clean(spark, root))


def product_demand_forecast(spark, root, month=None):
    """Units of each product expected in a month, by default the one before that of the latest sale."""
    sales = _sales_clean(spark, root)
    return forecast.product_demand(sales, month or forecast.month_before_latest(sales) or datetime.date(1970, 1, 1))


def customer_change_log(spark, root):
    """Every change that a customer load made to a known customer, with old and new value."""
    return analysis.customer_changes(_read(spark, root, bronze.CUSTOMERS))


def revenue_as_known(spark, root):
    """Each month's revenue as it was known at every month end since."""
    return analysis.revenue_as_known(_read(spark, root, bronze.SALES))


# --- reports kept up to date batch by batch ---------------------------------

def _landing_months(df):
    month = F.trunc(silver.utc_date("load_ts"), "month")
    return df.withColumn("landing_month", month)


def refresh_reports_incrementally(spark, root):
    """The sales summary and daily KPIs after each month's landed files; rows and revenue of both."""
    sales = _landing_months(_read(spark, root, bronze.SALES))
    products = _landing_months(_read(spark, root, bronze.PRODUCTS))
    store = _store(spark)
    months = sales.select("landing_month").union(products.select("landing_month")).distinct().orderBy("landing_month").collect()
    rows = []
    for (month,) in months:
        sums = incremental.take_in_sales(store, silver.clean_sales(sales.where(F.col("landing_month") == month), None),
                                         month.year * 100 + month.month)
        dimension = refresh.refresh_products(products.where(F.col("landing_month") <= month), store,
                                             arrived=products.where(F.col("landing_month") == month))
        rows.append((month, *incremental.publish_reports(store, sums, dimension)))
    return spark.createDataFrame(rows, "landing_month date, summary_rows bigint, summary_revenue double, "
                                       "kpi_rows bigint, kpi_revenue double")


def orders_and_buyers_by_period(spark, root):
    """Exact distinct orders and buyers per day, month, year and overall, by region and in total."""
    return incremental.orders_and_buyers(incremental.take_in_orders(_store(spark), _sales_clean(spark, root), 1))


# --- governance -----------------------------------------------------------

def sales_secure_view(spark, root):
    """Cleaned sales without the audit stamp, published as the secure view.

    The cleaned sales are written as the silver table and the secure view is
    a live SQL projection of it, so no second copy of the sales is stored.
    """
    store = _store(spark)
    _published(store, "silver", "sales_clean", _sales_clean(spark, root))
    return store.publish_sql("gold", "sales_secure",
                             governance.sales_secure_sql(store.name("silver", "sales_clean")))


def sales_secure_row_filter(spark, root, allowed=CANONICAL_REGIONS):
    """Cleaned sales restricted to the regions a reader may see."""
    return governance.sales_row_filter(_sales_clean(spark, root), allowed)


def customers_masked_view(spark, root, groups=()):
    """The customer dimension with email and phone masked for the reader."""
    return _published(_store(spark), "gold", "customers_masked",
                      governance.customers_masked(_customers(spark, root), groups))


def mask_email_values(spark, root):
    """Every distinct stored email and its mask."""
    return governance.email_masks(_read(spark, root, bronze.CUSTOMERS))


def mask_phone_values(spark, root):
    """Every distinct stored phone and its mask."""
    return governance.phone_masks(_read(spark, root, bronze.CUSTOMERS))


def governance_annotations(spark, root):
    """Publish the annotated dimension and reports with tags and comments, then read the tags back."""
    store = _store(spark)
    customers = refresh.refresh_customers(_read(spark, root, bronze.CUSTOMERS), store, rebuild=True)
    sales = _sales_clean(spark, root)
    _published(store, "gold", "sales_summary", gold.sales_summary(sales, _products(spark, root)))
    _published(store, "gold", "customer_metrics", gold.customer_metrics(sales, customers))
    return governance.read_tags(spark, store, [("silver", "customers_clean"), ("gold", "sales_summary")])


def full_refresh_run(spark, root, env="", layers=refresh.LAYERS, run_ts=None):
    """Silver, gold and governance in one run (or chosen layers); objects and row counts."""
    tables = {n: _read(spark, root, n) for n in bronze.BRONZE_TABLES}
    run_ts = run_ts if run_ts is not None else bronze.latest_load_ts(tables[bronze.SALES])
    return refresh.full_refresh(spark, tables, _store(spark, env or "dev"), run_ts, layers)


def erase_inactive_customers(spark, root, as_of=None, days=180):
    """The customer feed after names, emails and phones of long inactive customers left every layer."""
    store = _store(spark)
    _published(store, "silver", "sales_clean", _sales_clean(spark, root))
    retention.store_customers(store, _read(spark, root, bronze.CUSTOMERS))
    return retention.erase_inactive(store, as_of, days)


def compare_environments(spark, root):
    """Rows that differ per table and report between all loads and all but the newest of each feed."""
    tables = _bronze_tables(spark, root)
    before = {name: df.where(F.col("load_ts").isNull() | (F.col("load_ts") < F.lit(bronze.latest_load_ts(df))))
              for name, df in tables.items()}
    stores = [_store(spark), _store(spark)]
    for store, feeds in zip(stores, (tables, before)):
        refresh.full_refresh(spark, feeds, store, bronze.latest_load_ts(tables[bronze.SALES]))
    return compare.compare_environments(*stores)


# --- bronze ---------------------------------------------------------------

def _bronze_tables(spark, root):
    return {n: _read(spark, root, n) for n in bronze.BRONZE_TABLES}


def bronze_row_counts(spark, root):
    """Row count of each bronze feed table."""
    return bronze_checks.row_counts(_bronze_tables(spark, root))


def feed_quality_report(spark, root):
    """Missing keys, exact copies and repeated keys of each bronze feed."""
    return bronze_checks.feed_quality(_bronze_tables(spark, root))


def late_sales_by_file(spark, root):
    """Per landing file: rows and how late they landed after their sale date."""
    return bronze_checks.late_sales_by_file(_read(spark, root, bronze.SALES))


def supplier_orphan_products(spark, root):
    """Current products whose supplier no supplier load delivered."""
    return bronze_checks.supplier_orphan_products(
        _products(spark, root), _read(spark, root, bronze.SUPPLIERS), _sales_clean(spark, root))


def region_cleanup_audit(spark, root):
    """Non-canonical sales region spellings, their rows and the region they mean."""
    return bronze_checks.region_spellings(_read(spark, root, bronze.SALES))


def orphan_sales_audit(spark, root):
    """Bronze sales naming a customer or product no feed delivered."""
    return bronze_checks.orphan_sales(_read(spark, root, bronze.SALES),
                                      _read(spark, root, bronze.CUSTOMERS),
                                      _read(spark, root, bronze.PRODUCTS))


# --- landing files --------------------------------------------------------

def _ingest(spark, root, feed):
    loader = LandingLoader(spark, run_dir(spark, "landing"))
    loader.load(_read(spark, root, bronze.FEED_LINES), feed)
    return loader.bronze(feed)


def ingest_customer_files(spark, root):
    """Load the customer landing files into bronze, each file once."""
    return _ingest(spark, root, "customers")


def ingest_product_files(spark, root):
    """Load the product landing files into bronze, each file once."""
    return _ingest(spark, root, "products")


def ingest_supplier_files(spark, root):
    """Load the supplier landing files into bronze, each file once."""
    return _ingest(spark, root, "suppliers")


def ingest_sale_files(spark, root):
    """Load the sales landing files into bronze, each file once."""
    return _ingest(spark, root, "sales")


def ingest_restart_after_stop(spark, root, first_files: int = 1):
    """Load each feed with stops: after ``first_files`` files, then a run
    stopped before its commit, then to completion, then once more."""
    lines = _read(spark, root, bronze.FEED_LINES)
    loader = LandingLoader(spark, run_dir(spark, "landing"))
    for feed in FEEDS:
        loader.load(lines, feed, max_files=first_files)
        loader.load(lines, feed, max_files=first_files, commit=False)
        loader.load(lines, feed)
        loader.load(lines, feed)
    return loader.file_report()


def infer_feed_schema(spark, root):
    """Column types a header-with-inference load would find per landing feed."""
    return inferred_types(_read(spark, root, bronze.FEED_LINES))


def export_feed_csv(spark, root, table: str = bronze.SALES):
    """Write a bronze table as a CSV folder and read it back with its types."""
    df = _read(spark, root, table)
    path = run_dir(spark, f"export-{table}")
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


# --- synthetic feeds and defect injection -----------------------------------

def _distinct_keys(spark, root, table, key):
    return _read(spark, root, table).where(F.col(key).isNotNull()).select(key).distinct().count()


def _written_feed(spark, df, name):
    path = run_dir(spark, f"generated-{name}")
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


def generate_customer_feed(spark, root, n=None, seed=42, domain="email.com"):
    """A customer feed sized like the bronze table, written as CSV."""
    n = n or _distinct_keys(spark, root, bronze.CUSTOMERS, "customer_id")
    return _written_feed(spark, synth.gen_customers(spark, n, seed, domain), "customers")


def generate_product_feed(spark, root, n=None, seed=42, suppliers=None):
    """A product feed sized like the bronze table, written as CSV."""
    n = n or _distinct_keys(spark, root, bronze.PRODUCTS, "product_id")
    return _written_feed(spark, synth.gen_products(spark, n, seed, suppliers), "products")


def generate_sale_feed(spark, root, n=None, seed=42, keys=500):
    """A sales feed sized like the bronze table, written as CSV."""
    n = n or _distinct_keys(spark, root, bronze.SALES, "sale_id")
    return _written_feed(spark, synth.gen_sales(spark, n, seed, keys), "sales")


def generate_supplier_feed(spark, root, n=None, seed=42, domain="company.com"):
    """A supplier feed sized like the bronze table, written as CSV."""
    n = n or _distinct_keys(spark, root, bronze.SUPPLIERS, "supplier_id")
    return _written_feed(spark, synth.gen_suppliers(spark, n, seed, domain), "suppliers")


def inject_nulls(spark, root, column="quantity", k=100, seed=42):
    """Bronze sales with a column blanked in exactly k seeded rows."""
    return synth.inject_nulls(_read(spark, root, bronze.SALES), column, k, seed)


def inject_duplicates(spark, root, k=60, pool_max_id=None, seed=42):
    """Bronze customers plus k exact copies drawn from a pool, shuffled."""
    raw = _read(spark, root, bronze.CUSTOMERS)
    pool = F.col("customer_id") <= F.lit(pool_max_id) if pool_max_id is not None else None
    return synth.inject_duplicates(raw, k, pool, seed)


def inject_key_collisions(spark, root, k=15, lo=1, hi=50, seed=42):
    """Bronze products with exactly k keys overwritten by existing ones."""
    return synth.inject_key_collisions(_read(spark, root, bronze.PRODUCTS), "product_id", k, lo, hi, seed)


def inject_orphan_keys(spark, root, k=50, seed=42, lo=None, hi=None):
    """Bronze sales with exactly k products pointed at ids that do not exist."""
    top = _read(spark, root, bronze.PRODUCTS).agg(F.max("product_id")).first()[0] or 0
    lo = lo if lo is not None else top + 1
    hi = hi if hi is not None else top + 50
    return synth.inject_orphan_keys(_read(spark, root, bronze.SALES), "product_id", k, lo, hi, seed)


def publish_dimension_swap(spark, root):
    """Rebuild both dimensions load by load; list every published state.

    Each load's next state is written to a folder of its own and the
    dimension's name is repointed in one catalog statement, so a reader
    always resolves the name to one whole state. One row per state:
    ``object_name``, ``version`` (1 = first load), ``last_load_ts``,
    ``row_count`` of that folder, and ``current`` for the state the name
    resolves to now. ``whole`` is false if that state's rows are not the name's.
    """
    store = _store(spark)
    with ThreadPoolExecutor(2) as both:  # neither dimension needs the other
        waiting = [both.submit(refreshed, _read(spark, root, table), store) for refreshed, table in (
            (refresh.refresh_customers, bronze.CUSTOMERS), (refresh.refresh_products, bronze.PRODUCTS))]
        dims = dict(zip([store.name("silver", name) for name in ("customers_clean", "products_scd2")],
                        [done.result() for done in waiting]))
    now = {name: dim.count() for name, dim in dims.items()}
    states = [(name, path, props) for name in dims for owner, path, props in store.history if owner == name]
    # One job counts every state.
    counts = reduce(DataFrame.unionAll, [
        spark.read.schema(dims[name].schema).parquet(path).agg(F.lit(i).alias("i"), F.count(F.lit(1)).alias("n"))
        for i, (name, path, _) in enumerate(states)])
    row_count = {r.i: r.n for r in counts.collect()}
    rows, seen = [], {}
    for i, (name, path, props) in enumerate(states):
        seen[name] = seen.get(name, 0) + 1
        rows.append((name.split(".")[-1], seen[name], int(props[refresh.LAST_LOAD]) if refresh.LAST_LOAD in props else None,
                     row_count[i], path == store.history_last(name), now[name]))
    out = spark.createDataFrame(rows, "object_name string, version int, last_load bigint, "
                                      "row_count bigint, current boolean, name_rows bigint")
    return out.select("object_name", "version", F.timestamp_micros("last_load").alias("last_load_ts"),
                      "row_count", "current",
                      (~F.col("current") | (F.col("row_count") == F.col("name_rows"))).alias("whole"))
