"""Hand-worked cases for boundaries of the cleaning, dimension and report rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from stockroom.functions.money import rounded_ratio
from stockroom.plans import gold, governance, silver

D = dt.date
SALES_SCHEMA = ("sale_id bigint, customer_id bigint, product_id bigint, quantity double, "
                "sale_amount double, sale_date date, region string")
CUST_SCHEMA = ("customer_id bigint, name string, email string, city string, state string, "
               "signup_date date, phone string, load_ts timestamp")
PROD_SCHEMA = ("product_id bigint, product_name string, category string, price double, "
               "supplier_id bigint, load_ts timestamp")


def ts(day):
    return dt.datetime(2025, 1, day, 5, 0)


def sales(spark, rows):
    return silver.clean_sales(spark.createDataFrame(rows, SALES_SCHEMA), F.lit(ts(1)))


def products(spark, rows):
    return silver.products_dimension(spark.createDataFrame(rows, PROD_SCHEMA))


def test_latest_signup_wins_and_null_ids_drop(spark):
    raw = spark.createDataFrame([
        (1, "A", "a@x.org", "X", "NY", D(2025, 1, 1), None, ts(2)),
        (1, "A", "a@x.org", "Y", "NY", D(2025, 2, 1), None, ts(2)),
        (None, "B", None, "Z", "NY", D(2025, 3, 1), None, ts(2))], CUST_SCHEMA)
    rows = silver.customers_dimension(raw).collect()
    assert [(r.customer_id, r.city) for r in rows] == [(1, "Y")]


def test_update_to_null_email_is_kept_and_new_ids_get_null_flag(spark):
    raw = spark.createDataFrame([
        (1, "A", "a@x.org", "X", "NY", D(2025, 1, 1), None, ts(2)),
        (1, "A", None, "X", "NY", D(2025, 1, 1), None, ts(3)),
        (2, "B", "b@x.org", "X", "NY", D(2025, 1, 1), None, ts(3))], CUST_SCHEMA)
    got = {r.customer_id: (r.email, r.is_email_missing) for r in silver.customers_dimension(raw).collect()}
    assert got == {1: (None, True), 2: ("b@x.org", None)}


def test_price_change_opens_a_version_on_the_load_date(spark):
    dim = products(spark, [(7, "P", "C", 10.0, 1, ts(1)), (7, "P", "C", 12.0, 1, ts(2))])
    rows = sorted((r.version, r.price, r.effective_date, r.end_date, r.is_current) for r in dim.collect())
    assert rows == [(1, Decimal("10.00"), D(2025, 1, 1), D(2025, 1, 2), False),
                    (2, Decimal("12.00"), D(2025, 1, 2), None, True)]


def test_change_from_null_is_no_change_unless_null_safe(spark):
    raw = spark.createDataFrame([(7, "P", "C", None, 1, ts(1)), (7, "P", "C", 12.0, 1, ts(2))], PROD_SCHEMA)
    plain = silver.products_dimension(raw).collect()
    assert [(r.version, r.price) for r in plain] == [(1, None)]
    safe = silver.products_dimension(raw, null_safe=True).collect()
    assert sorted((r.version, r.price) for r in safe) == [(1, None), (2, Decimal("12.00"))]


def test_sale_counts_once_per_version_in_summary(spark):
    dim = products(spark, [(7, "P", "C", 10.0, 1, ts(1)), (7, "P", "C", 12.0, 1, ts(2))])
    s = sales(spark, [(1, 1, 7, 1.0, 100.0, D(2025, 3, 1), "North")])
    all_versions = gold.sales_summary(s, dim).collect()
    current = gold.sales_summary(s, dim, current_only=True).collect()
    assert [r.total_revenue for r in all_versions] == [200.0]
    assert [r.total_revenue for r in current] == [100.0]


def test_growth_uses_previous_year_present(spark):
    dim = products(spark, [(7, "P", "C", 10.0, 1, ts(1))])
    s = sales(spark, [(1, 1, 7, 1.0, 100.0, D(2023, 3, 1), "North"),
                      (2, 1, 7, 1.0, 150.0, D(2025, 3, 1), "North")])
    assert [r.yoy_growth_pct for r in gold.sales_summary(s, dim).collect()] == [None, 50.0]


def test_activity_status_reads_signup_minus_last_purchase(spark):
    signup = D(2025, 12, 1)
    cust = spark.createDataFrame(
        [(i, "n", None, "c", "s", signup, None, ts(1)) for i in range(1, 8)], CUST_SCHEMA)
    offsets = {1: 30, 2: 31, 3: 90, 4: 91, 5: 180, 6: 181, 7: -400}
    s = sales(spark, [(i, i, 1, 1.0, 10.0, signup - dt.timedelta(days=d), "North") for i, d in offsets.items()])
    rows = {r.customer_id: (r.days_since_last_purchase, r.customer_activity_status)
            for r in gold.customer_last_purchase(silver.customers_dimension(cust), s).collect()}
    assert [rows[i][1] for i in range(1, 7)] == [
        "Active (0-30 days)", "Declining (30-90 days)", "Declining (30-90 days)",
        "At Risk (90-180 days)", "At Risk (90-180 days)", "Inactive (180+ days)"]
    assert rows[1][0] == -30 and rows[7] == (400, "Active (0-30 days)")


def test_last_purchase_picks_greatest_sale_on_last_day(spark):
    cust = spark.createDataFrame([(1, "n", None, "c", "s", D(2025, 1, 1), None, ts(1)),
                                  (2, "m", None, "c", "s", D(2025, 1, 1), None, ts(1))], CUST_SCHEMA)
    s = sales(spark, [(7, 1, 1, 1.0, 90.0, D(2025, 5, 1), "North"),
                      (8, 1, 1, 1.0, 10.0, D(2025, 5, 1), "North")])
    rows = {r.customer_id: r for r in gold.customer_last_purchase(silver.customers_dimension(cust), s).collect()}
    assert (rows[1].last_order_id, rows[1].last_purchase_amount) == (8, 10.0)
    assert rows[2].customer_activity_status == "Never Purchased" and rows[2].total_orders is None


def test_repeated_sale_counts_once_in_orders_but_twice_in_value(spark):
    cust = spark.createDataFrame([(1, "n", None, "c", "s", D(2025, 1, 1), None, ts(1))], CUST_SCHEMA)
    s = sales(spark, [(1, 1, 1, 1.0, 100.0, D(2025, 5, 1), "North")] * 2)
    r = gold.customer_metrics(s, silver.customers_dimension(cust)).collect()[0]
    assert (r.total_purchases, r.customer_clv, r.customer_type) == (1, 200.0, "New Customer")


def test_type_mean_divides_by_groups(spark):
    s = sales(spark, [(1, 1, 1, 1.0, 50.0, D(2025, 5, 1), "N"), (2, 1, 1, 1.0, 50.0, D(2025, 5, 2), "N"),
                      (3, 2, 1, 1.0, 150.0, D(2025, 5, 1), "N"), (4, 2, 1, 1.0, 150.0, D(2025, 5, 2), "N")])
    cust = spark.createDataFrame([], CUST_SCHEMA)
    got = {r.avg_order_value_by_customer_type for r in gold.customer_metrics(s, silver.customers_dimension(cust)).collect()}
    assert got == {200.0}


def test_rolling_frames_count_rows_not_days(spark):
    s = sales(spark, [(1, 1, 1, 1.0, 10.0, D(2025, 1, 1), "N"), (2, 1, 1, 1.0, 20.0, D(2025, 3, 1), "N")])
    rows = gold.daily_kpis(s).collect()
    assert [(r.sale_amount_7d, r.sale_amount_ct) for r in rows] == [(10.0, 30.0), (30.0, 30.0)]
    cal = gold.daily_kpis(s, calendar=True).collect()
    assert [r.sale_amount_7d for r in cal] == [10.0, 20.0]


def test_rank_ties_leave_gaps(spark):
    dim = products(spark, [(1, "a", "C", 1.0, 1, ts(1)), (2, "b", "C", 1.0, 1, ts(1)), (3, "c", "C", 1.0, 1, ts(1))])
    s = sales(spark, [(1, 1, 1, 9.0, 1.0, D(2025, 5, 1), "N"), (2, 1, 2, 9.0, 1.0, D(2025, 5, 1), "N"),
                      (3, 1, 3, 4.0, 1.0, D(2025, 5, 1), "N")])
    got = sorted((r.product_id, r.category_rank) for r in gold.category_sales_rank(dim, s).collect())
    assert got == [("1", 1), ("2", 1), ("3", 3)]


def test_supplier_mean_is_over_sold_products(spark):
    dim = products(spark, [(1, "a", "C", 1.0, 5, ts(1)), (2, "b", "C", 1.0, 5, ts(1))])
    s = sales(spark, [(1, 1, 1, 1.0, 100.0, D(2025, 5, 1), "N")])
    r = gold.supplier_performance(dim, s).collect()[0]
    assert (r.total_products, r.sold_products, r.avg_revenue_per_product) == (2, 1, 100.0)


def test_masks_by_group(spark):
    # Made-up contact data for the test.
    cust = spark.createDataFrame([(1, "n", "a@x.org", "c", "s", D(2025, 1, 1), "555-1234", ts(1))], CUST_SCHEMA)
    dim = silver.customers_dimension(cust)

    def mask(groups):
        r = governance.customers_masked(dim, groups).collect()[0]
        return r.email, r.phone
    assert mask(()) == ("***@x.org", "***-***-1234")
    assert mask(["executives"]) == ("***@x.org", "555-1234")
    assert mask(["data_engineers"]) == ("a@x.org", "555-1234")


def test_malformed_emails_mask_to_null(spark):
    # Made-up emails, some deliberately malformed.
    cust = spark.createDataFrame([(i, "n", e, "c", "s", None, p, ts(1)) for i, (e, p) in enumerate(
        [(None, None), ("abc", "12"), ("a@b@c", " 1234 "), ("", "")])], CUST_SCHEMA)
    emails = {r.email: r.masked_email for r in governance.email_masks(cust).collect()}
    assert emails == {"abc": None, "a@b@c": "***@b", "": None}
    phones = {r.phone: r.masked_phone for r in governance.phone_masks(cust).collect()}
    assert phones == {"12": "***-***-12", " 1234 ": "***-***-234 ", "": "***-***-"}


def test_row_filter_is_exact(spark):
    s = sales(spark, [(1, 1, 1, 1.0, 1.0, None, "East"), (2, 1, 1, 1.0, 1.0, None, " East"),
                      (3, 1, 1, 1.0, 1.0, None, None)])
    assert [r.sale_id for r in governance.sales_row_filter(s, ["East"]).collect()] == [1]
    assert governance.sales_row_filter(s, []).count() == 0


def test_same_day_versions_order_by_version(spark):
    day = dt.datetime(2025, 1, 5)
    raw = [(7, "P", "C", p, 1, day + dt.timedelta(hours=h)) for h, p in ((1, 10.0), (2, 12.0), (3, 15.0))]
    dim = products(spark, raw)
    s = sales(spark, [(1, 1, 7, 1.0, 5.0, D(2025, 2, 1), "N")])
    suppliers = silver.clean_suppliers(spark.createDataFrame(
        [(1, "S", None, "X", ts(1), "f")],
        "supplier_id bigint, supplier_name string, contact_email string, country string, "
        "load_ts timestamp, source_file string"), F.lit(ts(1)))
    row = gold.product_analytics(s, dim, suppliers).collect()[0]
    assert (row.previous_price, row.current_price, row.price_change) == (
        Decimal("12.00"), Decimal("15.00"), Decimal("3.00"))
    assert row.supplier_name == "S" and row.total_products == 1


def test_purchase_sequence_stitches_small_chunks(spark):
    import os
    from stockroom.sources.bronze import read_table
    from tests.oracle import assert_same
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    sales = silver.clean_sales(read_table(spark, root, "sales_raw"), F.lit(ts(1)))
    for block in (1, 7, 1000):
        assert_same(gold.purchase_sequence(sales, block=block), "customer_purchase_sequence", root)


def test_lapsed_boundary_and_later_sales(spark):
    as_of = D(2025, 12, 31)
    cust = spark.createDataFrame([(i, f"c{i}", None, "c", "s", D(2025, 1, 1), None, ts(1)) for i in (1, 2, 3)],
                                 CUST_SCHEMA)
    s = sales(spark, [(1, 1, 1, 1.0, 1.0, as_of - dt.timedelta(days=90), "N"),
                      (2, 2, 1, 1.0, 1.0, as_of - dt.timedelta(days=91), "N"),
                      (3, 3, 1, 1.0, 1.0, as_of - dt.timedelta(days=200), "N"),
                      (4, 3, 1, 1.0, 1.0, as_of + dt.timedelta(days=5), "N")])
    got = [(r.customer_id, r.days_since_last_purchase)
           for r in gold.lapsed_customers(silver.customers_dimension(cust), s, as_of).collect()]
    assert got == [(3, 200), (2, 91)]


def test_recency_counts_sales_after_as_of(spark):
    as_of = D(2025, 6, 30)
    cust = spark.createDataFrame([(i, "n", None, "c", "s", D(2025, 1, 1), None, ts(1)) for i in (1, 2, 3)],
                                 CUST_SCHEMA)
    s = sales(spark, [(1, 1, 1, 1.0, 1.0, as_of + dt.timedelta(days=10), "N"),
                      (2, 2, 1, 1.0, 1.0, as_of - dt.timedelta(days=181), "N")])
    got = {r.customer_id: (r.days_since_last_purchase, r.customer_activity_status)
           for r in gold.customer_recency(silver.customers_dimension(cust), s, as_of).collect()}
    assert got == {1: (-10, "Active (0-30 days)"), 2: (181, "Inactive (180+ days)"),
                   3: (None, "Never Purchased")}


def test_report_email_mask_follows_groups(spark):
    # Made-up contact data for the test.
    cust = spark.createDataFrame([(1, "n", "a@b@c", "c", "s", D(2025, 1, 1), None, ts(1)),
                                  (2, "m", "plain", "c", "s", D(2025, 1, 1), None, ts(1))], CUST_SCHEMA)
    report = gold.customer_last_purchase(silver.customers_dimension(cust), sales(spark, []))
    masked = {r.customer_id: r.email for r in governance.mask_report_email(report, ()).collect()}
    clear = {r.customer_id: r.email for r in governance.mask_report_email(report, ["data_engineers"]).collect()}
    assert masked == {1: "***@b", 2: None} and clear == {1: "a@b@c", 2: "plain"}


def test_ratios_are_rounded_once(spark):
    cases = [("200000000.00", "200000000.99", 0.0), ("200.00", "200.01", 0.01), ("3.00", "2.00", -33.33), ("0.00", "5.00", None)]
    frame = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b, _ in cases], "a decimal(28,2), b decimal(28,2)")
    found = frame.select(rounded_ratio((F.col("b") - F.col("a")) * 100, F.col("a"))).collect()
    assert [r[0] for r in found] == [w for *_, w in cases]
    mean = spark.createDataFrame([(Decimal("20000.00") * 7 + Decimal("99.99"), 20000)], "a decimal(28,2), n long")
    assert mean.select(rounded_ratio(F.col("a"), F.col("n"))).first()[0] == 7.0
