"""Gold layer: revenue, customer, daily and product reports.

Every report takes silver DataFrames and returns a DataFrame. Fact rows are
always aggregated before they are joined or windowed: windows run over one
row per day, per product version or per customer group, never over sales.
Money is summed exactly as decimals (see :mod:`stockroom.functions.money`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W, functions as F

from stockroom.functions import classify
from stockroom.functions.money import as_money, money_sum, rounded, rounded_ratio
from stockroom.operators.ranking import with_rank


# --- shared aggregates ---------------------------------------------------

def product_totals(sales: DataFrame) -> DataFrame:
    """Per sales ``product_id`` (NULL one group, orphans kept): units ``q``,
    exact revenue ``r`` and distinct orders ``o``.

    Distinct orders come from a first aggregate per (product, sale); both
    levels aggregate partially before their shuffle, so a hot product is
    reduced on the map side.
    """
    per_sale = (sales.groupBy("product_id", "sale_id")
                .agg(F.sum("quantity").alias("q"), money_sum("sale_amount").alias("r")))
    return (per_sale.groupBy("product_id")
            .agg(F.sum("q").alias("q"), F.sum("r").alias("r"), F.count(F.lit(1)).alias("o")))


def customer_groups(sales: DataFrame) -> DataFrame:
    """Per sales ``customer_id`` (NULL one group): distinct ``purchases``,
    exact lifetime value ``clv`` (copies included), type and value segment."""
    per_sale = (sales.groupBy("customer_id", "sale_id")
                .agg(money_sum("sale_amount").alias("a")))
    groups = (per_sale.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("purchases"), F.sum("a").alias("clv")))
    return groups.select("customer_id", "purchases", "clv",
                         classify.customer_type(F.col("purchases")).alias("customer_type"),
                         classify.value_segment(F.col("clv")).alias("value_segment"))


def _string_key(df: DataFrame, name: str = "product_id") -> DataFrame:
    return df.withColumn(name, F.col(name).cast("string"))


# --- revenue by region, category and year --------------------------------

def sales_summary(sales: DataFrame, products: DataFrame, current_only: bool = False) -> DataFrame:
    """Revenue per region, category and year with growth over the prior year.

    Each sale joins the dimension rows with its product id as a string: by
    default every version (a sale counts once per version, under each
    version's category); with ``current_only`` just the open version.
    Growth compares with the previous year present and is NULL against 0.
    Sales are summed per (product, region, year) before the join.
    """
    dim = products.where(F.col("is_current")) if current_only else products
    return summary_with_growth(summary_totals(yearly_product_sums(sales), dim))


def yearly_product_sums(sales: DataFrame) -> DataFrame:
    """Exact revenue ``t`` per product id (as a string), region and year; sums of parts of the sales add up."""
    return (_string_key(sales)
            .groupBy("product_id", "region", F.year("sale_date").alias("year"))
            .agg(money_sum("sale_amount").alias("t")))


def summary_totals(sums: DataFrame, products: DataFrame) -> DataFrame:
    """Unrounded revenue ``total`` per region, category and year, each sum once per row of its product."""
    return (sums.join(products.select("product_id", "category"), "product_id")
            .groupBy("region", "category", "year")
            .agg(F.sum("t").alias("total")))


def summary_with_growth(yearly: DataFrame) -> DataFrame:
    yearly = yearly.withColumn("prior", F.lag("total").over(
        W.partitionBy("region", "category").orderBy(F.col("year").asc_nulls_first())))
    prior = F.col("prior")
    growth = rounded_ratio((F.col("total") - prior) * 100, prior)
    return (yearly.select("region", "category", F.col("year").cast("int").alias("year"),
                          rounded(F.col("total"), 1).alias("total_revenue"),
                          growth.alias("yoy_growth_pct"))
            .orderBy(F.col("region").asc_nulls_first(), F.col("category").asc_nulls_first(),
                     F.col("year").asc_nulls_first()))


# --- customers -----------------------------------------------------------

def customer_metrics(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime value, type, segment and the mean value of the customer's type.

    The per-type mean divides by every group of the type (a NULL value
    counts in the divisor); it is a two-row aggregate broadcast back.
    """
    groups = customer_groups(sales)
    by_type = groups.groupBy("customer_type").agg(
        rounded_ratio(F.sum("clv"), F.count(F.lit(1))).alias("type_mean"))
    names = customers.select("customer_id", F.col("name").alias("customer_name"))
    return (groups.join(F.broadcast(by_type), "customer_type")
            .join(names, "customer_id", "left")
            .select("customer_id", "customer_name",
                    rounded(F.col("clv")).alias("customer_clv"),
                    "customer_type",
                    F.col("type_mean").alias("avg_order_value_by_customer_type"),
                    F.col("purchases").alias("total_purchases"),
                    "value_segment"))


def segment_order_value(sales: DataFrame) -> DataFrame:
    """Revenue per order within each value segment (orders, not customers)."""
    seg = customer_groups(sales).groupBy("value_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("purchases").alias("orders"),
        F.sum("clv").alias("revenue"))
    return seg.select("value_segment", "customers", F.col("orders").cast("bigint").alias("orders"),
                      rounded(F.col("revenue")).alias("revenue"),
                      rounded_ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"))


def last_purchases(sales: DataFrame) -> DataFrame:
    """Per customer, over dated sales: last date, the sale with the greatest
    (date, id, amount), distinct orders and the exact total."""
    dated = sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    per_sale = (dated.groupBy("customer_id", "sale_id")
                .agg(money_sum("sale_amount").alias("a"),
                     F.max(F.struct("sale_date", "sale_id", "sale_amount")).alias("top")))
    return (per_sale.groupBy("customer_id")
            .agg(F.max("top").alias("top"), F.count(F.lit(1)).alias("total_orders"),
                 F.sum("a").alias("total"))
            .select("customer_id",
                    F.col("top.sale_date").alias("last_purchase_date"),
                    F.col("top.sale_id").alias("last_order_id"),
                    F.col("top.sale_amount").alias("last_purchase_amount"),
                    "total_orders",
                    F.col("total").cast("double").alias("total_lifetime_value"),
                    F.lit(True).alias("_has_sales")))


def customer_last_purchase(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Last purchase and activity for every customer of the dimension.

    ``days_since_last_purchase`` is last purchase minus signup, and the
    status reads signup minus last purchase, as the published report does;
    :func:`customer_recency` measures from a given date instead.
    """
    days = F.datediff("last_purchase_date", "signup_date")
    has_sales = F.coalesce(F.col("_has_sales"), F.lit(False))
    return (customers.join(last_purchases(sales), "customer_id", "left")
            .select("customer_id", F.col("name").alias("customer_name"), "email", "city", "state",
                    "signup_date", "last_purchase_date", "last_order_id", "last_purchase_amount",
                    "total_orders", "total_lifetime_value",
                    days.alias("days_since_last_purchase"),
                    classify.activity_status(has_sales, -days).alias("customer_activity_status")))


def customer_recency(customers: DataFrame, sales: DataFrame, as_of) -> DataFrame:
    """Days from each customer's last purchase to ``as_of``, with the status."""
    as_of = F.lit(as_of).cast("date")
    last = (sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
            .groupBy("customer_id").agg(F.max("sale_date").alias("last_purchase_date")))
    days = F.datediff(as_of, F.col("last_purchase_date"))
    return (customers.select("customer_id").join(last, "customer_id", "left")
            .select("customer_id", "last_purchase_date", days.alias("days_since_last_purchase"),
                    classify.activity_status(F.col("last_purchase_date").isNotNull(), days)
                    .alias("customer_activity_status"))
            .orderBy(F.col("days_since_last_purchase").desc_nulls_last()))


def lapsed_customers(customers: DataFrame, sales: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Customers whose last purchase on or before ``as_of`` is over ``days`` old."""
    as_of = F.lit(as_of).cast("date")
    last = (sales.where(F.col("customer_id").isNotNull() & (F.col("sale_date") <= as_of))
            .groupBy("customer_id").agg(F.max("sale_date").alias("last_purchase_date")))
    idle = F.datediff(as_of, F.col("last_purchase_date"))
    return (customers.select("customer_id", "name", "email").join(last, "customer_id")
            .select("customer_id", "name", "email", "last_purchase_date",
                    idle.alias("days_since_last_purchase"))
            .where(F.col("days_since_last_purchase") > days)
            .orderBy(F.col("days_since_last_purchase").desc(), F.col("customer_id")))


SEQUENCE_BLOCK = 1 << 20   # sale ids per chunk of a customer's day


def purchase_sequence(sales: DataFrame, block: int = SEQUENCE_BLOCK) -> DataFrame:
    """Each customer's dated sales in order with neighbours and position.

    Order per customer: sale_date, sale_id, sale_amount, product_id,
    quantity, region, NULLs first. A customer can hold a large share of all
    sales, so rows are numbered within chunks (customer, date, block of sale
    ids; a NULL id takes the lowest block, so it sorts first), whose order is
    the row order; a small aggregate per chunk gives each chunk its offset
    and the dates of the chunks around it. Fact rows are shuffled once, by
    chunk, and the join back reuses that partitioning.
    """
    rows = (sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
            .withColumn("_blk", F.coalesce(F.floor(F.col("sale_id") / F.lit(block)),
                                           F.lit(-(2 ** 63)))))
    chunk = ["customer_id", "sale_date", "_blk"]
    by_chunk = W.partitionBy("customer_id").orderBy(
        F.col("sale_date").asc_nulls_first(), F.col("_blk").asc_nulls_first())
    chunks = (rows.groupBy(*chunk).agg(F.count(F.lit(1)).alias("_n"))
              .select(*chunk, "_n",
                      F.coalesce(F.sum("_n").over(by_chunk.rowsBetween(W.unboundedPreceding, -1)),
                                 F.lit(0)).alias("_offset"),
                      F.lag("sale_date").over(by_chunk).alias("_before"),
                      F.lead("sale_date").over(by_chunk).alias("_after"),
                      F.min("sale_date").over(W.partitionBy("customer_id")).alias("first_sale_date")))
    within = W.partitionBy(*chunk).orderBy(
        *[F.col(c).asc_nulls_first() for c in ("sale_id", "sale_amount", "product_id", "quantity", "region")])
    local = rows.withColumn("_rn", F.row_number().over(within))
    joined = local.join(chunks, chunk)
    prev = F.when(F.col("_rn") == 1, F.col("_before")).otherwise(F.col("sale_date"))
    return joined.select(
        "customer_id", "sale_id", "sale_date", "sale_amount",
        (F.col("_offset") + F.col("_rn")).cast("int").alias("purchase_number"),
        prev.alias("prev_sale_date"),
        F.when(F.col("_rn") == F.col("_n"), F.col("_after")).otherwise(F.col("sale_date"))
        .alias("next_sale_date"),
        "first_sale_date",
        F.datediff(F.col("sale_date"), prev).alias("gap_days"))


def signup_cohorts(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Per signup month of the customer dimension (NULL one group): customers,
    buyers (any dated sale), repeat buyers (two or more distinct orders) and
    the cohort's exact revenue over those sales, rounded half-up."""
    per_customer = (sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
                    .groupBy("customer_id", "sale_id").agg(money_sum("sale_amount").alias("a"))
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("a").alias("revenue")))
    return (customers.select("customer_id", F.trunc("signup_date", "month").alias("signup_month"))
            .join(per_customer, "customer_id", "left")
            .groupBy("signup_month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count("orders").alias("buyers"),
                 F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_buyers"),
                 F.sum("revenue").alias("revenue"))
            .select("signup_month", "customers", "buyers", "repeat_buyers",
                    F.coalesce(rounded(F.col("revenue")), F.lit(0.0)).alias("revenue"))
            .orderBy(F.col("signup_month").asc_nulls_first()))


# --- daily revenue -------------------------------------------------------

def daily_revenue(sales: DataFrame) -> DataFrame:
    """Exact revenue per sale date (NULL date one group)."""
    return sales.groupBy("sale_date").agg(money_sum("sale_amount").alias("s"))


def _by_day():
    # One row per day: the ordered window runs on a small aggregate.
    return W.orderBy(F.col("sale_date").asc_nulls_first())


def daily_kpis(sales: DataFrame, calendar: bool = False) -> DataFrame:
    """Daily revenue with 7 and 30 rolling, running and overall totals.

    By default the rolling frames count rows (days with sales), as the
    published report does; ``calendar`` uses true day ranges instead.
    """
    return kpis_of_days(daily_revenue(sales), calendar)


def kpis_of_days(daily: DataFrame, calendar: bool = False) -> DataFrame:
    """The report of :func:`daily_kpis` from one exact sum ``s`` per day."""
    w = _by_day()
    if calendar:
        days = W.orderBy(F.unix_date("sale_date").asc_nulls_first())
        w7, w30 = days.rangeBetween(-6, 0), days.rangeBetween(-29, 0)
    else:
        w7, w30 = w.rowsBetween(-6, 0), w.rowsBetween(-29, 0)
    s = F.col("s")
    return (daily
            .select("sale_date",
                    rounded(s).alias("sale_amount"),
                    rounded(F.sum(s).over(w7)).alias("sale_amount_7d"),
                    rounded(F.sum(s).over(w30)).alias("sale_amount_30d"),
                    rounded(F.sum(s).over(w.rowsBetween(W.unboundedPreceding, 0))).alias("sale_amount_rt"),
                    rounded(F.sum(s).over(w.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
                    .alias("sale_amount_ct"))
            .orderBy(F.col("sale_date").asc_nulls_first()))


def daily_moving_averages(sales: DataFrame) -> DataFrame:
    """Daily revenue with 7-row and 30-row means (divided by rows present)."""
    w = _by_day()
    s = F.col("s")

    def mean(frame):
        return rounded_ratio(F.sum(s).over(frame), F.count(F.lit(1)).over(frame))

    return (daily_revenue(sales)
            .select("sale_date", rounded(s).alias("sale_amount"),
                    mean(w.rowsBetween(-6, 0)).alias("avg_7d"),
                    mean(w.rowsBetween(-29, 0)).alias("avg_30d"))
            .orderBy(F.col("sale_date").asc_nulls_first()))


# --- products and suppliers ---------------------------------------------

def product_sales_totals(sales: DataFrame) -> DataFrame:
    t = product_totals(sales)
    return t.select("product_id", F.col("q").alias("total_quantity_sold"),
                    rounded(F.col("r")).alias("total_revenue"), F.col("o").alias("total_orders"))


def price_history(products: DataFrame) -> DataFrame:
    """Every version with the price of the version before it."""
    w = W.partitionBy("product_id").orderBy("effective_date", "version")
    prev = F.lag("price").over(w)
    return products.select("product_id", "version", "effective_date", "end_date", "is_current",
                           prev.alias("previous_price"), F.col("price").alias("current_price"),
                           (F.col("price") - prev).alias("price_change"))


def _open_with_totals(products: DataFrame, sales: DataFrame, how: str) -> DataFrame:
    totals = _string_key(product_totals(sales))
    return products.where(F.col("is_current")).join(totals, "product_id", how)


def category_sales_rank(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Rank of every open product in its category by units, unsold at 0."""
    rows = _open_with_totals(products, sales, "left").withColumn(
        "units", F.coalesce(F.col("q"), F.lit(0.0)))
    return with_rank(rows.select("product_id", "category", "units"), "category", "units", "category_rank").select(
        "product_id", "category", "units", F.col("category_rank").cast("int").alias("category_rank"))


def product_percent_rank(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Percent rank of open products' revenue in their category, with share."""
    rows = _open_with_totals(products, sales, "left").withColumn(
        "revenue", F.coalesce(F.col("r"), F.lit(0).cast("decimal(28,2)")))
    ranked = with_rank(rows.select("product_id", "category", "revenue"), "category", "revenue", "_rank", "pct_rank")
    # One row per category.
    sums = rows.groupBy(F.col("category").alias("_category")).agg(
        F.sum("revenue").alias("total"), F.count(F.lit(1)).alias("n"))
    total = F.col("total")
    return ranked.join(sums, F.col("category").eqNullSafe(F.col("_category"))).select(
        "product_id", "category", rounded(F.col("revenue")).alias("revenue"), "pct_rank",
        rounded(total).alias("category_revenue"),
        rounded_ratio(total, F.col("n")).alias("category_avg"),
        F.when(total == 0, F.lit(None))
        .otherwise(F.col("revenue").cast("double") / total.cast("double")).alias("revenue_share"))


def supplier_metrics(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Per supplier of open products: products, sold products, units, revenue."""
    rows = _open_with_totals(products, sales, "left")
    return rows.groupBy("supplier_id").agg(
        F.count_distinct("product_id").alias("total_products"),
        F.count("o").alias("sold_products"),
        F.sum("q").alias("units_sold"),
        F.sum("r").alias("revenue"))


def supplier_performance(products: DataFrame, sales: DataFrame) -> DataFrame:
    m = supplier_metrics(products, sales)
    return m.select("supplier_id", "total_products", "sold_products", "units_sold",
                    rounded(F.col("revenue")).alias("supplier_revenue"),
                    rounded_ratio(F.col("revenue"), F.col("sold_products"))
                    .alias("avg_revenue_per_product"))


def product_analytics(sales: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per open product with sales: totals, rank, last price change, supplier totals.

    Rows repeat once per cleaned supplier row of the product's supplier; a
    product without one keeps a row with NULL supplier columns.
    """
    sold = _open_with_totals(products, sales, "inner")
    prices = (price_history(products).where(F.col("is_current"))
              .select("product_id", "previous_price", "current_price", "price_change"))
    sm = supplier_metrics(products, sales).where(F.col("supplier_id").isNotNull()).select(
        F.col("supplier_id").alias("sm_supplier_id"), "total_products", "units_sold",
        "revenue", rounded_ratio(F.col("revenue"), F.col("sold_products")).alias("mean_revenue"))
    names = suppliers.select(F.col("supplier_id").cast("string").alias("sm_supplier_id"),
                             "supplier_name")
    return (with_rank(sold, "category", "q", "category_rank").withColumn("category_rank", F.col("category_rank").cast("int"))
            .join(prices, "product_id", "left")
            .join(sm, sold["supplier_id"] == sm["sm_supplier_id"], "left")
            .join(names, "sm_supplier_id", "left")
            .select("product_id", "product_name", "category",
                    F.col("q").alias("total_quantity_sold"),
                    rounded(F.col("r")).alias("total_revenue"),
                    F.col("o").alias("total_orders"), "category_rank",
                    "previous_price", "current_price", "price_change",
                    "effective_date", "end_date",
                    F.col("sm_supplier_id").alias("supplier_id"), "supplier_name",
                    "total_products", "units_sold",
                    rounded(F.col("revenue")).alias("supplier_revenue"),
                    F.col("mean_revenue").alias("avg_revenue_per_product")))


# --- approximate measures -------------------------------------------------

SKETCH_LG_K = 14   # HLL sketch size: about 0.8% standard error, exact when small.


def approx_daily_orders(sales: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct sale ids per sale date, from mergeable HLL sketches."""
    return sales.groupBy("sale_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sale_id", lg_k)).alias("orders_estimate"))


def approx_buyers_by_region(sales: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customers per region (as stored) and month."""
    return sales.groupBy("region", F.trunc("sale_date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("buyers_estimate"))


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_value_quantiles(sales: DataFrame, quantiles=QUANTILES,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of customer lifetime value (rank error 1/accuracy)."""
    qs = list(quantiles)
    est = customer_groups(sales).agg(
        F.percentile_approx("clv", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double").alias("clv_value"))
