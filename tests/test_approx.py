"""Approximate measures stay within their stated error of the exact ones."""

import math

from pyspark.sql import functions as F

from stockroom import runs
from stockroom.plans import gold

from tests.conftest import data_dir


def _check(est, exact, keys, col):
    j = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys])
    bad = j.where(((F.col("x") <= 100) & (F.col(col) != F.col("x")))
                  | (F.abs(F.col(col) - F.col("x")) > 0.05 * F.col("x")))
    assert j.count() == exact.count() and bad.count() == 0


def test_daily_orders_and_buyers_estimates(spark):
    root = data_dir("sf0.01")
    sales = runs._sales_clean(spark, root)
    _check(gold.approx_daily_orders(sales),
           sales.groupBy("sale_date").agg(F.count_distinct("sale_id").alias("x")),
           ["sale_date"], "orders_estimate")
    _check(gold.approx_buyers_by_region(sales),
           sales.groupBy("region", F.trunc("sale_date", "month").alias("month"))
           .agg(F.count_distinct("customer_id").alias("x")),
           ["region", "month"], "buyers_estimate")


def test_value_quantiles_are_within_rank_error(spark):
    sales = runs._sales_clean(spark, data_dir("sf0.01"))
    values = sorted(float(r.clv) for r in gold.customer_groups(sales).collect() if r.clv is not None)
    n = len(values)
    for row in gold.approx_value_quantiles(sales).collect():
        target = math.ceil(row.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.clv_value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
