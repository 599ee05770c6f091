"""Forecasts beat repeating the month before and know nothing of later sales."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom.plans import forecast, silver
from stockroom.sources.bronze import read_table

from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_error_is_below_that_of_the_month_before(spark, scale):
    sales = silver.clean_sales(read_table(spark, data_dir(scale), "sales_raw"), None)
    last = forecast.month_before_latest(sales)
    for month in (last, (last - dt.timedelta(days=1)).replace(day=1)):
        found = forecast.product_demand(sales, month)
        sold = sales.where(F.trunc("sale_date", "month") == F.lit(month)).groupBy("product_id").agg(F.sum("quantity").alias("u"))
        actual = F.coalesce("u", F.lit(0.0))
        own, naive, least = found.join(sold, "product_id", "left").agg(
            F.sum(F.abs(F.col("forecast_units") - actual)), F.sum(F.abs(F.col("units_prev_month") - actual)),
            F.min("forecast_units")).first()
        print(scale, month, own / naive)
        assert own <= 0.9 * naive and least >= 0
    early = forecast.product_demand(sales.where(F.col("sale_date") < F.lit(month)), month)
    assert sorted(map(tuple, early.collect())) == sorted(map(tuple, found.collect()))


def test_no_sales_give_no_forecasts(spark):
    sales = silver.clean_sales(read_table(spark, data_dir("sf0.001"), "sales_raw"), None)
    assert forecast.product_demand(sales, dt.date(1970, 1, 1)).count() == 0
