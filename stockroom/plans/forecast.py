"""Forecasts of sales, learned only from what was sold before the month in question."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

SPANS = (1, 2, 3, 6, 12)             # months averaged
SCALES = (0.6, 0.7, 0.8, 0.9, 1.0)   # sales are skewed, so the likely month lies below the mean
TESTED = 4                           # months before, on which each choice is tried


def month_before_latest(sales: DataFrame) -> dt.date | None:
    """The calendar month before that of the latest sale: the last one that is surely over."""
    return sales.agg(F.add_months(F.trunc(F.max("sale_date"), "month"), -1)).first()[0]


def product_demand(sales: DataFrame, month: dt.date) -> DataFrame:
    """Units of each product expected in ``month``, for products sold before it.

    The forecast is a product's mean over some past months, or over the months
    since its first sale if these are fewer, times a factor. How many months and
    which factor is chosen for all products together: by the smallest total error
    had the last ``TESTED`` months been forecast in the same way. Everything is summed
    in one pass over the sales; the driver sees one row of errors.
    """
    number = F.year("sale_date") * 12 + F.month("sale_date")
    target = month.year * 12 + month.month
    monthly = sales.where(F.col("product_id").isNotNull() & (F.col("sale_date") < F.lit(month))).groupBy(
        "product_id", number.alias("m")).agg(F.sum("quantity").alias("u"))

    def units(start: int, end: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("m").between(start, end), F.col("u"))), F.lit(0.0))

    past = monthly.groupBy("product_id").agg(
        F.min("m").alias("first"),
        *[units(target - back, target - back).alias(f"sold{back}") for back in range(1, TESTED + 1)],
        *[units(target - back - span, target - back - 1).alias(f"sum{back}_{span}")
          for back in range(TESTED + 1) for span in SPANS])

    def mean(back: int, span: int) -> Column:
        known = F.lit(target - back) - F.col("first")
        return F.when(known > 0, F.col(f"sum{back}_{span}") / F.least(F.lit(span), known))

    choices = [(span, scale) for span in SPANS for scale in SCALES]
    errors = past.agg(*[sum((F.coalesce(F.sum(F.abs(mean(back, span) * scale - F.col(f"sold{back}"))), F.lit(0.0))
                             for back in range(1, TESTED + 1)), F.lit(0.0)) for span, scale in choices]).first()
    span, scale = min(zip(errors, choices))[1]
    return past.select("product_id", (mean(0, span) * scale).alias("forecast_units"), F.col("sold1").alias("units_prev_month"))
