"""Forecast the units a product sells per week, for replenishment.

A product's average week over half a year says more about its next weeks than
the last few weeks do, because most products sell a few units at a time.  A line
fitted across all products carries that average over to the coming weeks: it
learns from the latest four weeks before the forecast how such averages turned
out, so growth and the pull of extreme averages towards the middle are included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS, HISTORY_WEEKS = 4, 26


def _weekly(end: dt.date, weeks: int) -> Column:
    """Average units per week over the ``weeks`` before ``end``; 0 without orders."""
    inside = (F.col("order_date") >= end - dt.timedelta(weeks=weeks)) & (F.col("order_date") < end)
    return F.coalesce(F.sum(F.when(inside, F.col("quantity").cast("double"))), F.lit(0.0)) / weeks


def product_levels(fact_orders: DataFrame, start: dt.date) -> DataFrame:
    """``product_id, units, recent``: the forecast per week, and the average of the last four weeks.

    Only orders before ``start`` are read; every product with one gets a row.
    """
    before = start - dt.timedelta(weeks=WEEKS)
    averages = fact_orders.where(F.col("order_date") < start).groupBy("product_id").agg(
        _weekly(start, HISTORY_WEEKS).alias("level"), _weekly(start, WEEKS).alias("recent"),
        _weekly(before, HISTORY_WEEKS).alias("earlier"))
    line = averages.agg(F.regr_slope("recent", "earlier").alias("slope"),
                        F.regr_intercept("recent", "earlier").alias("base")).first()
    # No line can be fitted if all products sold alike; the average then stands as it is.
    slope, base = (1.0, 0.0) if line.slope is None else (line.slope, line.base)
    return averages.select("product_id", (F.lit(base) + F.lit(slope) * F.col("level")).alias("units"), "recent")


def _by_week(levels: DataFrame, start: dt.date) -> DataFrame:
    weeks = F.array(*(F.lit(start + dt.timedelta(weeks=k)) for k in range(WEEKS)))
    return levels.withColumn("week_start", F.explode(weeks))


def weekly_units(fact_orders: DataFrame, start: dt.date) -> DataFrame:
    """``product_id, week_start, units`` for each of the four weeks from ``start`` on."""
    return _by_week(product_levels(fact_orders, start), start).select("product_id", "week_start", "units")


def errors(fact_orders: DataFrame, start: dt.date) -> DataFrame:
    """``forecast_error, plain_error``: root mean squared errors once the four weeks have passed.

    The plain forecast repeats each product's average of the four weeks before ``start``.
    """
    week = F.date_add(F.lit(start), (F.floor(F.date_diff("order_date", F.lit(start)) / 7) * 7).cast("int"))
    actual = (fact_orders.where((F.col("order_date") >= start) & (F.col("order_date") < start + dt.timedelta(weeks=WEEKS)))
              .groupBy("product_id", week.alias("week_start")).agg(F.sum("quantity").alias("sold")))
    rows = _by_week(product_levels(fact_orders, start), start).join(actual, ["product_id", "week_start"], "left")
    sold = F.coalesce("sold", F.lit(0))
    return rows.agg(*(F.sqrt(F.avg(F.pow(sold - F.col(c), F.lit(2)))).alias(name)
                      for c, name in (("units", "forecast_error"), ("recent", "plain_error"))))
