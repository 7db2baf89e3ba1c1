"""Report jobs over the warehouse, derived from the shop database and the feed.

Each function takes ``(spark, source_dir)``, derives the published warehouse
tables it needs with :mod:`larder.plans.views` (the same rules and checks as
the load), and returns the report from :mod:`larder.plans.reports`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import calendar
from larder.jobs.database import RUN_DATE, Workspace
from larder.plans import database as database_plan
from larder.plans import feed as feed_plan
from larder.plans import forecast, reports, returning, views
from larder.schemas import WAREHOUSE_CONTRACTS
from larder.sources.tables import ParquetDatabase

# The first of the four weeks that the forecasts cover.
FORECAST_START = dt.date(2021, 11, 1)


def _db(spark: SparkSession, source_dir: str) -> ParquetDatabase:
    return ParquetDatabase(spark, source_dir)


def _fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.published_table(_db(spark, source_dir), "shop_orders")


def _dim(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return views.published_table(_db(spark, source_dir), f"shop_{name}")


def _fact_oos(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.published_fact_oos(_db(spark, source_dir).read("feed_responses"))


def build_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time dimension: every day of the calendar years that published
    orders fall in, with the 14 declared attributes."""
    return calendar_for(spark, _fact_orders(spark, source_dir), "order_date")


def publish_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the time dimension to the warehouse as ``dim_time``, checked
    against its declared schema, and read it back."""
    ws = Workspace(spark, source_dir, "calendar")
    ws.warehouse.publish(build_dim_time(spark, source_dir), "dim_time")
    return ws.warehouse.table("dim_time")


def calendar_for(spark: SparkSession, df: DataFrame, column: str) -> DataFrame:
    """The calendar covering whole years from the first to the last date of ``column``.

    Only the two bounds reach the driver; the days are generated in parallel.
    """
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return calendar(spark, "2000-01-01", "1999-12-31")
    return calendar(spark, dt.date(bounds.lo.year, 1, 1), dt.date(bounds.hi.year, 12, 31))


def sales_by_department_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and distinct orders per department name and calendar month of the published orders."""
    return reports.sales_by_department_month(
        _fact_orders(spark, source_dir), _dim(spark, source_dir, "products"),
        _dim(spark, source_dir, "departments"))


def sales_by_aisle_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, lines and distinct orders per aisle (id and name) and calendar month."""
    return reports.sales_by_aisle_month(
        _fact_orders(spark, source_dir), _dim(spark, source_dir, "products"),
        _dim(spark, source_dir, "aisles"))


def daily_sales_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and units for every day of the time dimension, zero on days without orders."""
    return reports.daily_sales_calendar(build_dim_time(spark, source_dir),
                                        _fact_orders(spark, source_dir))


def client_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ordering client: orders, lines, units, first and last order date, and the name."""
    return reports.client_order_summary(_fact_orders(spark, source_dir),
                                        _dim(spark, source_dir, "clients"))


def top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 products with the most units ordered, ranked (ties: smaller id first)."""
    return reports.top_products_by_units(_fact_orders(spark, source_dir),
                                         _dim(spark, source_dir, "products"))


def client_first_order_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients by the month of their first order, and how many order in each later month."""
    return reports.client_first_order_cohorts(_fact_orders(spark, source_dir))


def approx_distinct_clients_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering clients per calendar month (HyperLogLog++, 1% standard error)."""
    return reports.approx_distinct_clients_per_month(_fact_orders(spark, source_dir))


def approx_quantity_percentiles_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of line quantity per department."""
    return reports.quantity_percentiles_by_department(_fact_orders(spark, source_dir),
                                                      _dim(spark, source_dir, "products"))


def products_never_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published products that no published order line refers to."""
    return reports.products_never_ordered(_dim(spark, source_dir, "products"),
                                          _fact_orders(spark, source_dir))


def orphan_order_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published order lines whose product or client is missing from the dimensions."""
    return reports.orphan_order_references(
        _fact_orders(spark, source_dir), _dim(spark, source_dir, "products"),
        _dim(spark, source_dir, "clients"))


def orphan_product_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published products whose aisle or department is missing from the dimensions."""
    return reports.orphan_product_references(
        _dim(spark, source_dir, "products"), _dim(spark, source_dir, "aisles"),
        _dim(spark, source_dir, "departments"))


def store_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and distinct orders per store and day of the refined orders."""
    return reports.store_daily_sales(views.silver_table(_db(spark, source_dir), "shop_orders"))


def duplicate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines entered more than once in the source, with their number of copies."""
    return reports.duplicate_order_lines(_db(spark, source_dir).read("shop_orders"))


def product_oos_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: distinct stock-out days, reports, first and last stock-out day."""
    return reports.product_oos_days(_fact_oos(spark, source_dir))


def oos_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's maximal runs of consecutive stock-out days."""
    return reports.oos_episodes(_fact_oos(spark, source_dir))


def orders_on_oos_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and units per product and day ordered on a day it was out of stock."""
    return reports.orders_on_oos_days(_fact_orders(spark, source_dir),
                                      _fact_oos(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance."""
    return reports.products_bought_together(_fact_orders(spark, source_dir))


def find_substitute_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of a product that was out of stock and one that clients then bought in its place."""
    return reports.substitute_products(_fact_orders(spark, source_dir), _fact_oos(spark, source_dir),
                                       _dim(spark, source_dir, "products"))


def predict_returning_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each client orders again within four weeks of ``FORECAST_START``."""
    return returning.return_probabilities(_fact_orders(spark, source_dir), FORECAST_START).select("client_id", "probability")


def returning_client_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prediction's mean squared error, beside those of two plain predictions."""
    return returning.errors(_fact_orders(spark, source_dir), FORECAST_START)


def estimate_lost_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units not sold per product because it was out of stock, over the days the feed was fetched for."""
    fetched = _db(spark, source_dir).read("feed_responses").agg(
        F.min("run_date").alias("first"), F.max("run_date").alias("last")).first()
    # Without any response the period is one day on which nothing was reported.
    first, last = (fetched.first, fetched.last) if fetched.first else (dt.date.min, dt.date.min)
    return reports.lost_units(_fact_orders(spark, source_dir), _fact_oos(spark, source_dir), first, last)


def match_duplicate_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published clients who are probably entered more than once."""
    return reports.duplicate_clients(_dim(spark, source_dir, "clients"))


def forecast_product_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units each product is expected to sell in each of the four weeks from ``FORECAST_START``."""
    return forecast.weekly_units(_fact_orders(spark, source_dir), FORECAST_START)


def forecast_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast's error over its four weeks, beside that of the last four weeks' average."""
    return forecast.errors(_fact_orders(spark, source_dir), FORECAST_START)


def warehouse_bucket_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every declared warehouse table and check how each is stored."""
    ws = Workspace(spark, source_dir, "layout")
    database_plan.load_database(spark, ws.source, ws.lake, ws.warehouse, RUN_DATE)
    ws.warehouse.publish(build_dim_time(spark, source_dir), "dim_time")
    responses = ws.source.read("feed_responses")
    feed_plan.load_days(spark, responses, ws.lake, feed_plan.run_dates_of(responses))
    feed_plan.publish(spark, ws.lake, ws.warehouse)
    return reduce(DataFrame.union, [ws.warehouse.layout(name) for name in WAREHOUSE_CONTRACTS])
