"""Reports over the warehouse and the feed, as DataFrame plans.

Aggregations shrink fact rows before any join (a partial aggregate per task,
then a shuffle of one row per key), so a hot client or a staple product costs
one row per task rather than one task for all its lines.  Dimension joins are
left to the planner: it broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``, else it shuffles, and adaptive
execution splits skewed join partitions.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

import larder
from larder.functions.feed_json import records
from larder.operators import feed as ops
from larder.session import ship_package


def _year_month(column: str = "order_date") -> list:
    return [F.year(column).cast("int").alias("year"), F.month(column).cast("int").alias("month")]


def sales_by_department_month(fact_orders: DataFrame, dim_products: DataFrame,
                              dim_departments: DataFrame) -> DataFrame:
    """Units and distinct orders per (department name, year, month).

    A department id present twice in ``dim_departments`` counts under each name.
    Lines join the dimensions first (broadcast when the planner measures them
    small), then one partial-and-final aggregate counts them.
    """
    lines = fact_orders.select("product_id", "order_id", "quantity", *_year_month())
    joined = (lines.join(dim_products.select("product_id", "department_id"), "product_id")
              .join(dim_departments.select("department_id", "department"), "department_id"))
    return joined.groupBy("department", "year", "month").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("order_id").cast("long").alias("n_orders"))


def sales_by_aisle_month(fact_orders: DataFrame, dim_products: DataFrame,
                         dim_aisles: DataFrame) -> DataFrame:
    """Units, lines and distinct orders per (aisle id, aisle name, year, month)."""
    lines = fact_orders.select("product_id", "order_id", "quantity", *_year_month())
    joined = (lines.join(dim_products.select("product_id", "aisle_id"), "product_id")
              .join(dim_aisles.select("aisle_id", "aisle"), "aisle_id"))
    return joined.groupBy("aisle_id", "aisle", "year", "month").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").cast("long").alias("n_orders"))


def daily_sales_calendar(dim_time: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Lines and units for every calendar day, zero on days without orders."""
    per_day = fact_orders.groupBy(F.col("order_date").alias("action_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    return dim_time.select("action_date", "DayName", "WeekYear").join(
        per_day, "action_date", "left").select(
        "action_date", "DayName", "WeekYear",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"))


def client_order_summary(fact_orders: DataFrame, dim_clients: DataFrame) -> DataFrame:
    """Per client: orders, lines, units, first and last order date, and the name."""
    per_client = fact_orders.groupBy("client_id").agg(
        F.count_distinct("order_id").cast("long").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    names = dim_clients.groupBy("client_id").agg(F.min("fullname").alias("fullname"))
    return per_client.join(names, "client_id", "left").select(
        "client_id", "fullname", "n_orders", "n_lines", "units",
        "first_order_date", "last_order_date")


def top_products_by_units(fact_orders: DataFrame, dim_products: DataFrame,
                          n: int = 100) -> DataFrame:
    """The ``n`` products with most units (ties: smaller id first), ranked from 1.

    The top ``n`` is taken per task and merged (a take-ordered), so the ranking
    never sorts the whole product list in one place; names are joined to the
    ``n`` winners only, and the numbering window runs over those ``n`` rows.
    """
    per_product = fact_orders.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("lines"))
    top = per_product.orderBy(F.desc("units"), F.asc("product_id")).limit(n)
    names = dim_products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    ranked = top.join(names, "product_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("units"), F.asc("product_id")))
        .cast("int"))
    return ranked.select("rank", "product_id", "product_name", "units", "lines")


def client_first_order_cohorts(fact_orders: DataFrame) -> DataFrame:
    """Clients by first-order month, and how many order again each later month."""
    active = fact_orders.select(
        "client_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = active.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    since = active.join(first, "client_id").select(
        "cohort_month", "client_id",
        (F.months_between("month", "cohort_month")).cast("int").alias("months_since"))
    return since.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("clients"))


def approx_distinct_clients_per_month(fact_orders: DataFrame,
                                      relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct ordering clients per calendar month (HyperLogLog++).

    Each task keeps one sketch per month, so the shuffle carries sketches,
    not client ids.
    """
    return fact_orders.groupBy(*_year_month()).agg(
        F.approx_count_distinct("client_id", rsd=relative_error).cast("double").alias("clients"))


def quantity_percentiles_by_department(fact_orders: DataFrame,
                                       dim_products: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of line quantity per department.

    Lines are first counted per (product, quantity), which bounds the rows by
    the distinct quantities, then joined to departments; the percentile is the
    smallest quantity whose running count reaches ``ceil(q * lines)``.  That is
    exact, and no department's lines are ever gathered in one task.
    """
    histogram = fact_orders.groupBy("product_id", "quantity").agg(F.count(F.lit(1)).alias("n"))
    by_department = histogram.join(dim_products.select("product_id", "department_id"),
                                   "product_id").groupBy("department_id", "quantity").agg(
        F.sum("n").alias("n"))
    w = Window.partitionBy("department_id").orderBy("quantity")
    running = by_department.select(
        "department_id", "quantity",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("n").over(Window.partitionBy("department_id")).alias("lines"))

    def pick(q: float):
        target = F.ceil(F.col("lines") * F.lit(q))
        return F.min(F.when(F.col("upto") >= target, F.col("quantity"))).cast("int")

    return running.groupBy("department_id").agg(
        F.first("lines").cast("long").alias("lines"),
        pick(0.5).alias("p50"), pick(0.9).alias("p90"), pick(0.99).alias("p99"))


def products_never_ordered(dim_products: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Published products that no published order line refers to."""
    ordered = fact_orders.select("product_id").distinct()
    return dim_products.join(ordered, "product_id", "left_anti").select(
        "product_id", "product_name")


def _flag_missing(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with whether its key is missing from ``keys``, where every key is unique.

    Without a distinct() before the join, adaptive execution can split a hot key.  Only
    ``keys`` are held in memory; a merge join would sort all of ``df`` for it.
    """
    present = keys.select(key).withColumn(f"_{flag}", F.lit(True)).hint("shuffle_hash")
    return df.join(present, key, "left").withColumn(
        flag, F.col(f"_{flag}").isNull()).drop(f"_{flag}")


def orphan_order_references(fact_orders: DataFrame, dim_products: DataFrame,
                            dim_clients: DataFrame) -> DataFrame:
    """Order lines whose product or client is missing from the dimensions.

    Product and client ids must be unique in their dimensions.
    """
    flagged = _flag_missing(fact_orders, dim_products, "product_id", "missing_product")
    flagged = _flag_missing(flagged, dim_clients, "client_id", "missing_client")
    return flagged.where(F.col("missing_product") | F.col("missing_client")).select(
        "order_id", "client_id", "product_id", "order_date", "missing_product", "missing_client")


def orphan_product_references(dim_products: DataFrame, dim_aisles: DataFrame,
                              dim_departments: DataFrame) -> DataFrame:
    """Products whose aisle or department is missing from the dimensions."""
    # Seed rows can repeat an aisle or department id.
    flagged = _flag_missing(dim_products, dim_aisles.dropDuplicates(["aisle_id"]), "aisle_id", "missing_aisle")
    flagged = _flag_missing(flagged, dim_departments.dropDuplicates(["department_id"]), "department_id",
                            "missing_department")
    return flagged.where(F.col("missing_aisle") | F.col("missing_department")).select(
        "product_id", "aisle_id", "department_id", "missing_aisle", "missing_department")


def store_daily_sales(silver_orders: DataFrame) -> DataFrame:
    """Lines, units and distinct orders per (store, day) of the refined orders."""
    return silver_orders.groupBy("store_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("order_id").cast("long").alias("orders"))


def duplicate_order_lines(orders: DataFrame) -> DataFrame:
    """Rows entered more than once (NULLs equal), with their number of copies."""
    columns = orders.columns
    return orders.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1)


def product_oos_days(fact_oos: DataFrame) -> DataFrame:
    """Per product: distinct stock-out days, reports, first and last day."""
    return fact_oos.groupBy("product_id").agg(
        F.count_distinct("oos_date").cast("long").alias("oos_days"),
        F.count(F.lit(1)).alias("reports"),
        F.min("oos_date").alias("first_oos_date"),
        F.max("oos_date").alias("last_oos_date"))


def oos_episodes(fact_oos: DataFrame) -> DataFrame:
    """Maximal runs of consecutive stock-out days per product.

    Consecutive days minus their rank within the product give one constant
    per run (gaps and islands); a window per product sorts only that
    product's distinct days.
    """
    days = fact_oos.select("product_id", "oos_date").distinct()
    w = Window.partitionBy("product_id").orderBy("oos_date")
    islands = days.withColumn("island", F.date_sub("oos_date", F.row_number().over(w)))
    return islands.groupBy("product_id", "island").agg(
        F.min("oos_date").alias("start_date"), F.max("oos_date").alias("end_date")).select(
        "product_id", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"))


def orders_on_oos_days(fact_orders: DataFrame, fact_oos: DataFrame) -> DataFrame:
    """Lines and units per (product, day) ordered on a day it was out of stock."""
    per_day = fact_orders.groupBy("product_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"))
    oos_days = fact_oos.select("product_id", F.col("oos_date").alias("order_date")).distinct()
    return per_day.join(oos_days, ["product_id", "order_date"], "left_semi")


def late_records(silver_oos: DataFrame) -> DataFrame:
    """Per run date: rows dated before, on and after it, and the largest lag."""
    d, r = F.col("date"), F.col("run_date")
    return silver_oos.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(d < r, 1)).alias("early_rows"),
        F.count(F.when(d == r, 1)).alias("same_day_rows"),
        F.count(F.when(d > r, 1)).alias("later_rows"),
        F.datediff(F.col("run_date"), F.min("date")).cast("int").alias("max_lag_days"))


def refetch_diffs(responses: DataFrame) -> DataFrame:
    """Pages fetched with data two or more times: first against latest payload."""
    data = ops.data_responses(responses)
    fetch = F.struct("fetched_at", "response_id", "body")
    pages = data.groupBy("run_date", "page").agg(
        F.count(F.lit(1)).alias("data_responses"),
        F.min(fetch).alias("first"), F.max(fetch).alias("latest")).where(
        F.col("data_responses") >= 2)
    return pages.select(
        "run_date", "page", "data_responses",
        F.col("first.response_id").alias("first_response_id"),
        F.col("latest.response_id").alias("latest_response_id"),
        (F.col("first.body") == F.col("latest.body")).alias("same_body"),
        F.size(records(F.col("first.body"))).cast("long").alias("records_first"),
        F.size(records(F.col("latest.body"))).cast("long").alias("records_latest"))


def products_bought_together(fact_orders: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance.

    ``lift`` is the number of shared orders over the number expected if the two
    were bought independently.  Repeated lines of a product in an order count once.
    """
    held = fact_orders.select("order_id", "product_id").distinct()
    orders = held.agg(F.count_distinct("order_id")).first()[0]
    own = held.groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = (held.withColumnRenamed("product_id", "product_a")
             .join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both")))
    return (pairs.join(own.toDF("product_a", "orders_a"), "product_a")
            .join(own.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both").cast("double") * F.lit(float(orders))
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def lost_units(fact_orders: DataFrame, fact_oos: DataFrame, first: dt.date,
               last: dt.date) -> DataFrame:
    """Per product, the units not sold because it was out of stock between two dates.

    The estimate is what the product would have sold on its stock-out days at the
    rate of its other days, less what it did sell on them; NULL if it was never in stock.
    """
    days = (last - first).days + 1
    sold = fact_orders.where(F.col("order_date").between(first, last)).select(
        "product_id", F.col("order_date").alias("day"), F.col("quantity").cast("long").alias("units"),
        F.lit(0).alias("out"))
    out = fact_oos.where(F.col("oos_date").between(first, last)).select(
        "product_id", F.col("oos_date").alias("day"), F.lit(0).cast("long").alias("units"),
        F.lit(1).alias("out"))
    daily = sold.union(out).groupBy("product_id", "day").agg(
        F.sum("units").alias("units"), F.max("out").alias("out"))
    return (daily.groupBy("product_id")
            .agg(F.sum("out").cast("long").alias("oos_days"),
                 F.sum(F.col("units") * F.col("out")).alias("oos_units"),
                 F.sum(F.col("units") * (1 - F.col("out"))).alias("in_stock_units"))
            .where("oos_days > 0")
            .withColumn("in_stock_days", F.lit(days).cast("long") - F.col("oos_days"))
            .select("product_id", "oos_days", "in_stock_days", "oos_units", "in_stock_units",
                    F.expr("try_divide(cast(in_stock_units as double) * oos_days"
                           " - cast(oos_units as double) * in_stock_days, in_stock_days)")
                    .alias("lost_units")))


def previous_orders(orders: DataFrame) -> DataFrame:
    """``orders`` (distinct ``client_id, order_date, order_id``) with the client's order before each.

    Within a day the window finds it; a day's first order follows the last one of the client's
    day before.  So no task sorts more of a client than one day's orders, or its days.
    """
    within = Window.partitionBy("client_id", "order_date").orderBy("order_id")
    days = orders.groupBy("client_id", "order_date").agg(F.max("order_id").alias("last"))
    before = F.lag(F.struct("order_date", F.col("last").alias("order_id"))).over(Window.partitionBy("client_id").orderBy("order_date"))
    earlier = F.lag(F.struct("order_date", "order_id")).over(within)
    return (orders.withColumn("_same_day", earlier)
            .join(days.select("client_id", "order_date", before.alias("_day_before")), ["client_id", "order_date"])
            .withColumn("previous", F.coalesce("_same_day", "_day_before"))
            .where("previous is not null").drop("_same_day", "_day_before"))


def substitute_products(fact_orders: DataFrame, fact_oos: DataFrame, dim_products: DataFrame) -> DataFrame:
    """What clients buy instead of a product that is out of stock.

    An order misses a product if the client's previous order has it, this one has not, and it
    was out of stock that day.  Substitutes are the order's new products of the same aisle.
    """
    order, previous = ["client_id", "order_date", "order_id"], ["client_id", "_date", "_id"]
    lines = fact_orders.select(*order, "product_id")
    earlier = lines.toDF(*previous, "product_id")
    link = previous_orders(lines.select(*order).distinct()).select(
        *order, F.col("previous.order_date").alias("_date"), F.col("previous.order_id").alias("_id"))
    out = fact_oos.select("product_id", F.col("oos_date").alias("order_date")).distinct()
    # Few products are out of stock when a client comes back, so only these go on to the next steps.
    missed = (earlier.join(link, previous).join(out, ["product_id", "order_date"], "left_semi")
              .join(lines, [*order, "product_id"], "left_anti").select(*order, "_date", "_id", "product_id").distinct())
    aisles = dim_products.where("aisle_id is not null").select("product_id", "aisle_id").distinct()
    bought = lines.join(aisles, "product_id").select(*order, "aisle_id", F.col("product_id").alias("substitute_id"))
    pairs = (missed.join(aisles, "product_id").join(bought, [*order, "aisle_id"])
             .join(earlier.withColumnRenamed("product_id", "substitute_id"), [*previous, "substitute_id"], "left_anti")
             .select(*order, "product_id", "substitute_id").distinct()
             .groupBy("product_id", "substitute_id").agg(F.count("*").alias("orders_replaced")))
    return (pairs.join(missed.groupBy("product_id").agg(F.count("*").alias("orders_missed")), "product_id")
            .select("product_id", "substitute_id", "orders_replaced", "orders_missed"))


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """A name without accents, capitals and surplus white space; NULL if nothing is left.

    Letters that have no accent of their own in Unicode, such as ``ł``, stay.
    """
    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        letters = (c for c in unicodedata.normalize("NFD", name)
                   if not unicodedata.category(c).startswith("M"))
        return " ".join("".join(letters).lower().split()) or None
    return names.map(plain)


def duplicate_clients(dim_clients: DataFrame) -> DataFrame:
    """Clients whose names are equal apart from case, accents and spacing, by group.

    A group is named after its smallest ``client_id``.
    """
    ship_package(dim_clients.sparkSession, larder)
    named = dim_clients.select("client_id", "fullname", plain_name("fullname").alias("name")) \
        .where("name is not null")
    # The length in the key gives the join an exchange of its own on this side, and
    # adaptive execution splits a name that very many clients share only then.
    groups = (named.groupBy("name", F.length("name"))
              .agg(F.min("client_id").alias("group_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").select("name", "group_id", "group_size"))
    return named.join(groups, "name").select("client_id", "fullname", "group_id", "group_size")
