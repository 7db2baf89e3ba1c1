"""Feed-path jobs over the recorded responses of the out-of-stock feed.

Every function takes ``(spark, source_dir)``; ``source_dir`` holds the
``feed_responses`` table: every HTTP response the feed returned, per run date
and page.  Jobs that land or refine write into a fresh lake under the
session's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import as_date, run_date_path
from larder.operators import feed as ops
from larder.plans import feed as plan
from larder.plans import reports, views
from larder.plans.retail import Lake
from larder.session import new_folder
from larder.jobs.database import warehouse_buckets
from larder.sinks.warehouse import Warehouse
from larder.sources.tables import ParquetDatabase

# The first run date of the feed and the day the daily job loads.
FEED_START = as_date("2021-08-30")
DAILY_RUN_DATE = as_date("2021-09-01")
# The backfill range of the feed's daily schedule.
BACKFILL_START, BACKFILL_END = as_date("2021-08-30"), as_date("2021-09-02")


class FeedWorkspace:
    """The recorded responses, a fresh lake and a fresh warehouse for one run."""

    def __init__(self, spark: SparkSession, source_dir: str, label: str = "feed"):
        self.spark = spark
        self.responses = ParquetDatabase(spark, source_dir).read("feed_responses")
        self.lake = Lake(new_folder(spark, label))
        self.warehouse = Warehouse(spark, self.lake.warehouse,
                                   database=f"wh_{uuid.uuid4().hex[:12]}",
                                   buckets=warehouse_buckets(spark))

    def all_run_dates(self):
        return sorted(r.run_date for r in
                      self.responses.select("run_date").distinct().collect())


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return ParquetDatabase(spark, source_dir).read("feed_responses")


def classify_feed_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each response marked 'data' or 'error' before landing."""
    return ops.classify(_responses(spark, source_dir)).select(
        "response_id", "run_date", "page", "status", "outcome")


def run_date_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lake folder key of every run date: ``Y/Y_M/Y_M_D``, unpadded."""
    days = _responses(spark, source_dir).select("run_date").distinct()
    return days.select("run_date", run_date_path("run_date").alias("path"))


def land_feed_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every run date; the latest good payload per (run_date, page), read back."""
    ws = FeedWorkspace(spark, source_dir, "land")
    plan.land(spark, ws.responses, ws.lake)
    return plan.read_payloads(spark, ws.lake)


def land_feed_payloads_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every run date; the year, month and day folders that hold each payload's file."""
    ws = FeedWorkspace(spark, source_dir, "land")
    plan.land(spark, ws.responses, ws.lake)
    folders = [F.regexp_extract("_metadata.file_path", f"/{key}=([^/]+)/", 1) for key in plan.KEY_COLUMNS]
    return spark.read.parquet(ws.lake.feed_payloads).select(F.concat_ws("/", *folders).alias("folder"), "page", "response_id")


def land_feed_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every run date; the error responses, read back from their own area."""
    ws = FeedWorkspace(spark, source_dir, "land")
    plan.land(spark, ws.responses, ws.lake)
    return plan.read_errors(spark, ws.lake)


def parse_feed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed payloads parsed into typed records, one row per array element."""
    ws = FeedWorkspace(spark, source_dir, "parse")
    plan.land(spark, ws.responses, ws.lake)
    return ops.parse_records(plan.read_payloads(spark, ws.lake))


def quarantine_feed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed records that cannot reach ``fact_oos``, with reasons, written apart."""
    ws = FeedWorkspace(spark, source_dir, "parse")
    plan.land(spark, ws.responses, ws.lake)
    rejected = ops.quarantine_records(ops.parse_records(plan.read_payloads(spark, ws.lake)))
    path = f"{ws.lake.quarantine}/feed_records"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refine_feed_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """One run date landed and refined into its silver partition."""
    ws = FeedWorkspace(spark, source_dir, "refine")
    plan.load_days(spark, ws.responses, ws.lake, [DAILY_RUN_DATE])
    return plan.read_silver(spark, ws.lake).where(F.col("run_date") == F.lit(DAILY_RUN_DATE))


def refine_feed_all_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every run date landed and refined; the whole silver table."""
    ws = FeedWorkspace(spark, source_dir, "refine")
    plan.load_days(spark, ws.responses, ws.lake, ws.all_run_dates())
    return plan.read_silver(spark, ws.lake)


def publish_fact_oos(spark: SparkSession, source_dir: str) -> DataFrame:
    """All run dates loaded, then ``fact_oos`` rebuilt from the whole silver history."""
    ws = FeedWorkspace(spark, source_dir, "publish")
    plan.load_days(spark, ws.responses, ws.lake, ws.all_run_dates())
    plan.publish(spark, ws.lake, ws.warehouse)
    return ws.warehouse.table("fact_oos")


def backfill_feed_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled backfill range into an empty lake, then ``fact_oos`` once."""
    ws = FeedWorkspace(spark, source_dir, "backfill")
    plan.backfill(spark, ws.responses, ws.lake, ws.warehouse, BACKFILL_START, BACKFILL_END)
    return ws.warehouse.table("fact_oos")


def daily_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily entry point, run for each day from the feed's start to the run date."""
    ws = FeedWorkspace(spark, source_dir, "daily")
    for day in plan.date_range(FEED_START, DAILY_RUN_DATE):
        plan.daily_load(spark, ws.responses, ws.lake, ws.warehouse, day)
    return ws.warehouse.table("fact_oos")


def feed_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run date: responses, errors, landed pages, parsed records, silver rows, status.

    Every count is an aggregate by run date (one row per day), so the joins
    that put them side by side are between small tables.
    """
    ws = FeedWorkspace(spark, source_dir, "report")
    plan.load_days(spark, ws.responses, ws.lake, ws.all_run_dates())
    payloads = plan.read_payloads(spark, ws.lake)
    return load_report(ws.responses, payloads, ops.parse_records(payloads),
                  plan.read_silver(spark, ws.lake))


def load_report(responses: DataFrame, payloads: DataFrame, records: DataFrame,
                silver: DataFrame) -> DataFrame:
    """Per run date: responses and errors fetched, pages landed, records parsed,
    silver rows, and 'loaded' when any page was landed, else 'no_data'."""
    classified = ops.classify(responses).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("outcome") == ops.ERROR, 1)).alias("errors"))

    def per_day(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("run_date").agg(F.count(F.lit(1)).alias(name))

    out = (classified
           .join(per_day(payloads, "pages_landed"), "run_date", "left")
           .join(per_day(records, "records"), "run_date", "left")
           .join(per_day(silver, "silver_rows"), "run_date", "left"))
    counts = ["pages_landed", "records", "silver_rows"]
    return out.select(
        "run_date", "responses", "errors",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.when(F.coalesce(F.col("pages_landed"), F.lit(0)) > 0, F.lit("loaded"))
        .otherwise(F.lit("no_data")).alias("status"))


def late_feed_records_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run date: silver records dated before, on and after the run date."""
    return reports.late_records(views.silver_oos(_responses(spark, source_dir)))


def feed_refetch_diffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages fetched with data more than once: first against latest payload."""
    return reports.refetch_diffs(_responses(spark, source_dir))
