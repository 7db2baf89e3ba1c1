"""The feed load as a stream: responses are landed and refined as they arrive.

Responses are read with Structured Streaming from a folder that the fetcher
appends files to.  Each micro-batch is applied with ``foreachBatch``:

1. land the batch (a newer data response replaces its page's payload; errors
   are landed apart and change nothing else),
2. re-refine the run dates the batch touched, replacing their silver partitions,
3. copy those run dates' reports to a table filed by stock-out date, and recount
   distinct products for every stock-out date they held before or hold now.

A batch reads the run dates it brings and the stock-out dates these report, however
long the history is.  Every step replaces what it covers instead of appending, so
replaying a batch after a failure (``foreachBatch`` is at-least-once) gives the same
tables, and the checkpoint makes a restart resume after the last committed batch.  Late
reports have no lateness limit: a report for an old date updates that date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larder.plans import feed as plan
from larder.plans.retail import Lake
from larder.schemas import FEED_RESPONSE_SCHEMA
from larder.sinks.files import read_or_empty

COUNTS_SCHEMA = "oos_date DATE, products BIGINT"


def counts_path(lake: Lake) -> str:
    return f"{lake.root}/gold/oos_daily_counts"


def read_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Distinct products per stock-out date, dates without products left out."""
    schema = T.StructType.fromDDL("products BIGINT, oos_date DATE")
    return (read_or_empty(spark, counts_path(lake), schema)
            .where(F.col("products") > 0).select("oos_date", "products"))


def reports_path(lake: Lake) -> str:
    return f"{lake.root}/gold/oos_by_date"


def _reports(silver: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """The silver rows of some run dates, as they are filed by stock-out date."""
    return silver.where(F.col("run_date").isin(run_dates)).select("product_id", F.col("date").alias("oos_date"), "run_date")


def _filed_before(spark: SparkSession, lake: Lake, days: list[dt.date], batch_id: int) -> DataFrame:
    """The stock-out dates and run dates that silver held for ``days`` before this batch was first applied.

    They are saved before anything is replaced.  When a stopped batch is applied
    again, silver may already be replaced, and only the saved dates tell what is
    out of date.  Every attempt appends, so nothing saved is ever lost.
    """
    path = f"{lake.root}/gold/dates_before/batch={batch_id}"
    now = _reports(plan.read_silver(spark, lake), days).select("oos_date", "run_date").distinct()
    now.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema("oos_date DATE, run_date DATE").parquet(path).distinct()


def apply_batch(spark: SparkSession, batch: DataFrame, lake: Lake, batch_id: int) -> None:
    """Apply one micro-batch of responses to bronze, silver and the daily counts.

    Applying a batch again, after a stop at any point, gives the same counts.
    """
    days = plan.run_dates_of(batch)
    if not days:
        return
    before = _filed_before(spark, lake, days, batch_id)
    plan.land(spark, batch, lake, days)
    plan.refine(spark, lake, days)
    # A row without a product stands where a date may have lost all its reports, so that its folder is replaced too.
    reports = _reports(plan.read_silver(spark, lake), days).unionByName(before.select(F.lit(None).cast("long").alias("product_id"), "*"))
    # One row for each stock-out date that the batch's run dates report.
    touched = sorted(r.oos_date for r in reports.select("oos_date").distinct().collect())
    if not touched:
        return
    replace = lambda df, path, *keys: (df.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                                       .partitionBy(*keys).parquet(path))
    replace(reports, reports_path(lake), "oos_date", "run_date")
    filed = spark.read.schema("product_id BIGINT, oos_date DATE, run_date DATE").parquet(reports_path(lake))
    counted = filed.where(F.col("oos_date").isin(touched)).groupBy("oos_date").agg(F.count_distinct("product_id").alias("products"))
    replace(counted.select("products", "oos_date"), counts_path(lake), "oos_date")


def start(spark: SparkSession, responses_dir: str, lake: Lake, checkpoint: str,
          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream the responses under ``responses_dir`` (Parquet files) into the lake."""
    stream = (spark.readStream.schema(FEED_RESPONSE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(responses_dir))
    writer = (stream.writeStream.foreachBatch(lambda batch, i: apply_batch(spark, batch, lake, i))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
