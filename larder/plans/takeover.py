"""Take over a lake that older daily jobs filled with plain files.

Its files lie in folders ``<Y>/<Y>_<M>/<Y>_<M>_<D>`` of their run date, not zero-padded:
table snapshots as headered CSV without a schema, and for the feed one
``<run_date>.json`` and perhaps one ``Error_<run_date>.json``.  Everything moves into the
bronze layer as if it had been loaded here, and importing it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators import feed as ops
from larder.plans import feed as feed_plan
from larder.plans.feed import DayLoad
from larder.plans.retail import Lake
from larder.sinks.ledger import add_entry, read_entries
from larder.sources import bronze

#: The last folder of a run date, and the feed files in it.
DAY_FOLDER = r"/(\d{4})_(\d{1,2})_(\d{1,2})/[^/]+$"
FEED_FILE = r"/(Error_)?(\d{4}-\d{2}-\d{2})\.json$"
#: Folders that were imported, with a hash of their files' names, sizes and times and of the columns' types.
IMPORTED = T.StructType([T.StructField("folder", T.StringType()), T.StructField("state", T.LongType())])


def import_snapshots(spark: SparkSession, old: str, lake: Lake, table: str, schema: str) -> list:
    """Import every CSV snapshot under ``old``, compressed or not; returns their run dates.

    ``schema`` gives the columns' types, which the files don't hold.  A snapshot whose files
    are still those imported before is not written again.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.{csv,csv.gz}").load(old))
    day = F.make_date(*(F.regexp_extract("path", DAY_FOLDER, i).cast("int") for i in (1, 2, 3)))
    # One row per run date reaches this process; no file's content is read here.
    file = F.xxhash64("path", "length", "modificationTime", F.lit(schema)).cast("decimal(38,0)")
    folders = (files.groupBy(F.regexp_replace("path", "/[^/]+$", "").alias("folder"), day.alias("day"))
               .agg(F.xxhash64(F.sum(file), F.count("*")).alias("state")).collect())
    ledger = f"{lake.bronze(table)}/_imported"
    known = {tuple(r) for r in read_entries(spark, ledger, IMPORTED).collect()}
    for folder, run_date, state in folders:
        if (folder, state) not in known:
            rows = spark.read.schema(schema).option("header", True).csv(folder)
            bronze.write_snapshot(rows, lake.bronze(table), run_date)
            add_entry(spark, ledger, [(folder, state)], IMPORTED)
    return sorted(run_date for _, run_date, _ in folders)


def feed_files(spark: SparkSession, old: str) -> DataFrame:
    """The feed files under ``old`` as responses, classified by their names alone.

    A file held a whole day, so it counts as the day's first page.  Ids are negative: they
    depend on the file's name and never meet those of fetched responses.
    """
    texts = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").text(old, wholetext=True)
             .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("fetched_at"))
             .where(F.col("path").rlike(FEED_FILE)))
    name = F.regexp_extract("path", FEED_FILE, 0)
    error = F.regexp_extract("path", FEED_FILE, 1) != ""
    return texts.select(
        (-1 - F.pmod(F.xxhash64(name), F.lit(2**62))).alias("response_id"), F.regexp_extract("path", FEED_FILE, 2).cast("date").alias("run_date"),
        F.lit(1).alias("page"), "fetched_at", F.when(~error, 200).alias("status"), F.col("value").alias("body"),
        F.when(error, ops.ERROR).otherwise(ops.DATA).alias("outcome"))


def import_feed(spark: SparkSession, old: str, lake: Lake) -> list[DayLoad]:
    """Import the feed files under ``old`` and refine their run dates."""
    responses = feed_files(spark, old)
    days = feed_plan.run_dates_of(responses)
    feed_plan.land(spark, responses, lake, days)
    return feed_plan.refine(spark, lake, days)
