"""The feed path: land responses in bronze, refine them per run date, publish ``fact_oos``.

Bronze keeps the latest data payload of every (run date, page) as Parquet,
which holds bodies of any length and exact times, filed under
``y=<Y>/y_m=<Y>_<M>/y_m_d=<Y>_<M>_<D>`` (unpadded), and every error response under
the same keys in a separate root that silver never reads.  Both are rebuilt from a
record of all arrivals, which is only ever added to.
Silver is Parquet partitioned by ``run_date``.  Every write replaces exactly
the run dates it covers, so loading a day twice, in any order, or restarting a
backfill after a stop gives the same tables as one clean pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.dates import as_date, run_date_keys
from larder.operators import feed as ops
from larder.operators.refine import project
from larder.plans.retail import Lake
from larder.plans.steps import progress
from larder.schemas import FEED_RESPONSE_SCHEMA
from larder.session import shared_dir
from larder.sinks.files import read_or_empty
from larder.sinks.warehouse import PublishResult, Warehouse

KEY_COLUMNS = ["y", "y_m", "y_m_d"]
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
] + [T.StructField(k, T.StringType()) for k in KEY_COLUMNS])
ERROR_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
] + [T.StructField(k, T.StringType()) for k in KEY_COLUMNS])
ARRIVAL_SCHEMA = T.StructType(FEED_RESPONSE_SCHEMA.fields[:1] + FEED_RESPONSE_SCHEMA.fields[2:] + [
    T.StructField("outcome", T.StringType()),
    T.StructField("run_date", T.DateType()),
])
SILVER_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
])


@dataclass(frozen=True)
class DayLoad:
    run_date: dt.date
    status: str  # "loaded" when a payload was landed, else "no_data"
    rows: int  # silver rows of the day


def _with_keys(df: DataFrame) -> DataFrame:
    return df.select("*", *[c.alias(k) for k, c in run_date_keys("run_date").items()])


def _dates_filter(df: DataFrame, run_dates: Iterable[dt.date] | None) -> DataFrame:
    if run_dates is None:
        return df
    days = sorted({as_date(d) for d in run_dates})
    keys = [f"{d.year}_{d.month}_{d.day}" for d in days]
    # The key filter prunes folders; the run_date filter is the exact test.
    return df.where(F.col("y_m_d").isin(keys) & F.col("run_date").isin(days))


def read_payloads(spark: SparkSession, lake: Lake,
                  run_dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Landed payloads (run_date, page, response_id, fetched_at, body)."""
    df = read_or_empty(spark, lake.feed_payloads, PAYLOAD_SCHEMA)
    return _dates_filter(df, run_dates).select("run_date", "page", "response_id",
                                               "fetched_at", "body")


def read_errors(spark: SparkSession, lake: Lake,
                run_dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Landed error responses (response_id, run_date, page, status, body)."""
    df = read_or_empty(spark, lake.feed_errors, ERROR_SCHEMA)
    return _dates_filter(df, run_dates).select("response_id", "run_date", "page", "status", "body")


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """The silver out-of-stock table (run_date, date, product_id), all run dates."""
    df = read_or_empty(spark, lake.feed_silver, SILVER_SCHEMA)
    return df.select("run_date", "date", "product_id")


def run_dates_of(responses: DataFrame) -> list[dt.date]:
    """The run dates a batch of responses covers (one row per day)."""
    return sorted(r.run_date for r in responses.select("run_date").distinct().collect())


def land(spark: SparkSession, responses: DataFrame, lake: Lake,
         run_dates: Iterable[dt.date] | None = None) -> tuple[int, int]:
    """Land a batch of responses: payloads and errors apart.  Returns (pages, errors).

    For each run date the batch touches, the landed payload of a page is the
    latest data response that ever arrived; an error never replaces or removes
    a payload.  Errors accumulate by response id.

    Each response is classified once, as it is added to the record of arrivals, unless it
    comes with its ``outcome``.
    The day folders are then rebuilt from that record and never read here, so a
    stop at any point loses nothing: landing the batch again mends them, and a
    response that is on record is not added again.
    """
    days = sorted(set(run_dates)) if run_dates is not None else run_dates_of(responses)
    if not days:
        return 0, 0
    arrivals = lambda: read_or_empty(spark, lake.feed_arrivals, ARRIVAL_SCHEMA).where(F.col("run_date").isin(days))
    new = responses.where(F.col("run_date").isin(days)).join(arrivals().select("response_id"), "response_id", "left_anti")
    classified = new if "outcome" in new.columns else ops.classify(new)
    (classified.select(ARRIVAL_SCHEMA.names).hint("rebalance", "outcome", "run_date")
     .write.mode("append").partitionBy("outcome", "run_date").parquet(lake.feed_arrivals))
    payloads = ops.latest_by_key(arrivals().where(F.col("outcome") == ops.DATA))
    errors = arrivals().where(F.col("outcome") == ops.ERROR).select("response_id", "run_date", "page", "status", "body")
    pages = _replace_days(_with_keys(payloads), lake.feed_payloads)
    errs = _replace_days(_with_keys(errors), lake.feed_errors)
    return pages, errs


def _replace_days(df: DataFrame, path: str,
                  partition_by: list[str] = KEY_COLUMNS) -> int:
    """Replace the day folders ``df`` covers.

    Rows are rebalanced on the day key first, so each day is written by about
    one task (adaptive execution splits a day too big for one file and packs
    small days together) instead of every task writing a file into every day.
    """
    observed = Observation()
    (df.hint("rebalance", *partition_by).observe(observed, F.count(F.lit(1)).alias("rows"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))
    return int(observed.get["rows"])


def refine(spark: SparkSession, lake: Lake, run_dates: Iterable[dt.date],
           mode: str = "replace", drop_incomplete: bool = True) -> list[DayLoad]:
    """Refine the given run dates from their landed payloads into silver.

    With ``mode='replace'`` each day's silver partition is replaced, and a day
    that yields no rows is cleared, so a re-fetch that brings "no data" also
    empties silver.  ``mode='append'`` adds the rows without looking at the
    partition, the literal behaviour under which a re-run doubles a day.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    days = sorted({as_date(d) for d in run_dates})
    if not days:
        return []
    payloads = read_payloads(spark, lake, days)
    rows = ops.refine_records(ops.parse_records(payloads), drop_incomplete=drop_incomplete)
    observed = Observation()
    writer = (rows.hint("rebalance", "run_date")
              .observe(observed, F.count(F.lit(1)).alias("rows"),
                       F.collect_set("run_date").alias("days"))
              .select("date", "product_id", "run_date").write.partitionBy("run_date"))
    if mode == "append":
        writer.mode("append").parquet(lake.feed_silver)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .parquet(lake.feed_silver)
    written = {as_date(d) for d in (observed.get["days"] or [])}
    if mode == "replace":
        _clear_days(spark, lake, [d for d in days if d not in written])
    # One row per requested day: landed pages and silver rows.
    landed = payloads.groupBy("run_date").agg(F.count(F.lit(1)).alias("pages"))
    refined = read_silver(spark, lake).where(F.col("run_date").isin(days)) \
        .groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))
    stats = {r.run_date: r for r in landed.join(refined, "run_date", "full").collect()}
    out = []
    for d in days:
        r = stats.get(d)
        pages, rows = (r.pages or 0, r.rows or 0) if r else (0, 0)
        out.append(DayLoad(d, "loaded" if pages > 0 else "no_data", rows))
    return out


def _clear_days(spark: SparkSession, lake: Lake, days: list[dt.date]) -> None:
    """Empty the silver partitions of days that now yield no rows, where they exist."""
    if not days:
        return
    stale = sorted(r.run_date for r in read_silver(spark, lake)
                   .where(F.col("run_date").isin(days)).select("run_date").distinct().collect())
    empty = spark.createDataFrame([], "date DATE, product_id BIGINT")
    for d in stale:
        empty.write.mode("overwrite").parquet(f"{lake.feed_silver}/run_date={d.isoformat()}")


def oos_rename(silver: DataFrame) -> DataFrame:
    """The silver rows as the warehouse names them: ``(product_id, oos_date)``,
    with the run date kept for the quarantine."""
    return project(silver, {"product_id": "product_id", "oos_date": "date",
                            "run_date": "run_date"})


def publish(spark: SparkSession, lake: Lake, warehouse: Warehouse) -> PublishResult:
    """Rebuild ``fact_oos`` from the whole silver history, whatever the run date.

    There is no deduplication across run dates.  Ids outside INT go to quarantine.
    """
    return warehouse.publish(oos_rename(read_silver(spark, lake)), "fact_oos")


def load_days(spark: SparkSession, responses: DataFrame, lake: Lake,
              run_dates: Iterable[dt.date]) -> list[DayLoad]:
    """Land and refine the given run dates from ``responses`` (other dates play no part)."""
    days = sorted({as_date(d) for d in run_dates})
    land(spark, responses.where(F.col("run_date").isin(days)), lake, days)
    return refine(spark, lake, days)


def daily_load(spark: SparkSession, responses: DataFrame, lake: Lake, warehouse: Warehouse,
               run_date: str | dt.date) -> DayLoad:
    """One day: land, refine, then rebuild ``fact_oos`` from all silver."""
    (day,) = load_days(spark, responses, lake, [as_date(run_date)])
    publish(spark, lake, warehouse)
    return day


def date_range(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    first, last = as_date(start), as_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def backfill(spark: SparkSession, responses: DataFrame, lake: Lake, warehouse: Warehouse,
             start: str | dt.date, end: str | dt.date, days_per_step: int = 62) -> list[DayLoad]:
    """Land and refine every run date from ``start`` to ``end``, then publish ``fact_oos`` once.

    ``days_per_step`` run dates are loaded at a time, in one job per layer.  A backfill that
    stopped goes on with the first step it had not finished.  Every day in the range is
    replaced, never appended, so repeating a complete one gives the same tables.
    """
    days = date_range(start, end)
    record = progress(spark, lake.root, "feed", as_date(start), as_date(end))
    attempt = record.attempt()
    done = {name: DayLoad(dt.date.fromisoformat(name), note, rows) for (_, name), (rows, note) in record.finished(attempt).items()}
    for at in range(0, len(days), days_per_step):
        step = [d for d in days[at:at + days_per_step] if d.isoformat() not in done]
        loaded = load_days(spark, responses, lake, step) if step else []
        if loaded:
            record.finish(attempt, "silver", [(d.run_date.isoformat(), d.rows, d.status) for d in loaded])
        done |= {d.run_date.isoformat(): d for d in loaded}
    publish(spark, lake, warehouse)
    record.close(attempt)
    return [done[d.isoformat()] for d in days]


def fetch_and_land(spark: SparkSession, lake: Lake, start: str | dt.date, end: str | dt.date,
                   partitions: int = 8, transport: str | None = None,
                   **options: str) -> DataFrame:
    """Fetch run dates ``start``..``end`` from the feed and land them.

    The responses are checkpointed to the shared checkpoint folder first, so
    the feed is called once per run date however many writes read them, and a
    lost executor after the fetch does not call it again (a fetch task that
    fails is retried, and calls the feed again for its own dates only).
    Returns the fetched responses.
    """
    from larder.sources.feed import DEFAULT_TRANSPORT, read_feed
    shared_dir(spark)
    fetched = read_feed(spark, as_date(start), as_date(end), partitions=partitions,
                        transport=transport or DEFAULT_TRANSPORT, **options).checkpoint()
    land(spark, fetched, lake, date_range(start, end))
    return fetched


def fetch_new_days(spark: SparkSession, lake: Lake, start: str | dt.date, end: str | dt.date,
                   transport: str | None = None, **options: str) -> DataFrame:
    """Fetch and land the run dates up to ``end`` that no earlier call has fetched; their responses.

    The first call begins at ``start``.  The lake remembers which dates were fetched and keeps
    their responses, so no date is requested twice, whatever fails afterwards.  To ask for a date
    again, use :func:`fetch_and_land`.
    """
    from larder.sources.feed import DEFAULT_TRANSPORT, follow_feed
    fetched = f"{lake.root}/bronze/feed/fetched"
    stream = follow_feed(spark, as_date(start), as_date(end), transport=transport or DEFAULT_TRANSPORT, **options)
    (stream.writeStream.format("parquet").option("path", fetched).option("checkpointLocation", f"{fetched}_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    record = progress(spark, lake.root, "fetched feed")
    landed = max((name for _, name in record.finished(0)), default="0001-01-01")
    new = read_or_empty(spark, fetched, FEED_RESPONSE_SCHEMA).where(F.col("run_date") > F.lit(landed).cast("date"))
    days = run_dates_of(new)
    land(spark, new, lake, days)
    if days:
        record.finish(0, "landed", [(days[-1].isoformat(), len(days), None)])
    return new
