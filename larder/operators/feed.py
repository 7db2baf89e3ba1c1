"""Operators over the out-of-stock feed's responses and records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import feed_json
from larder.operators.refine import dedup
from larder.schemas import INT_MAX, INT_MIN

DATA = "data"
ERROR = "error"


def classify(responses: DataFrame) -> DataFrame:
    """Add ``outcome``: 'data' for a 2xx JSON body that is not a ``message``
    object, 'error' for everything else (other statuses, non-JSON, messages)."""
    is_data = feed_json.is_data_response(F.col("status"), F.col("body"))
    return responses.withColumn("outcome", F.when(is_data, F.lit(DATA)).otherwise(F.lit(ERROR)))


def data_responses(responses: DataFrame) -> DataFrame:
    """The responses classified as data, without the ``outcome`` column."""
    # The status test alone reaches the scan, so error bodies are never parsed.
    ok = responses.where(F.col("status").between(200, 299))
    return classify(ok).where(F.col("outcome") == DATA).drop("outcome")


def latest_of(data: DataFrame) -> DataFrame:
    """Per (run_date, page) of data responses, the latest by ``fetched_at``,
    ties broken by the larger ``response_id``.

    A max over a struct aggregates partially in every task before the shuffle,
    so a page fetched many times costs one row per task.
    """
    latest = F.max(F.struct("fetched_at", "response_id", "body")).alias("latest")
    return data.groupBy("run_date", "page").agg(latest).select(
        "run_date", "page",
        F.col("latest.response_id").alias("response_id"),
        F.col("latest.fetched_at").alias("fetched_at"),
        F.col("latest.body").alias("body"))


def latest_by_key(data: DataFrame) -> DataFrame:
    """As :func:`latest_of`, for stored responses, whose ids are unique.

    Winners are found from their times and ids alone, which cost little to read once more.
    The planner sends their ids to every task as long as they are few, so no body is moved
    to find out that it lost.
    """
    winners = data.groupBy("run_date", "page").agg(F.max(F.struct("fetched_at", "response_id")).alias("latest"))
    return (data.join(winners.select("latest.response_id"), "response_id", "left_semi")
            .select("run_date", "page", "response_id", "fetched_at", "body"))


def latest_payloads(responses: DataFrame) -> DataFrame:
    """The data response to land for each (run_date, page)."""
    return latest_of(data_responses(responses))


def error_responses(responses: DataFrame) -> DataFrame:
    """Every error response, body unchanged."""
    return classify(responses).where(F.col("outcome") == ERROR).select(
        "response_id", "run_date", "page", "status", "body")


def parse_records(payloads: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per record of each landed payload, repeats kept.

    A top-level array gives one row per element and ``[]`` none; any other
    JSON document is one record.  ``date`` is NULL unless it is a real
    ``YYYY-MM-DD`` string, and ``product_id`` NULL unless it is a JSON integer
    within BIGINT; missing or extra fields and key order do not matter.
    """
    # Parsing is CPU work on few, large rows: a byte-sized shuffle would put
    # every body in one task, so the bodies are first spread over tasks: as many
    # as the session shuffles into, unless given.
    spread = payloads.repartition(*([partitions] if partitions else []), "response_id")
    exploded = spread.select(
        "run_date", "page", "response_id",
        F.explode(feed_json.records(F.col("body"))).alias("record"))
    return exploded.select(
        "run_date", "page", "response_id",
        feed_json.record_date(F.col("record")).alias("date"),
        F.col("record.product_id").alias("product_id"))


def refine_records(records: DataFrame, drop_incomplete: bool = True) -> DataFrame:
    """Silver out-of-stock rows: distinct complete (run_date, date, product_id).

    Deduplication is within a run date only, so a pair reported on two run
    dates stays twice.  A record's date is never compared with its run date.
    ``drop_incomplete=False`` keeps records with a NULL field (deduplicated,
    NULLs equal), the literal behaviour of a load whose null removal had no
    effect.
    """
    kept = records.where(F.col("date").isNotNull() & F.col("product_id").isNotNull()) \
        if drop_incomplete else records
    return dedup(kept.select("run_date", "date", "product_id"))


def quarantine_records(records: DataFrame) -> DataFrame:
    """Parsed records that cannot reach ``fact_oos``, with reasons in the order
    'null:date', 'null:product_id', 'range:product_id'."""
    checks = F.array_compact(F.array(
        F.when(F.col("date").isNull(), F.lit("null:date")),
        F.when(F.col("product_id").isNull(), F.lit("null:product_id")),
        F.when(~F.col("product_id").between(INT_MIN, INT_MAX), F.lit("range:product_id")),
    ))
    return records.withColumn("reasons", checks).where(F.size("reasons") > 0)
