"""History of a source table: every version of a row with the dates it was valid.

The history is stored as one state per run date.  A new snapshot is compared
with the state before it, so only the open versions and the snapshot are
shuffled, and loading a date again, or restarting a load that stopped, gives the
same history.  Earlier states may be deleted once their dates are never loaded again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.dates import as_date
from larder.plans.retail import Lake, refine_rule
from larder.sinks.files import read_or_empty, write_parquet
from larder.sources import bronze

VALIDITY = [T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())]


def advance(history: DataFrame, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after the snapshot of ``day``, which is later than all it has seen.

    A version is open while snapshots hold a row with exactly its values (NULL equals
    NULL).  ``valid_to`` is the first date without it.
    """
    columns = snapshot.columns
    still_open = history.where("valid_to is null").select(*columns, "valid_from", F.lit(False).alias("held"))
    now = snapshot.select(*columns, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("held"))
    current = (still_open.union(now).groupBy(*columns)
               .agg(F.min("valid_from").alias("since"), F.max("held").alias("held"))
               .select(*columns, F.coalesce("since", F.lit(day)).alias("valid_from"),
                       F.when(~F.col("held"), F.lit(day)).alias("valid_to")))
    return history.where("valid_to is not null").select(current.columns).union(current)


def update_history(spark: SparkSession, lake: Lake, table: str, run_dates: Iterable[str | dt.date]) -> DataFrame:
    """Add the bronze snapshots of ``run_dates`` to a table's history; returns all of it.

    States later than the first of these dates are built again from their snapshots.
    """
    root, days = lake.history(table), sorted({as_date(d) for d in run_dates})
    fields = refine_rule(table)(bronze.read_snapshot(spark, lake.bronze(table), days[0])).schema.fields + VALIDITY
    states = lambda: read_or_empty(spark, root, T.StructType([*fields, T.StructField("as_of", T.DateType())]))
    stored = {r.as_of for r in states().select("as_of").distinct().collect()}
    for day in sorted({*days, *(d for d in stored if d > days[0])}):
        before = max((d for d in stored if d < day), default=None)
        snapshot = refine_rule(table)(bronze.read_snapshot(spark, lake.bronze(table), day))
        history = states().where(F.col("as_of") == F.lit(before)).drop("as_of")
        write_parquet(advance(history, snapshot, day), f"{root}/as_of={day.isoformat()}")
        stored.add(day)
    return states().where(F.col("as_of") == F.lit(max(stored))).drop("as_of")
