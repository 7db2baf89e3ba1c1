"""Keep the history of full daily snapshots as what changes from day to day.

Each run date stores the combinations of values that occur more or less often than in
the snapshot before, with the difference.  A row that stays the same is stored
once, and adding up the differences up to a date restores its snapshot, repeated
rows included.  A date counts as stored once its restored rows proved equal to the
snapshot; only such full copies may be deleted, which is left to the lake's owner.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.dates import as_date
from larder.operators.refine import repeat_rows
from larder.plans.retail import Lake
from larder.sinks.files import read_or_empty, write_parquet
from larder.sinks.ledger import add_entry, read_entries
from larder.sources import bronze

PROVEN = T.StructType([T.StructField("run_date", T.DateType()), T.StructField("schema", T.StringType())])


def differences(stored: DataFrame, snapshots: dict[dt.date, DataFrame]) -> DataFrame:
    """How much more often (``copies``) each combination occurs on each ``run_date`` than on the one before.

    The first date is compared with the ``stored`` sum, and NULL equals NULL.  All rows are exchanged
    once, whatever the number of dates.  They are dealt out by their first column, as a table's
    lines of one order are alike and take little room together.
    """
    days = sorted(snapshots)
    columns = stored.drop("copies").columns
    sides = stored.withColumn("day", F.lit(0))
    for i, day in enumerate(days, start=1):
        sides = sides.union(snapshots[day].select(*columns, F.lit(1).cast("long").alias("copies"), F.lit(i).alias("day")))
    on = lambda i: F.sum(F.when(F.col("day") == i, F.col("copies")).otherwise(0)).alias(f"copies_{i}")
    counts = sides.repartition(columns[0]).groupBy(*columns).agg(*map(on, range(len(days) + 1)))
    changed = [F.struct((F.col(f"copies_{i}") - F.col(f"copies_{i - 1}")).alias("copies"), F.lit(day).alias("run_date"))
               for i, day in enumerate(days, start=1)]
    return counts.select(*columns, F.inline(F.array(*changed))).where("copies != 0")


def checksum(rows: DataFrame, copies: Column) -> list[Column]:
    """Sums that are equal for the same rows in any order, and for others only by a chance of 1 in 2**128.

    Each row counts ``copies`` times.  Hashes pass over NULLs, so which values are NULL is hashed too.
    """
    values = [c for name in rows.columns if name not in ("copies", "run_date") for c in (F.col(name), F.col(name).isNull())]
    hashes = [F.xxhash64(F.lit(i), *values).cast("decimal(20,0)") for i in range(2)]
    return [F.coalesce(F.sum(h * copies), F.lit(0)).cast("decimal(38,0)").alias(f"sum_{i}") for i, h in enumerate(hashes)]


def _proven(spark: SparkSession, lake: Lake, table: str) -> dict[dt.date, str]:
    """The stored run dates, each with its columns and types as JSON."""
    return {r.run_date: r.schema for r in read_entries(spark, f"{lake.compacted(table)}/_proven", PROVEN).collect()}


def _stored(spark: SparkSession, lake: Lake, table: str, days: Iterable[dt.date], schema: T.StructType) -> DataFrame:
    """The differences stored for ``days``."""
    fields = [*schema.fields, T.StructField("copies", T.LongType()), T.StructField("run_date", T.DateType())]
    return read_or_empty(spark, f"{lake.compacted(table)}/rows", T.StructType(fields)).where(F.col("run_date").isin(list(days)))


def compact(spark: SparkSession, lake: Lake, table: str, run_dates: Iterable[str | dt.date]) -> None:
    """Add the bronze snapshots of ``run_dates`` to a table's compacted history.

    Dates that are stored already stay as they are.  New ones must be later than those, with the
    same columns and types; a date whose run stopped is written again.
    """
    known = _proven(spark, lake, table)
    days = sorted({as_date(d) for d in run_dates} - set(known))
    if not days:
        return
    if known and days[0] < max(known):
        raise ValueError(f"{table}: {days[0]} is earlier than the last stored run date, {max(known)}")
    snapshots = {day: bronze.read_snapshot(spark, lake.bronze(table), day) for day in days}
    # Whether a column may hold NULLs is no difference between two snapshots.
    schemas = {day: T.StructType([T.StructField(f.name, f.dataType) for f in s.schema]) for day, s in snapshots.items()}
    schema = schemas[days[0]]
    expected = known[max(known)] if known else schema.json()
    for day in days:
        if schemas[day].json() != expected:
            raise ValueError(f"{table}: the columns of {day} differ from those stored")
    changes = differences(_stored(spark, lake, table, known, schema).drop("run_date"), snapshots)
    # A row without copies for each date, so that what a stopped run left of it is replaced even if nothing changed.
    none = spark.createDataFrame([(0, day) for day in days], "copies BIGINT, run_date DATE")
    write_parquet(changes.unionByName(none, allowMissingColumns=True), f"{lake.compacted(table)}/rows", partition_by=["run_date"])

    stored = _stored(spark, lake, table, [*known, *days], schema)
    added = {r.run_date: r[1:] for r in stored.groupBy("run_date").agg(*checksum(stored, F.col("copies"))).collect()}
    for day in days:
        restored = [sum(map(int, x)) for x in zip(*(sums for d, sums in added.items() if d <= day))]
        if restored != [int(x) for x in snapshots[day].agg(*checksum(snapshots[day], F.lit(1))).first()]:
            raise RuntimeError(f"{table}: the restored rows of {day} differ from its snapshot")
        add_entry(spark, f"{lake.compacted(table)}/_proven", [(day, schema.json())], PROVEN)


def summary(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """``run_date, rows, rows_added, rows_removed`` of every snapshot that can be restored.

    Only the numbers of copies are read.
    """
    known = _proven(spark, lake, table)
    per_day = _stored(spark, lake, table, known, T.StructType()).groupBy("run_date").agg(
        F.sum(F.greatest("copies", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("rows_removed"))
    days = spark.createDataFrame([(d,) for d in known], "run_date DATE").join(per_day, "run_date", "left").na.fill(0)
    rows = F.sum(F.col("rows_added") - F.col("rows_removed")).over(Window.orderBy("run_date"))
    return days.select("run_date", rows.alias("rows"), "rows_added", "rows_removed")


def restore(spark: SparkSession, lake: Lake, table: str, run_date: str | dt.date) -> DataFrame:
    """The snapshot of a stored run date, from the compacted history alone."""
    known, day = _proven(spark, lake, table), as_date(run_date)
    if day not in known:
        raise ValueError(f"{table}: no compacted snapshot of {day}")
    schema = T.StructType.fromJson(json.loads(known[day]))
    sums = (_stored(spark, lake, table, [d for d in known if d <= day], schema)
            .groupBy(*schema.names).agg(F.sum("copies").alias("copies")).where("copies > 0"))
    return repeat_rows(sums, "copies")
