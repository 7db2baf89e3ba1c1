"""The database path: snapshot, refine and publish every source table.

Each layer finishes for every table before the next layer starts, as the
daily load requires.  Each step replaces its target (one bronze run date, one
silver table), and all warehouse tables switch together, so a re-run or a restart
after a stop leaves every layer as one clean run would.  Failures raise, naming the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.dates import as_date
from larder.plans.release import Published, publish_release, silver_tables
from larder.plans.retail import Lake, refine_rule, target_table
from larder.plans.steps import LoadError, each, progress
from larder.schemas import EXPECTED_SOURCE_TYPES
from larder.sinks.files import write_parquet
from larder.sinks.warehouse import PublishResult, Warehouse
from larder.sources import bronze
from larder.sources.catalog import list_tables, table_names
from larder.sources.tables import read_parquet

REPORT_SCHEMA = "stage STRING, table_name STRING, rows BIGINT"


def snapshot_table(source, lake: Lake, table: str, run_date: str | dt.date) -> int:
    """Snapshot one source table into bronze under ``run_date``; rows written.

    The source is read as it is now; the run date only labels the snapshot,
    so a database snapshot cannot be backfilled for an earlier day.
    A table with an expected schema is checked first (names and types only)
    and not loaded at all when a column is missing, extra or retyped.
    """
    df = source.read(table)
    expected = EXPECTED_SOURCE_TYPES.get(table)
    if expected is not None:
        bad = [row for row in schema_check(expected, df.schema) if row[3] != "ok"]
        if bad:
            raise ValueError(f"source schema of {table} differs from the expected one: {bad}")
    return bronze.write_snapshot(df, lake.bronze(table), run_date)


def refine_table(spark: SparkSession, lake: Lake, table: str, run_date: str | dt.date) -> int:
    """Refine one table's bronze snapshot into silver by its rule; rows written."""
    snapshot = bronze.read_snapshot(spark, lake.bronze(table), run_date)
    return write_parquet(refine_rule(table)(snapshot), lake.silver(table))


def publish_table(spark: SparkSession, lake: Lake, warehouse: Warehouse,
                  table: str) -> PublishResult:
    """Publish one silver table to its warehouse table.

    ``fact_orders`` is projected onto its declared columns, which drops
    ``store_id`` after it has been checked; lines that become equal are kept.
    """
    return warehouse.publish(read_parquet(spark, lake.silver(table)), target_table(table))


def snapshot_all(source, lake: Lake, tables: Sequence[str], run_date: str | dt.date) -> list[int]:
    return each("bronze", tables, lambda t: snapshot_table(source, lake, t, run_date))


def refine_all(spark: SparkSession, lake: Lake, tables: Sequence[str],
               run_date: str | dt.date) -> list[int]:
    return each("silver", tables, lambda t: refine_table(spark, lake, t, run_date))


def publish_all(spark: SparkSession, lake: Lake, warehouse: Warehouse, tables: Sequence[str],
                least_share: float = 0.0) -> list[Published]:
    """Publish these silver tables as one release: readers see all of them change at once.

    A table that would shrink to less than ``least_share`` of its rows is held back.
    """
    return publish_release(warehouse, silver_tables(spark, lake, tables), least_share)


def parts_read(source, table: str) -> tuple[int, Decimal, int, int]:
    """Read a table in parts: its rows, the sum of its first column, the number of parts and the rows of the largest."""
    rows = source.read_in_parts(table)
    key = F.coalesce(F.sum(F.col(rows.columns[0]).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")
    part = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"), key.alias("key"))
    total = part.agg(F.sum("n").alias("n"), F.sum("key").cast("decimal(38,0)").alias("key"), F.count("*").alias("parts"), F.max("n").alias("most")).first()
    return total.n or 0, total.key or Decimal(0), max(1, total.parts), total.most or 0


def discover(source) -> list[str]:
    """Names of the base tables the source catalog lists outside the system schemas."""
    return table_names(list_tables(source.catalog()))


def load_database(spark: SparkSession, source, lake: Lake, warehouse: Warehouse,
                  run_date: str | dt.date, tables: Sequence[str] | None = None, least_share: float = 0.0) -> DataFrame:
    """The daily database load; returns ``(stage, table_name, rows)``.

    ``rows`` is what each stage wrote: snapshot rows, silver rows and rows
    published to the warehouse (those that stay, if a table is held back).
    A load that stopped goes on where it was: tables that finished a layer are not done again.
    """
    ds = as_date(run_date)
    names = list(tables) if tables is not None else discover(source)
    record = progress(spark, lake.root, "database", ds)
    attempt = record.attempt()
    done = record.finished(attempt)

    def layer(stage: str, step) -> list[int]:
        def once(table: str) -> int:
            if (stage, table) in done:
                return done[stage, table][0]
            rows = step(table)
            record.finish(attempt, stage, [(table, rows, None)])
            return rows
        return each(stage, names, once)

    bronze_rows = layer("bronze", lambda t: snapshot_table(source, lake, t, ds))
    silver_rows = layer("silver", lambda t: refine_table(spark, lake, t, ds))
    published = publish_all(spark, lake, warehouse, names, least_share)
    record.close(attempt)
    report = ([("bronze", t, n) for t, n in zip(names, bronze_rows)]
              + [("silver", t, n) for t, n in zip(names, silver_rows)]
              + [("warehouse", t, r.rows_after) for t, r in zip(names, published)])
    return spark.createDataFrame(report, REPORT_SCHEMA)


def schema_check(expected: dict[str, str], actual: T.StructType) -> list[tuple]:
    """``(column, expected_type, actual_type, status)`` per expected or present column."""
    present = {f.name: f.dataType.simpleString().upper() for f in actual.fields}
    rows = []
    for name in list(expected) + [c for c in present if c not in expected]:
        want, have = expected.get(name), present.get(name)
        if want is None:
            status = "extra"
        elif have is None:
            status = "missing"
        elif want != have:
            status = "type_changed"
        else:
            status = "ok"
        rows.append((name, want, have, status))
    return rows
