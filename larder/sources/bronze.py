"""Bronze snapshots: whole source tables as headered CSV, one folder per run date.

Layout under a table's bronze root::

    run_date=2021-11-17/part-*.csv.gz     the snapshot
    _schema/run_date=2021-11-17/part-*    the source schema as JSON

Writing with ``escape='"'``, a NULL marker and whitespace kept, and reading back
with the stored schema, makes the hop lossless: empty strings stay distinct from
NULL, padding, quotes, commas, backslashes and line breaks survive, and numbers
keep their types.  Within text, a line feed is written as ``\\n``, a carriage return as
``\\r`` and a backslash as ``\\b``.  So every record is one line, and several tasks can
read one large file that is not compressed.  Snapshots are written compressed; one task
reads such a file, so none holds more than ``FILE_ROWS`` rows.  ``run_date=`` folders let
a reader prune to one date.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.dates import as_date
from larder.sinks.files import spread

NULL_MARKER = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Fast compression: a third of the size for a little more time.
COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
FILE_ROWS = 1_000_000
#: How text is written: what stands for itself nowhere else, the backslash first.
ESCAPES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))


def snapshot_path(table_root: str, run_date: str | dt.date) -> str:
    return f"{table_root.rstrip('/')}/run_date={as_date(run_date).isoformat()}"


def schema_path(table_root: str, run_date: str | dt.date) -> str:
    return f"{table_root.rstrip('/')}/_schema/run_date={as_date(run_date).isoformat()}"


def write_snapshot(df: DataFrame, table_root: str, run_date: str | dt.date) -> int:
    """Write ``df`` as the snapshot of ``run_date``, replacing only that date.

    Returns the rows written, counted while writing rather than by a second
    pass over the source.  The source schema is stored beside the snapshot.
    """
    spark = df.sparkSession
    observed = Observation()
    (_replaced(spread(df), ESCAPES).observe(observed, F.count(F.lit(1)).alias("rows"))
       .write.mode("overwrite").options(**CSV_OPTIONS, **COMPRESSION, maxRecordsPerFile=FILE_ROWS)
       .csv(snapshot_path(table_root, run_date)))
    (spark.createDataFrame([(df.schema.json(),)], "schema STRING").coalesce(1)
       .write.mode("overwrite").text(schema_path(table_root, run_date)))
    return int(observed.get["rows"])


def snapshot_dates(spark: SparkSession, table_root: str) -> list[dt.date]:
    """The run dates that a table has snapshots of (their stored schemas are read, not their rows)."""
    stored = spark.read.text(f"{table_root.rstrip('/')}/_schema").select(F.col("run_date").cast("date"))
    return sorted(r[0] for r in stored.distinct().collect())


def stored_schema(spark: SparkSession, table_root: str, run_date: str | dt.date) -> T.StructType:
    """The schema stored with a snapshot (one small text file)."""
    rows = spark.read.text(schema_path(table_root, run_date)).take(1)
    if not rows:
        raise FileNotFoundError(f"no stored schema for {snapshot_path(table_root, run_date)}")
    return T.StructType.fromJson(json.loads(rows[0].value))


def _replaced(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``df`` with the first text of each pair replaced by the second in all text columns, pair by pair."""
    def change(name: str) -> Column:
        return reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), pairs, F.col(name)).alias(name)

    return df.select(*(change(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema))


def _unescaped(df: DataFrame) -> DataFrame:
    """Text as it was before it was written.  The backslash comes last, so no replacement makes a new escape."""
    return _replaced(df, [(b, a) for a, b in reversed(ESCAPES)])


def _reader(spark: SparkSession, schema: T.StructType) -> DataFrameReader:
    return spark.read.schema(schema).options(**CSV_OPTIONS)


def read_snapshot(spark: SparkSession, table_root: str, run_date: str | dt.date,
                  schema: T.StructType | None = None) -> DataFrame:
    """One run date's snapshot with the stored (or given) schema, without ``run_date``."""
    schema = schema or stored_schema(spark, table_root, run_date)
    return _unescaped(_reader(spark, schema).csv(snapshot_path(table_root, run_date)))


def read_run(spark: SparkSession, table_root: str, run_date: str | dt.date,
             schema: T.StructType | None = None) -> DataFrame:
    """Exactly one run date out of a bronze history, with a ``run_date`` column.

    The history is read as one partitioned dataset and filtered on the
    partition column, so Spark lists and reads only that date's folder.
    """
    d = as_date(run_date)
    schema = schema or stored_schema(spark, table_root, d)
    with_partition = T.StructType(schema.fields + [T.StructField("run_date", T.DateType())])
    return _unescaped(_reader(spark, with_partition).csv(table_root.rstrip("/"))
                     .where(F.col("run_date") == F.lit(d)))


def infer_snapshot(spark: SparkSession, table_root: str, run_date: str | dt.date) -> DataFrame:
    """A snapshot read with type inference and no stored schema.

    Inference costs an extra pass over the files and sees only the text, so
    it can differ from the source types; use :func:`read_snapshot` for loads.
    """
    return (spark.read.options(**CSV_OPTIONS).option("inferSchema", "true")
            .csv(snapshot_path(table_root, run_date)))
