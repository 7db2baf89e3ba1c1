"""Small records that runs add and later runs read: releases, finished steps.

Each entry is one file in a folder of its own, which Spark moves to its place when
it is complete.  So an entry is there whole or not at all, and runs that add entries at
the same time don't disturb each other.  Entries are never changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.sinks.files import read_or_empty


def add_entry(spark: SparkSession, root: str, rows: Sequence[tuple], schema: T.StructType) -> None:
    """Add ``rows`` as one entry."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{uuid.uuid4().hex}")


def read_entries(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of all entries; none before the first."""
    return read_or_empty(spark, f"{root}/*", schema)
