"""File writers that report the rows they write, and reads of what may not exist yet."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal out a frame that arrives in so few partitions that most of the cluster's cores would be idle.

    A large source already comes in many splits and is left alone.  Others are dealt out by
    their first column: rows that share it, such as the lines of one order, stay together,
    so they compress well here and in every later copy.  Adaptive execution splits what a
    frequent value makes too large.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if not df.columns or 2 * df.rdd.getNumPartitions() >= n:
        return df
    return df.hint("rebalance", n, df.columns[0])


def write_counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return the rows it wrote.

    The count is an observed metric of the write job itself, so the plan runs
    once; a count after the write would read the source a second time.
    """
    observed = Observation()
    write(df.observe(observed, F.count(F.lit(1)).alias("rows")))
    return int(observed.get["rows"])


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = ()) -> int:
    """Write Parquet and return the rows written.

    With ``partition_by`` and ``mode='overwrite'`` only the partitions present
    in ``df`` are replaced (dynamic partition overwrite); others stay.
    """
    def _write(out: DataFrame) -> None:
        writer = out.write.mode(mode).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
        writer.save(path)
    return write_counted(df, _write)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet dataset of the lake, or no rows before its first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
