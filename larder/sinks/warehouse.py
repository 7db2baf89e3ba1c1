"""The warehouse: declared tables stored columnar, compressed and bucketed on their key.

Each table of :data:`larder.schemas.WAREHOUSE_CONTRACTS` is created from
its declared columns (``VARCHAR(n)`` included, which Spark enforces on write)
as a Parquet table ``CLUSTERED BY`` its distribution key, in a database of the
session catalog whose location is the warehouse folder.
Rows are conformed first; the rejected ones go to a quarantine table beside it.

A table has two folders.  Publishing fills the one not in use, and then a *release*
says which folder each table is in now.  A release is one small file, which appears
whole or not at all, so any number of tables switch together: a reader finds all of
them before it or all of them after it, and a run that stops changes nothing until
then.  The next run overwrites what a stopped one left behind.  The catalog's tables
follow the release one after another; if a run stops in between, opening the warehouse
again completes them.

Before the insert, rows are rebalanced on the key into as many partitions as
buckets.  That makes each write task hold about one bucket, and adaptive
execution splits a bucket that one hot key makes too large, so a client with a
third of all order lines is written by several tasks, not one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.conform import conform
from larder.schemas import WAREHOUSE_CONTRACTS, TableContract
from larder.sinks.files import write_counted
from larder.sinks.ledger import add_entry, read_entries

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
#: Where a table is since its release number ``version``; ``declared`` tables are bucketed.
RELEASE = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("version", T.LongType()), T.StructField("folder", T.StringType()),
    T.StructField("declared", T.BooleanType()), T.StructField("columns", T.StringType()), T.StructField("rows", T.LongType())])


def _next(name: str) -> str:
    """The catalog's name for a table's new rows while they are written."""
    return f"{name}__next"


def _plain(path: str) -> str:
    """A path without a closing slash and without the scheme that Spark adds to local ones."""
    return re.sub(r"^file:/+", "/", path.rstrip("/"))


@dataclass(frozen=True)
class PublishResult:
    table: str
    rows: int
    rejected: int


@dataclass(frozen=True)
class Staged:
    """New rows of a table, complete but not yet what readers find."""

    table: str
    rows: int
    rejected: int
    folder: str
    declared: bool
    schema: T.StructType


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at ``root``; ``database`` names it in the session catalog."""

    spark: SparkSession
    root: str
    database: str = "warehouse"
    buckets: int = 16
    compression: str = "gzip"

    def __post_init__(self) -> None:
        if not _NAME.match(self.database):
            raise ValueError(f"bad database name {self.database!r}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                       f"LOCATION '{self.root.rstrip('/')}'")
        self.complete()

    @property
    def _releases(self) -> str:
        return f"{self.root.rstrip('/')}/_releases"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def quarantine_path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/_quarantine/{table}"

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def buckets_of(self, contract: TableContract) -> int:
        return contract.buckets or self.buckets

    def create(self, name: str, folder: str, declared: bool, schema: T.StructType, called: str | None = None) -> None:
        """Create the catalog's table ``called`` (``name`` by default) over ``folder``, replacing any of that name.

        Tables are external: dropping one leaves its folder.
        """
        at = self.qualified(called or name)
        self.spark.sql(f"DROP TABLE IF EXISTS {at}")
        if not declared:
            self.spark.catalog.createTable(at, path=folder, source="parquet", schema=schema)
            return
        contract = WAREHOUSE_CONTRACTS[name]
        self.spark.sql(
            f"CREATE TABLE {at} ({contract.ddl_columns()}) USING parquet "
            f"OPTIONS (compression '{self.compression}') "
            f"CLUSTERED BY (`{contract.key}`) SORTED BY (`{contract.key}`) "
            f"INTO {self.buckets_of(contract)} BUCKETS LOCATION '{folder}'")

    def release(self) -> dict[str, Row]:
        """Where every table is now, by name.  Tables looked up in one release belong together."""
        placed = read_entries(self.spark, self._releases, RELEASE)
        latest = placed.groupBy("table_name").agg(F.max_by(F.struct(*RELEASE.names), "version").alias("r"))
        return {r.table_name: r for r in latest.select("r.*").collect()}

    def complete(self) -> None:
        """Bring the catalog's tables to the current release, where a stopped run left them behind."""
        for name, now in self.release().items():
            if self._registered(name) != _plain(now.folder):
                self.create(name, now.folder, now.declared, T.StructType.fromJson(json.loads(now.columns)))
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(_next(name))}")

    def _registered(self, name: str) -> str | None:
        """The folder of the catalog's table; None if there is no such table."""
        if not self.spark.catalog.tableExists(self.qualified(name)):
            return None
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return _plain(described.where("col_name = 'Location'").first().data_type)

    def table(self, name: str, release: dict[str, Row] | None = None) -> DataFrame:
        """The published rows, of the current release or of the given one, read in splits of even size.

        A bucketed scan reads each bucket in one task, and a hot key makes one bucket
        far larger than the rest.  For a join of two tables on their common key,
        ``spark.table`` with the qualified name still gives the bucketed scan.
        """
        now = (self.release() if release is None else release).get(name)
        if now is None:
            raise LookupError(f"{name} has not been published to {self.root}")
        return self.spark.read.schema(T.StructType.fromJson(json.loads(now.columns))).parquet(now.folder)

    def quarantine(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path(name))

    def publish(self, df: DataFrame, name: str, keep_ddl: bool = True) -> PublishResult:
        """Replace ``name``'s rows with the conforming rows of ``df``.

        Tables without a declared contract are written as they are.  With
        ``keep_ddl=False`` every table is recreated from the data's own types,
        unchecked: the literal behaviour of an overwrite that loses the declared definition.
        Returns the rows published and the rows set aside.
        """
        staged = self.stage(df, name, keep_ddl)
        self.switch([staged])
        return PublishResult(name, staged.rows, staged.rejected)

    def stage(self, df: DataFrame, name: str, keep_ddl: bool = True) -> Staged:
        """Write the conforming rows of ``df`` to the folder of ``name`` that is not in use.

        Readers keep finding the earlier rows until :meth:`switch`.  The rejected rows
        replace those in quarantine at once.
        """
        contract = WAREHOUSE_CONTRACTS.get(name)
        if contract is None or not keep_ddl:
            folder = self._unused(name)
            rows = write_counted(df, lambda out: (
                out.write.mode("overwrite").option("compression", self.compression).parquet(folder)))
            return Staged(name, rows, 0, folder, False, df.schema)
        valid, rejected = conform(df, contract)
        set_aside = write_counted(rejected, lambda out: out.write.mode("overwrite")
                                  .parquet(self.quarantine_path(name)))
        return self.stage_valid(valid, name, set_aside)

    def stage_valid(self, valid: DataFrame, name: str, rejected: int = 0) -> Staged:
        """As :meth:`stage`, for rows of a declared table that are known to conform."""
        contract, folder = WAREHOUSE_CONTRACTS[name], self._unused(name)
        balanced = valid.hint("rebalance", self.buckets_of(contract), contract.key)
        self.create(name, folder, True, valid.schema, _next(name))
        rows = write_counted(balanced, lambda out: out.write.insertInto(self.qualified(_next(name)), overwrite=True))
        return Staged(name, rows, rejected, folder, True, contract.spark_schema())

    def _unused(self, name: str) -> str:
        now = self.release().get(name)
        return f"{self.path(name)}.2" if now and now.folder == self.path(name) else self.path(name)

    def switch(self, staged: Sequence[Staged]) -> None:
        """Make the new rows of all these tables what readers find, all at one moment.

        Of one table, only one run may publish at a time; runs of different tables don't disturb each other.
        A reader that started before still finds its rows until the second release after it.
        """
        if not staged:
            return
        now = self.release()
        rows = [(s.table, now[s.table].version + 1 if s.table in now else 1, s.folder, s.declared, s.schema.json(), s.rows) for s in staged]
        add_entry(self.spark, self._releases, rows, RELEASE)
        for s in staged:
            self.create(s.table, s.folder, s.declared, s.schema)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(_next(s.table))}")

    def replace(self, valid: DataFrame, name: str) -> int:
        """Switch a declared table to ``valid``, rows that are known to conform; rows written.

        ``valid`` may be derived from the table itself.
        """
        staged = self.stage_valid(valid, name)
        self.switch([staged])
        return staged.rows

    def layout(self, name: str) -> DataFrame:
        """One row: how a table is stored, read from the catalog and from its files.

        ``table_name``; ``stored_key`` and ``buckets`` (NULL and 1 if it is not bucketed);
        ``rows`` in its files; ``split_keys``, the key values found in more than one bucket.
        """
        detail = {r.col_name: r.data_type for r in
                  self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()}
        key = detail.get("Bucket Columns", "").strip("[]`") or None
        rows = self.table(name)
        # Spark ends the name of a bucket's file with the bucket's number.
        bucket = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1)
        spread = (rows.select((F.col(key) if key else F.lit(None)).alias("key"), bucket.alias("bucket"))
                  .groupBy("key").agg(F.count("*").alias("n"), F.min("bucket").alias("a"), F.max("bucket").alias("b")))
        return spread.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count_if(F.col("a") != F.col("b")).alias("split_keys")) \
            .select(F.lit(name).alias("table_name"), F.lit(key).cast("string").alias("stored_key"),
                    F.lit(int(detail.get("Num Buckets", 1))).alias("buckets"), "rows", "split_keys")
