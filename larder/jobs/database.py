"""Database-path jobs over a shop database stored as Parquet tables.

Every function takes ``(spark, source_dir)``: ``source_dir`` holds one
``<table>.parquet`` per shop table and the ``source_catalog`` table.  Jobs
that write do so into a fresh lake under the session's shared folder
(:func:`larder.session.new_folder`) and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import as_date
from larder.operators.conform import conform
from larder.plans import database as db
from larder.plans.retail import Lake, refine_orders, target_table
from larder.plans.steps import each
from larder.schemas import EXPECTED_SOURCE_TYPES, WAREHOUSE_CONTRACTS
from larder.session import new_folder
from larder.sinks.files import write_parquet
from larder.sinks.warehouse import Warehouse
from larder.sources import bronze
from larder.sources.catalog import list_tables
from larder.sources.tables import ParquetDatabase

# The run date the daily database jobs load.
RUN_DATE = as_date("2021-11-17")


class Workspace:
    """A source database, a fresh lake and a fresh warehouse for one job run."""

    def __init__(self, spark: SparkSession, source_dir: str, label: str = "load",
                 root: str | None = None):
        self.spark = spark
        self.source = ParquetDatabase(spark, source_dir)
        self.lake = Lake(root or new_folder(spark, label))
        self.warehouse = Warehouse(spark, self.lake.warehouse,
                                   database=f"wh_{uuid.uuid4().hex[:12]}",
                                   buckets=warehouse_buckets(spark))


def warehouse_buckets(spark: SparkSession) -> int:
    """Buckets per warehouse table: the session's shuffle partition count.

    One count for every table keeps joins on a shared key free of shuffles.
    """
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _through_silver(ws: Workspace, table: str) -> None:
    db.snapshot_table(ws.source, ws.lake, table, RUN_DATE)
    db.refine_table(ws.spark, ws.lake, table, RUN_DATE)


def discover_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base tables outside the system schemas, from the source catalog."""
    return list_tables(ParquetDatabase(spark, source_dir).catalog())


def validate_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each expected shop table's columns and types against what the load expects.

    Only table schemas are read (file footers), never rows.
    """
    source = ParquetDatabase(spark, source_dir)
    rows = []
    for table, expected in EXPECTED_SOURCE_TYPES.items():
        for column, want, have, status in db.schema_check(expected, source.read(table).schema):
            rows.append((table, column, want, have, status))
    return spark.createDataFrame(
        rows, "table_name STRING, column_name STRING, expected_type STRING, "
              "actual_type STRING, status STRING")


def parallel_extract_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole orders table as the load reads it: no predicate, every row.

    Rows are counted as they are read (an observed metric named
    ``rows_read``), not by a second scan.
    """
    orders = ParquetDatabase(spark, source_dir).read("shop_orders")
    return orders.observe("rows_read", F.count(F.lit(1)).alias("rows"))


def extract_tables_in_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read every source table in parts of similar size; rows, key sum and parts of each."""
    source = ParquetDatabase(spark, source_dir)
    names = db.discover(source)
    found = each("source", names, lambda t: db.parts_read(source, t))
    return spark.createDataFrame([(t, *r) for t, r in zip(names, found)],
                                 "table_name STRING, rows BIGINT, key_sum DECIMAL(38,0), parts BIGINT, largest_part BIGINT")


def _snapshot_back(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "bronze")
    db.snapshot_table(ws.source, ws.lake, table, RUN_DATE)
    return bronze.read_run(spark, ws.lake.bronze(table), RUN_DATE)


def snapshot_orders_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders snapshot of the run date, read back from bronze."""
    return _snapshot_back(spark, source_dir, "shop_orders")


def snapshot_clients_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clients snapshot of the run date, read back from bronze, text unchanged."""
    return _snapshot_back(spark, source_dir, "shop_clients")


def snapshot_products_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The products snapshot of the run date, read back; awkward names intact."""
    return _snapshot_back(spark, source_dir, "shop_products")


def snapshot_all_tables_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot every discovered table under the run date; rows per table."""
    ws = Workspace(spark, source_dir, "bronze")
    names = db.discover(ws.source)
    counts = db.snapshot_all(ws.source, ws.lake, names, RUN_DATE)
    return spark.createDataFrame([(t, RUN_DATE, n) for t, n in zip(names, counts)],
                                 "table_name STRING, run_date DATE, rows BIGINT")


def infer_bronze_csv_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Types that CSV inference gives the orders and products snapshots, beside the source types.

    This is how a load without a stored schema would type silver; columns
    whose inferred type differs from the source are where it goes wrong.
    """
    ws = Workspace(spark, source_dir, "infer")
    rows = []
    for table in ("shop_orders", "shop_products"):
        db.snapshot_table(ws.source, ws.lake, table, RUN_DATE)
        source_types = {f.name: f.dataType.simpleString().upper()
                        for f in ws.source.read(table).schema.fields}
        inferred = bronze.infer_snapshot(spark, ws.lake.bronze(table), RUN_DATE).schema
        for position, f in enumerate(inferred.fields, start=1):
            want = source_types.get(f.name)
            got = f.dataType.simpleString().upper()
            rows.append((table, position, f.name, want, got, want == got))
    return spark.createDataFrame(
        rows, "table_name STRING, position INT, column_name STRING, source_type STRING, "
              "inferred_type STRING, same_type BOOLEAN")


def _refined(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "silver")
    _through_silver(ws, table)
    return spark.read.parquet(ws.lake.silver(table))


def refine_aisles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver aisles: the source rows plus the three seed aisles."""
    return _refined(spark, source_dir, "shop_aisles")


def refine_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver departments: the source rows plus the three seed departments."""
    return _refined(spark, source_dir, "shop_departments")


def refine_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver clients: the location area column removed."""
    return _refined(spark, source_dir, "shop_clients")


def refine_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver products: departments 1, 2, 3 recoded to 101, 102, 103."""
    return _refined(spark, source_dir, "shop_products")


def refine_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders: lines from the cutoff on with no missing value."""
    return _refined(spark, source_dir, "shop_orders")


def refine_stores_passthrough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver stores: a table without a rule passes through unchanged."""
    return _refined(spark, source_dir, "shop_stores")


def refine_orders_keep_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The literal orders rule: only the date cutoff; lines with other NULLs stay."""
    return refine_orders(ParquetDatabase(spark, source_dir).read("shop_orders"), keep_nulls=True)


def refine_all_tables_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot, then refine every discovered table; silver rows per table."""
    ws = Workspace(spark, source_dir, "silver")
    names = db.discover(ws.source)
    db.snapshot_all(ws.source, ws.lake, names, RUN_DATE)
    counts = db.refine_all(spark, ws.lake, names, RUN_DATE)
    return spark.createDataFrame(list(zip(names, counts)), "table_name STRING, rows BIGINT")


def _published(spark: SparkSession, source_dir: str, table: str) -> Workspace:
    ws = Workspace(spark, source_dir, "publish")
    _through_silver(ws, table)
    db.publish_table(spark, ws.lake, ws.warehouse, table)
    return ws


def publish_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main job: orders from source through bronze and silver to ``fact_orders``."""
    return _published(spark, source_dir, "shop_orders").warehouse.table("fact_orders")


def publish_dim_aisles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aisles through bronze and silver into ``dim_aisles``, checked against its declared schema."""
    return _published(spark, source_dir, "shop_aisles").warehouse.table("dim_aisles")


def publish_dim_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients through bronze and silver into ``dim_clients``, checked against
    its declared schema."""
    return _published(spark, source_dir, "shop_clients").warehouse.table("dim_clients")


def publish_dim_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departments through bronze and silver into ``dim_departments``, checked
    against its declared schema."""
    return _published(spark, source_dir, "shop_departments").warehouse.table("dim_departments")


def publish_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products, departments recoded, into ``dim_products``, checked against its declared schema."""
    return _published(spark, source_dir, "shop_products").warehouse.table("dim_products")


def publish_dim_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores have no declared schema: published unchanged as ``dim_stores``."""
    return _published(spark, source_dir, "shop_stores").warehouse.table("dim_stores")


def quarantine_dim_aisles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The aisles ``dim_aisles`` rejects, with their reasons."""
    return _published(spark, source_dir, "shop_aisles").warehouse.quarantine("dim_aisles")


def quarantine_dim_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clients ``dim_clients`` rejects, with their reasons."""
    return _published(spark, source_dir, "shop_clients").warehouse.quarantine("dim_clients")


def quarantine_dim_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The departments ``dim_departments`` rejects, with their reasons."""
    return _published(spark, source_dir,
                      "shop_departments").warehouse.quarantine("dim_departments")


def quarantine_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The products ``dim_products`` rejects, with their reasons."""
    return _published(spark, source_dir, "shop_products").warehouse.quarantine("dim_products")


def quarantine_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines past the cutoff that ``fact_orders`` cannot take, with reasons.

    Lines with a missing value (dropped on the way to silver) and lines whose
    ids or quantity do not fit INT are set aside together.
    """
    ws = Workspace(spark, source_dir, "quarantine")
    db.snapshot_table(ws.source, ws.lake, "shop_orders", RUN_DATE)
    snapshot = bronze.read_snapshot(spark, ws.lake.bronze("shop_orders"), RUN_DATE)
    since = refine_orders(snapshot, keep_nulls=True)
    rejected = conform(since, WAREHOUSE_CONTRACTS["fact_orders"]).rejected
    path = f"{ws.lake.quarantine}/fact_orders"
    write_parquet(rejected, path)
    return spark.read.parquet(path)


def publish_all_tables_to_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every discovered table through all layers; published and rejected rows per table."""
    ws = Workspace(spark, source_dir, "publish")
    names = db.discover(ws.source)
    db.snapshot_all(ws.source, ws.lake, names, RUN_DATE)
    db.refine_all(spark, ws.lake, names, RUN_DATE)
    results = db.publish_all(spark, ws.lake, ws.warehouse, names)
    return spark.createDataFrame(
        [(t, target_table(t), r.rows_after, r.rejected) for t, r in zip(names, results)],
        "table_name STRING, target STRING, rows BIGINT, rejected BIGINT")


def load_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily database load for the run date; rows per (stage, table)."""
    ws = Workspace(spark, source_dir, "load")
    return db.load_database(spark, ws.source, ws.lake, ws.warehouse, RUN_DATE)


def reconcile_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per table in every layer of one load, each counted from the layer itself."""
    ws = Workspace(spark, source_dir, "reconcile")
    db.load_database(spark, ws.source, ws.lake, ws.warehouse, RUN_DATE)
    return reconcile(ws.spark, ws.source, ws.lake, ws.warehouse, db.discover(ws.source))


def reconcile(spark: SparkSession, source, lake: Lake, warehouse: Warehouse,
              tables: list[str]) -> DataFrame:
    """One row per table with its rows in source, bronze, silver, warehouse and quarantine.

    All counts are aggregates of one union, so Spark runs them as one job.
    """
    parts = []
    for t in tables:
        target = target_table(t)
        layers = {
            "source_rows": source.read(t),
            "bronze_rows": bronze.read_snapshot(spark, lake.bronze(t), RUN_DATE),
            "silver_rows": spark.read.parquet(lake.silver(t)),
            "warehouse_rows": warehouse.table(target),
        }
        if target in WAREHOUSE_CONTRACTS:
            layers["rejected_rows"] = warehouse.quarantine(target)
        for stage, frame in layers.items():
            parts.append(frame.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(t).alias("table_name"), F.lit(stage).alias("stage"),
                                 "rows"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    stages = ["source_rows", "bronze_rows", "silver_rows", "warehouse_rows", "rejected_rows"]
    wide = counts.groupBy("table_name").pivot("stage", stages).agg(F.first("rows"))
    return wide.select("table_name", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s)
                                       for s in stages])
