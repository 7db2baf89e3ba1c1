import uuid

import pytest
from pyspark.sql import functions as F

from larder.sinks.warehouse import Warehouse
from larder.sources.catalog import list_tables

CATALOG = "table_schema STRING, table_name STRING, table_type STRING"


def test_discovery_excludes_views_and_system_tables(spark):
    # A made-up catalog: views, a foreign table, system tables, odd names.
    rows = [("public", "shop_orders", "BASE TABLE"), ("public", "orders_v", "VIEW"),
            ("pg_catalog", "pg_class", "BASE TABLE"), ("information_schema", "tables", "VIEW"),
            ("public", "ext", "FOREIGN"), ("public", "odd, name", "BASE TABLE"),
            ("sales", "shop_orders", "BASE TABLE"), ("public", "shop_orders", "BASE TABLE"),
            ("Public", "épicerie", "BASE TABLE"), ("public", "lower", "base table")]
    got = sorted(tuple(r) for r in list_tables(spark.createDataFrame(rows, CATALOG)).collect())
    assert got == [("Public", "épicerie"), ("public", "odd, name"), ("public", "shop_orders"),
                   ("sales", "shop_orders")]
    assert list_tables(spark.createDataFrame([], CATALOG)).count() == 0


def test_publish_keeps_declared_types(spark, scratch):
    wh = Warehouse(spark, scratch, database=f"wh_{uuid.uuid4().hex[:8]}", buckets=2)
    rows = [(1, "a" * 51), (2, "b" * 52), (3000000000, "c")]
    result = wh.publish(spark.createDataFrame(rows, "aisle_id BIGINT, aisle STRING"), "dim_aisles")
    assert (result.rows, result.rejected) == (1, 2)
    again = wh.publish(spark.createDataFrame([(7, "x")], "aisle_id BIGINT, aisle STRING"),
                       "dim_aisles")
    assert again.rows == 1 and [tuple(r) for r in wh.table("dim_aisles").collect()] == [(7, "x")]
    described = {r.col_name: r.data_type for r in
                 spark.sql(f"DESCRIBE TABLE {wh.qualified('dim_aisles')}").collect()}
    assert described["aisle_id"] == "int" and described["aisle"] == "varchar(51)"
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.qualified('dim_aisles')}").collect()
    assert any(r.col_name == "Bucket Columns" and "aisle_id" in r.data_type for r in detail)


def test_readers_keep_the_old_rows_until_the_new_ones_are_complete(spark, scratch):
    wh = Warehouse(spark, scratch, database=f"wh_{uuid.uuid4().hex[:8]}", buckets=4)
    aisles = "aisle_id BIGINT, aisle STRING"
    for i in range(3):
        wh.publish(spark.createDataFrame([(i, "x")], aisles), "dim_aisles")
        assert [r.aisle_id for r in wh.table("dim_aisles").collect()] == [i]
        assert [r.aisle_id for r in spark.table(wh.qualified("dim_aisles")).collect()] == [i]
    failing = spark.range(1).select(F.col("id").alias("aisle_id"), F.raise_error(F.lit("stop")).cast("string").alias("aisle"))
    with pytest.raises(Exception, match="stop"):
        wh.publish(failing, "dim_aisles")
    assert [r.aisle_id for r in wh.table("dim_aisles").collect()] == [2]
    wh.publish(spark.range(200).selectExpr("id AS aisle_id", "'x' AS aisle"), "dim_aisles")
    assert len(wh.table("dim_aisles").inputFiles()) == 1


def test_publish_without_ddl_takes_the_data_types(spark, scratch):
    wh = Warehouse(spark, scratch, database=f"wh_{uuid.uuid4().hex[:8]}", buckets=2)
    df = spark.createDataFrame([(1, "b" * 60)], "aisle_id BIGINT, aisle STRING")
    result = wh.publish(df, "dim_aisles", keep_ddl=False)
    assert (result.rows, result.rejected) == (1, 0)
    assert wh.table("dim_aisles").schema == df.schema
