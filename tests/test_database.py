import os
import uuid

import pytest

from larder.plans import database as db
from larder.plans.retail import Lake
from larder.sinks.warehouse import Warehouse
from larder.sources.tables import ParquetDatabase


def _counts(spark, wh, names):
    return {n: wh.table(n).count() for n in names}


def test_load_twice_leaves_one_run(spark, data_dir, scratch):
    source = ParquetDatabase(spark, os.path.join(data_dir, "sf0.001"))
    lake = Lake(scratch)
    wh = Warehouse(spark, lake.warehouse, database=f"wh_{uuid.uuid4().hex[:8]}", buckets=4)
    first = sorted(db.load_database(spark, source, lake, wh, "2021-11-17").collect())
    targets = ["fact_orders", "dim_aisles", "dim_clients", "dim_departments", "dim_products",
               "dim_stores"]
    after_one = _counts(spark, wh, targets)
    second = sorted(db.load_database(spark, source, lake, wh, "2021-11-17").collect())
    assert first == second
    assert _counts(spark, wh, targets) == after_one
    assert spark.read.parquet(lake.silver("shop_aisles")).count() == \
        source.read("shop_aisles").count() + 3
    assert wh.table("dim_stores").schema == source.read("shop_stores").schema


def test_changed_source_schema_stops_the_table(spark, scratch):
    # A made-up source whose orders table lost a column and retyped another.
    folder = f"{scratch}/source"
    spark.createDataFrame([(1, 2, 3, "x", 5)],
                          "order_id BIGINT, product_id BIGINT, client_id BIGINT, store_id STRING,"
                          " quantity INT").write.parquet(f"{folder}/shop_orders.parquet")
    source = ParquetDatabase(spark, folder)
    with pytest.raises(db.LoadError, match="shop_orders"):
        db.snapshot_all(source, Lake(scratch), ["shop_orders"], "2021-11-17")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parts_hold_every_row_once(spark, data_dir, folder):
    from larder.jobs.database import extract_tables_in_parts
    source = ParquetDatabase(spark, os.path.join(data_dir, folder))
    for r in extract_tables_in_parts(spark, source.root).collect():
        rows = source.read(r.table_name)
        key = rows.columns[0]
        most = rows.groupBy(key).count().agg({"count": "max"}).first()[0]
        assert (r.rows, r.key_sum) == tuple(rows.selectExpr("count(*)", f"coalesce(sum({key}), 0)").first())
        assert r.parts <= r.rows / 50_000 + 1 and r.largest_part <= 200_000 + most
