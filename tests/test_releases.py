"""Publishing that stops at any point, tables that switch together, and loads that go on where they stopped."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from larder.plans import changes
from larder.plans import database as db
from larder.plans.release import publish_release
from larder.plans.retail import Lake
from larder.plans.steps import LoadError
from larder.sinks import warehouse as wh
from larder.sinks.warehouse import Warehouse
from larder.sources import bronze
from larder.sources.tables import ParquetDatabase

AISLES = "aisle_id BIGINT, aisle STRING"
ORDERS = "order_id BIGINT, product_id BIGINT, client_id BIGINT, store_id BIGINT, quantity INT, order_date DATE"


@pytest.fixture()
def warehouse(spark, scratch):
    return Warehouse(spark, f"{scratch}/warehouse", database=f"wh_{uuid.uuid4().hex[:8]}", buckets=2)


class Stopped(Exception):
    pass


def stop_before(monkeypatch, n):
    """Raise instead of the ``n``-th call that changes the catalog or the release; tells whether it came to that."""
    left, sql, add = [n], SparkSession.sql, wh.add_entry

    def counted(call, changes_something):
        def run(*args, **kwargs):
            if changes_something(args):
                if left[0] == 0:
                    raise Stopped
                left[0] -= 1
            return call(*args, **kwargs)
        return run

    monkeypatch.setattr(SparkSession, "sql", counted(sql, lambda a: a[1].startswith(("DROP", "CREATE TABLE"))))
    monkeypatch.setattr(wh, "add_entry", counted(add, lambda a: True))


def test_order_changes_survive_a_stop_between_any_two_catalog_calls(spark, scratch, warehouse):
    lake = Lake(scratch)
    line = lambda order, quantity: (order, 1, 1, 1, quantity, None)
    day = F.lit("2021-05-01").cast("date")
    for ds, rows in (("2021-11-16", [line(1, 1), line(2, 2)]), ("2021-11-17", [line(1, 1), line(1, 1), line(3, 3)])):
        bronze.write_snapshot(spark.createDataFrame(rows, ORDERS).withColumn("order_date", day), lake.bronze("shop_orders"), ds)
    db.refine_table(spark, lake, "shop_orders", "2021-11-16")
    db.publish_table(spark, lake, warehouse, "shop_orders")
    rows = lambda source: Counter((r.order_id, r.quantity) for r in source.table("fact_orders").collect())
    before, after = {(1, 1): 1, (2, 2): 1}, {(1, 1): 2, (3, 3): 1}
    assert rows(warehouse) == before
    for n in range(20):
        with pytest.MonkeyPatch.context() as patch:
            stop_before(patch, n)
            try:
                changes.load_changes(spark, lake, warehouse, "shop_orders", "2021-11-16", "2021-11-17")
                break
            except Stopped:
                pass
        assert rows(warehouse) in (before, after), n
        reopened = Warehouse(spark, warehouse.root, warehouse.database, buckets=2)
        assert spark.table(reopened.qualified("fact_orders")).count() == sum(rows(reopened).values())
    assert n > 4 and rows(warehouse) == after


def test_tables_switch_together(spark, warehouse):
    aisles = lambda n: spark.range(n).selectExpr("id AS aisle_id", "'x' AS aisle")
    departments = lambda n: spark.range(n).selectExpr("id AS department_id", "'x' AS department")
    counts = lambda: {t: warehouse.table(t, now).count() for now in [warehouse.release()] for t in now}
    publish_release(warehouse, {"dim_aisles": aisles(3), "dim_departments": departments(3), "dim_stores": spark.range(3)})
    broken = departments(5).withColumn("department", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(LoadError, match="dim_departments"):
        publish_release(warehouse, {"dim_aisles": aisles(5), "dim_stores": spark.range(5), "dim_departments": broken})
    assert set(counts().values()) == {3}
    for _ in range(2):
        publish_release(warehouse, {"dim_aisles": aisles(5), "dim_departments": departments(5), "dim_stores": spark.range(5)})
        assert set(counts().values()) == {5} and len(counts()) == 3


def test_a_table_that_would_lose_most_rows_is_held_back(spark, warehouse):
    frame = lambda n: {"dim_stores": spark.range(n)}
    for rows, held, after in ((10, False, 10), (5, False, 5), (2, True, 5), (0, True, 5), (3, False, 3)):
        (done,) = publish_release(warehouse, frame(rows), least_share=0.5)
        assert (done.rows_new, done.held, done.rows_after) == (rows, held, after)
        assert warehouse.table("dim_stores").count() == after


def test_a_stopped_load_goes_on_where_it_was(spark, scratch, warehouse, monkeypatch):
    folder, lake, read = f"{scratch}/source", Lake(scratch), []
    for name in ("shop_a", "shop_b"):
        spark.range(4).write.parquet(f"{folder}/{name}.parquet")

    class Source(ParquetDatabase):
        def read(self, table):
            read.append(table)
            return ParquetDatabase.read(self, table)

    source, refine = Source(spark, folder), db.refine_table
    monkeypatch.setattr(db, "refine_table", lambda s, k, t, d: refine(s, k, t, d) if t == "shop_a" else 1 / 0)
    with pytest.raises(LoadError, match="shop_b"):
        db.load_database(spark, source, lake, warehouse, "2021-11-17", ["shop_a", "shop_b"])
    refined = []
    monkeypatch.setattr(db, "refine_table", lambda s, k, t, d: refined.append(t) or refine(s, k, t, d))
    report = db.load_database(spark, source, lake, warehouse, "2021-11-17", ["shop_a", "shop_b"])
    assert sorted(read) == ["shop_a", "shop_b"] and refined == ["shop_b"]
    assert {r.rows for r in report.collect()} == {4} and report.count() == 6
    # A complete load is done anew.
    db.load_database(spark, source, lake, warehouse, "2021-11-17", ["shop_a", "shop_b"])
    assert len(read) == 4 and len(refined) == 3
