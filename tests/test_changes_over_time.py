"""Histories, change loads, erasure and table layout, on small tables that the tests make up."""

import datetime as dt
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.plans import changes, erasure, history
from larder.plans import database as db
from larder.plans.retail import Lake
from larder.sinks.warehouse import Warehouse
from larder.sources import bronze
from larder.sources.catalog import table_names

DAYS = [dt.date(2021, 11, d) for d in (15, 16, 17)]
PRODUCTS = "product_id BIGINT, product_name STRING, aisle_id BIGINT, department_id BIGINT"
ORDERS = "order_id BIGINT, product_id BIGINT, client_id BIGINT, store_id BIGINT, quantity INT, order_date DATE"
CLIENTS = "client_id BIGINT, fullname STRING, location_area_id BIGINT"


@pytest.fixture()
def warehouse(spark, scratch):
    return Warehouse(spark, f"{scratch}/warehouse", database=f"wh_{uuid.uuid4().hex[:8]}", buckets=3)


@pytest.mark.parametrize("loads", [[[0], [1], [2]], [[0, 1, 2]], [[0], [1], [1], [2]], [[0], [1], [2], [0]], [[1], [2], [0]]])
def test_history_keeps_every_version(spark, scratch, loads):
    lake = Lake(scratch)
    snapshots = [[(1, "a", None, 7), (2, "b", 5, 7), (3, "c", 5, 1)], [(1, "a", None, 7), (2, "B", 5, 7)],
                 [(1, "a", 4, 7), (2, "B", 5, 7), (3, "c", 5, 1)]]
    for day, rows in zip(DAYS, snapshots):
        bronze.write_snapshot(spark.createDataFrame(rows, PRODUCTS), lake.bronze("shop_products"), day)
    for load in loads:
        got = history.update_history(spark, lake, "shop_products", [DAYS[i] for i in load])
    a, b, c = DAYS
    assert Counter(map(tuple, got.collect())) == Counter([
        (1, "a", None, 7, a, c), (1, "a", 4, 7, c, None), (2, "b", 5, 7, a, b), (2, "B", 5, 7, b, None),
        (3, "c", 5, 101, a, b), (3, "c", 5, 101, c, None)])


def test_changes_bring_orders_up_to_date(spark, scratch, warehouse, monkeypatch):
    monkeypatch.setattr(changes, "COPIES", 2)
    lake, day = Lake(scratch), dt.date(2021, 5, 1)
    line = lambda order, quantity, store=1: (order, 1, 1, store, quantity, day)
    before = [line(1, 1), line(1, 1, 2), line(2, 3), line(3, 1)]
    after = [line(1, 1)] * 5 + [line(2, 4), line(3, 1), line(4, None)]
    for when, rows in zip(DAYS, (before, after)):
        bronze.write_snapshot(spark.createDataFrame(rows, ORDERS), lake.bronze("shop_orders"), when)
    db.refine_table(spark, lake, "shop_orders", DAYS[0])
    db.publish_table(spark, lake, warehouse, "shop_orders")
    for _ in range(2):
        done = changes.load_changes(spark, lake, warehouse, "shop_orders", *DAYS[:2])
        assert (done.added, done.removed) == (4, 1)
        assert {(r.order_id, r.quantity, r.rows_before, r.rows_after) for r in done.changes.collect()} == {
            (1, 1, 2, 5), (2, 3, 1, 0), (2, 4, 0, 1)}
        assert Counter((r.order_id, r.quantity) for r in warehouse.table("fact_orders").collect()) == {(1, 1): 5, (2, 4): 1, (3, 1): 1}


def test_lines_of_one_order_are_exchanged_together(spark):
    # Then their common values take little room.
    lines = spark.createDataFrame([(1, 7), (1, 7), (2, 8)], "order_id BIGINT, product_id INT")
    found = changes.row_changes(lines, lines.distinct())
    assert [tuple(r) for r in found.collect()] == [(1, 7, 2, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(order_id#\d+L?, \d+\)", plan)


def test_erased_clients_are_in_no_file(spark, scratch, warehouse, monkeypatch):
    lake, table = Lake(scratch), "shop_clients"
    rows = [(1, "keep", 1), (2, "", None), (42, "erase me", 3), (142, None, 3), (3, None, 3)]
    for day in DAYS[:2]:
        bronze.write_snapshot(spark.createDataFrame(rows, CLIENTS), lake.bronze(table), day)
    db.refine_table(spark, lake, table, DAYS[1])
    for _ in range(2):
        db.publish_table(spark, lake, warehouse, table)
    gone = spark.createDataFrame([(42,), (142,)], "client_id BIGINT")

    # The first run stops while it writes a snapshot anew.
    write = bronze.write_snapshot
    def stop(df, root, day):
        write(df.limit(0), root, day)
        raise RuntimeError("stopped")
    monkeypatch.setattr(bronze, "write_snapshot", stop)
    with pytest.raises(RuntimeError):
        erasure.erase(spark, lake, warehouse, table, gone, DAYS[:2])
    monkeypatch.setattr(bronze, "write_snapshot", write)

    report = {(r.layer, r.run_date): (r.rows_removed, r.rows_left) for r in
              erasure.erase(spark, lake, warehouse, table, gone, DAYS[:2]).collect()}
    assert report == {("bronze", DAYS[0]): (0, 3), ("bronze", DAYS[1]): (2, 3), ("silver", DAYS[1]): (2, 3),
                      ("quarantine", DAYS[1]): (1, 1), ("warehouse", DAYS[1]): (1, 2)}
    for day in DAYS[:2]:
        assert sorted(r.client_id for r in bronze.read_snapshot(spark, lake.bronze(table), day).collect()) == [1, 2, 3]
    for folder in ("dim_clients", "dim_clients.2"):
        assert spark.read.parquet(f"{scratch}/warehouse/{folder}").where("client_id in (42, 142)").isEmpty()
    again = erasure.erase(spark, lake, warehouse, table, gone, DAYS[:2])
    assert again.agg(F.sum("rows_removed")).first()[0] == 0


def test_erasure_finds_every_copy_by_itself(spark, scratch, warehouse):
    lake, table = Lake(scratch), "shop_clients"
    rows = [(1, "keep", 1), (42, "erase me", 3)]
    for i, day in enumerate(DAYS):
        bronze.write_snapshot(spark.createDataFrame([(n, f"{name} {i}", a) for n, name, a in rows], CLIENTS), lake.bronze(table), day)
    history.update_history(spark, lake, table, DAYS)
    db.refine_table(spark, lake, table, DAYS[0])
    db.publish_table(spark, lake, warehouse, table)
    changes.load_changes(spark, lake, warehouse, table, DAYS[0], DAYS[1])
    gone = spark.createDataFrame([(42,)], "client_id BIGINT")
    report = dict.fromkeys(["bronze", "silver", "quarantine", "warehouse", "history", "changes"], 0)
    for r in erasure.erase(spark, lake, warehouse, table, gone).collect():
        report[r.layer] += r.rows_removed
    assert report == {"bronze": 3, "silver": 1, "quarantine": 0, "warehouse": 1, "history": 6, "changes": 2}
    for folder in ("history", "changes", "silver", "warehouse/dim_clients", "warehouse/dim_clients.2"):
        stored = spark.read.option("recursiveFileLookup", True).schema("client_id BIGINT" if "ware" not in folder else "client_id INT")
        assert stored.parquet(f"{scratch}/{folder}").where("client_id = 42").isEmpty(), folder
    assert erasure.erase(spark, lake, warehouse, table, gone).agg(F.sum("rows_removed")).first()[0] == 0


def test_layout_is_read_from_the_files(spark, warehouse):
    clients = spark.range(50).select(F.col("id").alias("client_id"), F.lit("x").alias("fullname"))
    warehouse.publish(clients, "dim_clients")
    assert tuple(warehouse.layout("dim_clients").first()) == ("dim_clients", "client_id", 3, 50, 0)
    warehouse.publish(clients, "dim_clients", keep_ddl=False)
    assert tuple(warehouse.layout("dim_clients").first()) == ("dim_clients", None, 1, 50, 0)


def test_tables_of_other_schemas_keep_their_schema(spark):
    found = spark.createDataFrame([("public", "a"), ("old", "a"), ("public", "b")], "table_schema STRING, table_name STRING")
    assert table_names(found) == ["a", "b", "old.a"]
