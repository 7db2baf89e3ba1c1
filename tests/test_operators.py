import datetime as dt

from pyspark.sql import functions as F

from larder.functions.dates import calendar, run_date_path, with_run_date
from larder.operators.conform import conform
from larder.operators.refine import append_rows, drop_columns, drop_nulls, keep_since, remap
from larder.plans.retail import refine_orders
from larder.schemas import WAREHOUSE_CONTRACTS

ORDERS = "order_id BIGINT, product_id BIGINT, client_id BIGINT, store_id BIGINT, " \
         "quantity INT, order_date DATE"
D = dt.date


def test_orders_cutoff_and_nulls(spark):
    rows = [(1, 10, 100, 1, 2, D(2021, 1, 31)), (2, 10, 100, 1, 2, D(2021, 2, 1)),
            (2, 10, 100, 1, 2, D(2021, 2, 1)), (3, 11, 100, 1, None, D(2021, 2, 2)),
            (4, 11, 101, None, 1, D(2021, 2, 2)), (5, 12, 101, 1, 1, None),
            (6, 12, 101, 1, -3, D(2021, 3, 1))]
    df = spark.createDataFrame(rows, ORDERS)
    kept = sorted(r.order_id for r in refine_orders(df).collect())
    assert kept == [2, 2, 6]
    literal = sorted(r.order_id for r in refine_orders(df, keep_nulls=True).collect())
    assert literal == [2, 2, 3, 4, 6]


def test_remap_is_simultaneous_and_keeps_others(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (101,), (None,)], "d BIGINT")
    out = [r.d for r in remap(df, "d", {1: 101, 2: 102, 3: 103}).collect()]
    assert out == [101, 102, 103, 4, 101, None]
    chained = [r.d for r in remap(spark.createDataFrame([(1,), (2,)], "d INT"), "d",
                                  {1: 2, 2: 3}).collect()]
    assert chained == [2, 3]
    assert remap(df, "d", {1: 101}).schema == df.schema


def test_seed_rows_keep_key_type_and_duplicates(spark):
    df = spark.createDataFrame([(101, "Seasonal"), (5, None)], "department_id BIGINT, department STRING")
    out = append_rows(df, [(101, "new_department1"), (102, "new_department2")])
    assert out.schema == df.schema
    assert sorted(r.department_id for r in out.collect()) == [5, 101, 101, 102]


def test_drop_columns_ignores_missing(spark):
    df = spark.createDataFrame([(1, "a")], "client_id BIGINT, fullname STRING")
    assert drop_columns(df, "location_area_id").columns == ["client_id", "fullname"]
    assert drop_nulls(df).count() == 1


def test_keep_since_is_inclusive(spark):
    df = spark.createDataFrame([(D(2021, 1, 31),), (D(2021, 2, 1),), (None,)], "order_date DATE")
    assert keep_since(df, "order_date", "2021-02-01").count() == 1


def test_conform_reasons_and_partition_law(spark):
    contract = WAREHOUSE_CONTRACTS["dim_aisles"]
    rows = [(1, "a" * 51), (2, "b" * 52), (None, "x"), (3000000000, None), (4, ""), (5, "é" * 51)]
    df = spark.createDataFrame(rows, "aisle_id BIGINT, aisle STRING")
    valid, rejected = conform(df, contract)
    assert valid.schema.simpleString() == "struct<aisle_id:int,aisle:string>"
    assert sorted(r.aisle_id for r in valid.collect()) == [1, 4, 5]
    reasons = {r.aisle_id: r.reasons for r in rejected.collect()}
    assert reasons == {2: ["length:aisle"], None: ["null:aisle_id"],
                       3000000000: ["range:aisle_id", "null:aisle"]}
    assert valid.count() + rejected.count() == df.count()


def test_fact_orders_contract_checks_store_and_drops_it(spark):
    rows = [(1, 10, 100, None, 2, D(2021, 2, 1)), (2, 3000000000, 100, 1, 2, D(2021, 2, 1)),
            (3, 10, 100, 1, 2, D(2021, 2, 1))]
    valid, rejected = conform(spark.createDataFrame(rows, ORDERS),
                              WAREHOUSE_CONTRACTS["fact_orders"])
    assert valid.columns == ["order_id", "client_id", "product_id", "quantity", "order_date"]
    assert [r.order_id for r in valid.collect()] == [3]
    assert {r.order_id: r.reasons for r in rejected.collect()} == {
        1: ["null:store_id"], 2: ["range:product_id"]}


def test_run_date_path_is_unpadded(spark):
    df = spark.createDataFrame([(D(2021, 9, 1),), (D(2021, 11, 30),)], "d DATE")
    assert [r.p for r in df.select(run_date_path("d").alias("p")).collect()] == [
        "2021/2021_9/2021_9_1", "2021/2021_11/2021_11_30"]


def test_with_run_date_adds_date_and_key(spark):
    row = with_run_date(spark.createDataFrame([(1,)], "x INT"), "2021-09-01").first()
    assert (row.run_date, row.run_date_path) == (D(2021, 9, 1), "2021/2021_9/2021_9_1")


def test_calendar_attributes(spark):
    expected = {
        D(2020, 2, 29): (6, 29, 60, 60, "Saturday", 5, 9, 9, 2, 2, "February", 1, "Q1", 2020),
        D(2020, 12, 31): (4, 31, 92, 366, "Thursday", 5, 14, 53, 3, 12, "December", 4, "Q4", 2020),
        D(2021, 1, 1): (5, 1, 1, 1, "Friday", 1, 1, 53, 1, 1, "January", 1, "Q1", 2021),
        D(2021, 2, 1): (1, 1, 32, 32, "Monday", 1, 5, 5, 2, 2, "February", 1, "Q1", 2021),
    }
    cal = calendar(spark, "2020-01-01", "2021-12-31")
    assert cal.count() == 731
    assert cal.columns == WAREHOUSE_CONTRACTS["dim_time"].column_names
    got = {r[0]: tuple(r[1:]) for r in cal.where(F.col("action_date").isin(list(expected))).collect()}
    assert got == expected


def test_conform_rejects_values_of_the_wrong_type(spark):
    # Made-up rows whose date arrives as text, one of it unreadable.
    rows = [(1, 1, 1, 1, "2021-03-01", 1), (2, 1, 1, 1, "not a date", 1)]
    df = spark.createDataFrame(rows, "order_id BIGINT, client_id BIGINT, product_id BIGINT, "
                                     "quantity INT, order_date STRING, store_id BIGINT")
    valid, rejected = conform(df, WAREHOUSE_CONTRACTS["fact_orders"])
    assert [(r.order_id, r.order_date) for r in valid.collect()] == [(1, D(2021, 3, 1))]
    assert [r.reasons for r in rejected.collect()] == [["type:order_date"]]


def test_conform_text_ids(spark):
    # Made-up aisles whose ids arrive as text.
    df = spark.createDataFrame([("12", "a"), ("abc", "b"), ("9999999999", "c")],
                               "aisle_id STRING, aisle STRING")
    valid, rejected = conform(df, WAREHOUSE_CONTRACTS["dim_aisles"])
    assert [tuple(r) for r in valid.collect()] == [(12, "a")]
    assert sorted(r.reasons for r in rejected.collect()) == [["range:aisle_id", "type:aisle_id"],
                                                             ["type:aisle_id"]]
