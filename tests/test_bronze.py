import datetime as dt
import os

from pyspark.sql import functions as F

from larder.sinks.files import spread
from larder.sources import bronze

SCHEMA = "id BIGINT, name STRING, area BIGINT, opened DATE"


def _rows():
    # Made-up names that exercise CSV quoting, padding and line breaks.
    return [(1, "", None, dt.date(2020, 1, 1)), (2, None, 5, None), (3, "  pad ", 1, None),
            (4, 'a,"b"', 2, None), (5, "line1\nline2", 3, None), (6, "back\\slash", 4, None),
            (7, "007", 1, None), (8, "épicerie fine", 2, None), (9, "x\r\ny", None, None),
            (9, "x\r\ny", None, None)]


def test_snapshot_round_trip_is_lossless(spark, scratch):
    df = spark.createDataFrame(_rows(), SCHEMA)
    root = f"{scratch}/clients"
    assert bronze.write_snapshot(df, root, "2021-11-17") == len(_rows())
    back = bronze.read_snapshot(spark, root, "2021-11-17")
    assert back.schema == df.schema
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_rerun_replaces_only_its_run_date(spark, scratch):
    root = f"{scratch}/orders"
    df = spark.createDataFrame(_rows(), SCHEMA)
    bronze.write_snapshot(df, root, "2021-11-16")
    bronze.write_snapshot(df, root, "2021-11-17")
    bronze.write_snapshot(df.limit(2), root, "2021-11-17")
    assert bronze.read_run(spark, root, "2021-11-17").count() == 2
    assert bronze.read_run(spark, root, "2021-11-16").count() == len(_rows())


def test_read_run_prunes_to_one_folder(spark, scratch):
    root = f"{scratch}/orders"
    df = spark.createDataFrame([(1, "a", 1, None)], SCHEMA)
    for ds in ("2021-11-15", "2021-11-16", "2021-11-17"):
        bronze.write_snapshot(df, root, ds)
    one = bronze.read_run(spark, root, "2021-11-16")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan and "= 2021-11-16" in plan
    assert [r.run_date for r in one.collect()] == [dt.date(2021, 11, 16)]


def test_empty_table_snapshot(spark, scratch):
    df = spark.createDataFrame([], SCHEMA)
    root = f"{scratch}/empty"
    assert bronze.write_snapshot(df, root, "2021-11-17") == 0
    back = bronze.read_snapshot(spark, root, "2021-11-17")
    assert back.schema == df.schema and back.count() == 0


def test_inference_sees_only_text(spark, scratch):
    # Made-up rows: a BIGINT id that fits INT, a NULL, and dates.
    df = spark.createDataFrame([(1, None, dt.date(2021, 2, 1)), (2, "x", None)],
                               "id BIGINT, name STRING, day DATE")
    root = f"{scratch}/t"
    bronze.write_snapshot(df, root, "2021-11-17")
    inferred = bronze.infer_snapshot(spark, root, "2021-11-17").schema.simpleString()
    assert inferred == "struct<id:int,name:string,day:date>"
    assert bronze.read_snapshot(spark, root, "2021-11-17").schema == df.schema


def test_one_large_file_is_read_by_several_tasks(spark, scratch):
    rows = [(i, f"line {i}\n\\n, \"second\" line\r" + "x" * 100, None, None) for i in range(5000)]
    df, root = spark.createDataFrame(rows, SCHEMA), f"{scratch}/texts"
    bronze.write_snapshot(df, root, "2021-11-17")
    one = f"{scratch}/one"
    spark.read.text(bronze.snapshot_path(root, "2021-11-17")).where("not value like 'id,name%'").coalesce(1).write.text(bronze.snapshot_path(one, "2021-11-17"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        back = bronze.read_snapshot(spark, one, "2021-11-17", df.schema)
        assert back.rdd.getNumPartitions() > 4
        # Without a header, Spark takes the file's first record for one.
        assert len(set(back.collect()) & set(df.collect())) == len(rows) - 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_snapshots_are_compressed_in_files_of_bounded_length(spark, scratch, monkeypatch):
    monkeypatch.setattr(bronze, "FILE_ROWS", 4000)
    df = spark.range(0, 40_000, 1, 4).selectExpr("id", "id % 7 as name")
    bronze.write_snapshot(df, scratch, "2021-11-17")
    files = [f for f in os.listdir(bronze.snapshot_path(scratch, "2021-11-17")) if f.startswith("part-")]
    size = sum(os.path.getsize(f"{bronze.snapshot_path(scratch, '2021-11-17')}/{f}") for f in files)
    assert len(files) >= 10 and size < 40_000 * 7 / 2  # a line takes 7 bytes or more for most rows
    assert sorted(bronze.read_snapshot(spark, scratch, "2021-11-17").collect()) == sorted(df.collect())


def test_few_splits_are_dealt_out_with_the_lines_of_an_order_together(spark):
    lines = spark.range(0, 6000, 1, 1).select(F.expr("id div 6").alias("order_id"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = spread(lines, 4).select("*", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.id for r in found) == list(range(6000))
    assert len({r.part for r in found}) == 4
    assert len({(r.order_id, r.part) for r in found}) == 1000


def test_splits_that_keep_half_the_cores_busy_are_not_exchanged(spark):
    lines = spark.range(0, 100, 1, 2)
    assert spread(lines, 4) is lines
    assert spread(lines, 5) is not lines


def test_a_source_in_one_split_compresses_like_one_in_many(spark, scratch):
    def size(splits: int) -> int:
        lines = spark.range(0, 120_000, 1, splits).select(
            F.expr("id div 6").alias("order_id"), F.expr("pmod(hash(id), 5000)").alias("product_id"),
            F.expr("pmod(hash(id div 6), 30000)").alias("client_id"), F.expr("date_add(date'2021-01-01', pmod(hash(id div 6), 300))").alias("order_date"))
        bronze.write_snapshot(lines, f"{scratch}/{splits}", "2021-11-17")
        folder = bronze.snapshot_path(f"{scratch}/{splits}", "2021-11-17")
        return sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder) if f.startswith("part-"))

    one, many = size(1), size(4)
    assert one < 1.2 * many, (one, many)
