"""The whole corpus pipeline on irregular rows, and on empty tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_keeps_clean_documents_once(spark, data_dir, scratch, empty):
    folder = f"{scratch}/corpus"
    for name in ("documents", "labels", "benchmark"):
        rows = spark.read.parquet(os.path.join(data_dir, "odd", f"{name}.parquet"))
        if name == "documents":
            # Extra columns, named like some that the stages work with, pass through.
            rows = rows.withColumn("tokens", F.lit(7)).withColumn("component_id", F.lit("x"))
        (rows.limit(0) if empty else rows).write.parquet(f"{folder}/{name}.parquet")
    given = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns == given.columns
    assert kept.isEmpty() == empty
    assert kept.join(given, "doc_id", "left_anti").isEmpty()
    assert kept.where("text is null or trim(text) = '' or tokens != 7 or component_id != 'x'").isEmpty()
    assert kept.groupBy("text").agg(F.count_distinct("doc_id").alias("n")).where("n > 1").isEmpty()
