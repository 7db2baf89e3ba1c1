"""The shape of the physical plans: pushdown, pruning, bucketing, no Python."""

import os

from larder.jobs import analytics as A
from larder.jobs import database as D
from larder.operators.conform import conform
from larder.plans import views
from larder.schemas import WAREHOUSE_CONTRACTS
from larder.sources.tables import ParquetDatabase

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    for job in (A.sales_by_department_month, A.client_order_summary, A.oos_episodes,
                A.orders_on_oos_days, A.approx_quantity_percentiles_by_department,
                A.client_first_order_cohorts):
        plan = _plan(job(spark, sf))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_cutoff_is_pushed_into_the_scan_and_unused_columns_pruned(spark, data_dir):
    source = ParquetDatabase(spark, os.path.join(data_dir, "sf0.001"))
    fact = views.published_table(source, "shop_orders").select("client_id", "quantity")
    plan = _plan(fact)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2021-02-01)" in plan
    dims = views.published_table(source, "shop_clients").select("client_id")
    assert "location_area_id" not in _plan(dims).split("ReadSchema")[1]


def test_a_hot_client_of_published_orders_is_aggregated_before_the_shuffle(spark, data_dir):
    fact = D.publish_fact_orders(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(fact.groupBy("client_id").count())
    assert "Bucketed: true" not in plan
    final, partial = plan.split("Exchange hashpartitioning")
    assert "HashAggregate" in final and "partial_count" in partial


def test_rejects_are_looked_for_in_the_scan(spark, scratch):
    orders = "order_id BIGINT, client_id BIGINT, product_id BIGINT, quantity INT, order_date DATE, store_id BIGINT"
    spark.createDataFrame([], orders).write.parquet(f"{scratch}/orders")
    rejected = conform(spark.read.parquet(f"{scratch}/orders"), WAREHOUSE_CONTRACTS["fact_orders"]).rejected
    assert "PushedFilters: [Or(" in _plan(rejected)
