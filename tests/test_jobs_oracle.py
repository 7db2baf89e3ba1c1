import os

import pytest

from larder.jobs import analytics as A
from larder.jobs import database as D
from larder.jobs import feed as FD
from larder.jobs import expected_sql as R
from tests.oracle import bag, duck

CASES = [
    (D.discover_source_tables, R.DISCOVER_SOURCE_TABLES),
    (D.validate_source_schemas, R.VALIDATED_SOURCE_SCHEMAS),
    (D.parallel_extract_orders, R.WHOLE_ORDERS),
    (D.snapshot_orders_to_bronze, R.SNAPSHOT_ORDERS),
    (D.snapshot_products_to_bronze, R.SNAPSHOT_PRODUCTS),
    (D.snapshot_clients_to_bronze, R.SNAPSHOT_CLIENTS),
    (D.refine_aisles, R.REFINED_AISLES),
    (D.refine_departments, R.REFINED_DEPARTMENTS),
    (D.refine_clients, R.REFINED_CLIENTS),
    (D.refine_products, R.REFINED_PRODUCTS),
    (D.refine_orders_job, R.REFINED_ORDERS),
    (D.refine_orders_keep_nulls, R.ORDERS_SINCE_CUTOFF),
    (D.refine_stores_passthrough, R.WHOLE_STORES),
    (D.publish_fact_orders, R.PUBLISHED_FACT_ORDERS),
    (D.publish_dim_products, R.PUBLISHED_DIM_PRODUCTS),
    (D.publish_dim_departments, R.PUBLISHED_DIM_DEPARTMENTS),
    (D.publish_dim_aisles, R.PUBLISHED_DIM_AISLES),
    (D.publish_dim_clients, R.PUBLISHED_DIM_CLIENTS),
    (D.publish_dim_stores, R.WHOLE_STORES),
    (D.quarantine_fact_orders, R.REJECTED_FACT_ORDERS),
    (D.quarantine_dim_products, R.REJECTED_DIM_PRODUCTS),
    (D.quarantine_dim_clients, R.REJECTED_DIM_CLIENTS),
    (D.quarantine_dim_aisles, R.REJECTED_DIM_AISLES),
    (D.quarantine_dim_departments, R.REJECTED_DIM_DEPARTMENTS),
    (FD.classify_feed_responses, R.CLASSIFIED_FEED_RESPONSES),
    (FD.run_date_paths, R.RUN_DATE_PATHS),
    (A.build_dim_time, R.DIM_TIME_OF_ORDER_YEARS),
    (A.publish_dim_time, R.DIM_TIME_OF_ORDER_YEARS),
    (A.sales_by_department_month, R.SALES_BY_DEPARTMENT_MONTH),
    (A.sales_by_aisle_month, R.SALES_BY_AISLE_MONTH),
    (A.daily_sales_calendar, R.DAILY_SALES_CALENDAR),
    (A.client_order_summary, R.CLIENT_ORDER_SUMMARY),
    (A.top_products_by_units, R.TOP_PRODUCTS_BY_UNITS),
    (A.client_first_order_cohorts, R.CLIENT_FIRST_ORDER_COHORTS),
    (A.products_never_ordered, R.PRODUCTS_NEVER_ORDERED),
    (A.orphan_order_references, R.ORPHAN_ORDER_REFERENCES),
    (A.orphan_product_references, R.ORPHAN_PRODUCT_REFERENCES),
    (A.store_daily_sales, R.STORE_DAILY_SALES),
    (A.duplicate_order_lines, R.DUPLICATE_ORDER_LINES),
    (A.product_oos_days, R.PRODUCT_OOS_DAYS),
    (A.oos_episodes, R.OOS_EPISODES),
    (A.orders_on_oos_days, R.ORDERS_ON_OOS_DAYS),
    (A.approx_quantity_percentiles_by_department, R.QUANTITY_PERCENTILES_BY_DEPARTMENT),
    (FD.land_feed_payloads, R.LANDED_FEED_PAYLOADS),
    (FD.land_feed_errors, R.LANDED_FEED_ERRORS),
    (FD.parse_feed_records, R.PARSED_FEED_RECORDS),
    (FD.quarantine_feed_records, R.REJECTED_FEED_RECORDS),
    (FD.refine_feed_day, R.REFINED_FEED_2021_09_01),
    (FD.refine_feed_all_days, R.REFINED_FEED_ALL_DAYS),
    (FD.publish_fact_oos, R.PUBLISHED_FACT_OOS),
    (FD.backfill_feed_range, R.FACT_OOS_2021_08_30_TO_09_02),
    (FD.daily_feed_load, R.FACT_OOS_2021_08_30_TO_09_01),
    (FD.feed_load_report, R.FEED_LOAD_REPORT),
    (FD.late_feed_records_report, R.LATE_FEED_RECORDS_REPORT),
    (FD.feed_refetch_diffs, R.FEED_REFETCH_DIFFS),
    (D.snapshot_all_tables_to_bronze, R.SNAPSHOT_ALL_TABLES_2021_11_17),
    (D.refine_all_tables_to_silver, R.REFINE_ALL_TABLES),
    (D.publish_all_tables_to_warehouse, R.PUBLISH_ALL_TABLES),
    (D.load_database, R.LOAD_DATABASE_REPORT),
    (D.reconcile_load_counts, R.RECONCILED_LOAD_COUNTS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, folder, job, sql):
    sf_dir = os.path.join(data_dir, folder)
    df = job(spark, sf_dir)
    cols, want = duck(sf_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert bag(df.collect()) == bag(want)
