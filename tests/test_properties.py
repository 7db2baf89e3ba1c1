"""Laws of the operators, checked on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.operators.conform import conform
from larder.operators.refine import remap
from larder.plans.reports import orphan_product_references
from larder.plans.retail import DEPARTMENT_RECODE, DEPARTMENT_SEEDS, RULES
from larder.schemas import WAREHOUSE_CONTRACTS

FAST = settings(max_examples=15, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])
ids = st.one_of(st.none(), st.integers(-2**40, 2**40), st.sampled_from([1, 2, 3, 101, 2**31, -2**31 - 1]))
names = st.one_of(st.none(), st.text(max_size=140))


@FAST
@given(rows=st.lists(st.tuples(ids, names, ids, ids), max_size=25))
def test_valid_plus_rejected_is_the_input(spark, rows):
    df = spark.createDataFrame(rows, "product_id BIGINT, product_name STRING, aisle_id BIGINT, "
                                     "department_id BIGINT")
    valid, rejected = conform(df, WAREHOUSE_CONTRACTS["dim_products"])
    assert valid.count() + rejected.count() == len(rows)
    for r in rejected.collect():
        assert r.reasons
    for r in valid.collect():
        assert None not in tuple(r) and len(r.product_name) <= 127


@FAST
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 200)), max_size=30))
def test_recode_is_one_simultaneous_mapping(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "department_id BIGINT")
    got = [r.department_id for r in remap(df, "department_id", DEPARTMENT_RECODE).collect()]
    assert got == [DEPARTMENT_RECODE.get(v, v) for v in values]


def test_every_recoded_department_exists(spark):
    # Made-up products in departments 1-4; the source lacks 101-103 entirely.
    products = spark.createDataFrame([(i, f"p{i}", 1, (i % 4) + 1) for i in range(12)],
                                     "product_id BIGINT, product_name STRING, aisle_id BIGINT, "
                                     "department_id BIGINT")
    departments = spark.createDataFrame([(d, f"d{d}") for d in (1, 2, 3, 4)],
                                        "department_id BIGINT, department STRING")
    aisles = spark.createDataFrame([(1, "a")], "aisle_id BIGINT, aisle STRING")
    dim_products = RULES["products"](products)
    dim_departments = RULES["departments"](departments)
    assert {d for d, _ in DEPARTMENT_SEEDS} <= {r.department_id for r in dim_departments.collect()}
    assert orphan_product_references(dim_products, aisles, dim_departments).count() == 0
    assert {r.department_id for r in dim_products.collect()} == {101, 102, 103, 4}


def test_cutoff_day_is_kept(spark):
    orders = spark.createDataFrame([(1, 1, 1, 1, 1, dt.date(2021, 2, 1))],
                                   "order_id BIGINT, product_id BIGINT, client_id BIGINT, "
                                   "store_id BIGINT, quantity INT, order_date DATE")
    assert RULES["orders"](orders).count() == 1


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.text(
    alphabet=st.characters(blacklist_categories=["Cs"]), max_size=30)), min_size=1, max_size=20))
def test_bronze_round_trip_is_lossless(spark, values):
    import tempfile

    from larder.sources import bronze
    values += [bronze.NULL_MARKER, "\\" + bronze.NULL_MARKER, "N", "\\N\n"]
    df = spark.createDataFrame(list(enumerate(values)), "id BIGINT, text STRING")
    root = tempfile.mkdtemp(prefix="larder-prop-")
    bronze.write_snapshot(df, root, "2021-11-17")
    back = bronze.read_snapshot(spark, root, "2021-11-17")
    assert sorted(back.collect()) == sorted(df.collect())
