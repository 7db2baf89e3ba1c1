"""Expected results of the jobs as SQL, in the DuckDB dialect, over the raw source tables.

Each constant states what one job returns, independently of the Spark code,
so the tests can compare the two.  The shared ``WITH`` clauses derive the
published warehouse tables from the shop tables the way the load defines them.
"""

_INT = "BETWEEN -2147483648 AND 2147483647"

# Published tables derived from the sources (silver rules, then the schema checks).
_PUBLISHED = f"""
fact_orders AS (
  SELECT order_id, CAST(client_id AS INT) AS client_id, CAST(product_id AS INT) AS product_id,
         CAST(quantity AS INT) AS quantity, order_date
  FROM shop_orders
  WHERE order_date >= DATE '2021-02-01'
    AND order_id IS NOT NULL AND product_id IS NOT NULL AND client_id IS NOT NULL
    AND store_id IS NOT NULL AND quantity IS NOT NULL
    AND client_id {_INT} AND product_id {_INT} AND quantity {_INT}
),
silver_products AS (
  SELECT product_id, product_name, aisle_id,
         CASE department_id WHEN 1 THEN 101 WHEN 2 THEN 102 WHEN 3 THEN 103
              ELSE department_id END AS department_id
  FROM shop_products
),
dim_products AS (
  SELECT CAST(product_id AS INT) AS product_id, product_name, CAST(aisle_id AS INT) AS aisle_id,
         CAST(department_id AS INT) AS department_id
  FROM silver_products
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND aisle_id IS NOT NULL
    AND department_id IS NOT NULL AND product_id {_INT} AND aisle_id {_INT}
    AND department_id {_INT} AND length(product_name) <= 127
),
silver_departments AS (
  SELECT department_id, department FROM shop_departments
  UNION ALL SELECT * FROM (VALUES (101, 'new_department1'), (102, 'new_department2'),
                                  (103, 'new_department3')) AS t(department_id, department)
),
dim_departments AS (
  SELECT CAST(department_id AS INT) AS department_id, department FROM silver_departments
  WHERE department_id IS NOT NULL AND department IS NOT NULL AND department_id {_INT}
    AND length(department) <= 51
),
silver_aisles AS (
  SELECT aisle_id, aisle FROM shop_aisles
  UNION ALL SELECT * FROM (VALUES (1001, 'new_aisle1'), (1002, 'new_aisle2'),
                                  (1003, 'new_aisle3')) AS t(aisle_id, aisle)
),
dim_aisles AS (
  SELECT CAST(aisle_id AS INT) AS aisle_id, aisle FROM silver_aisles
  WHERE aisle_id IS NOT NULL AND aisle IS NOT NULL AND aisle_id {_INT} AND length(aisle) <= 51
),
dim_clients AS (
  SELECT CAST(client_id AS INT) AS client_id, fullname FROM shop_clients
  WHERE client_id IS NOT NULL AND fullname IS NOT NULL AND client_id {_INT}
    AND length(fullname) <= 127
)"""

DISCOVER_SOURCE_TABLES = """
SELECT DISTINCT table_schema, table_name FROM source_catalog
WHERE table_type = 'BASE TABLE' AND table_schema NOT IN ('pg_catalog', 'information_schema')
"""

DUPLICATE_ORDER_LINES = """
SELECT order_id, product_id, client_id, store_id, quantity, order_date, count(*) AS copies
FROM shop_orders GROUP BY ALL HAVING count(*) > 1
"""

WHOLE_ORDERS = "SELECT * FROM shop_orders"

ORDERS_SINCE_CUTOFF = "SELECT * FROM shop_orders WHERE order_date >= DATE '2021-02-01'"

REFINED_ORDERS = """
SELECT * FROM shop_orders
WHERE order_date >= DATE '2021-02-01' AND order_id IS NOT NULL AND product_id IS NOT NULL
  AND client_id IS NOT NULL AND store_id IS NOT NULL AND quantity IS NOT NULL
"""

REFINED_AISLES = f"WITH {_PUBLISHED} SELECT * FROM silver_aisles"
REFINED_DEPARTMENTS = f"WITH {_PUBLISHED} SELECT * FROM silver_departments"
REFINED_CLIENTS = "SELECT client_id, fullname FROM shop_clients"
REFINED_PRODUCTS = f"WITH {_PUBLISHED} SELECT * FROM silver_products"
WHOLE_STORES = "SELECT * FROM shop_stores"

SNAPSHOT_ORDERS = "SELECT *, DATE '2021-11-17' AS run_date FROM shop_orders"
SNAPSHOT_CLIENTS = "SELECT *, DATE '2021-11-17' AS run_date FROM shop_clients"
SNAPSHOT_PRODUCTS = "SELECT *, DATE '2021-11-17' AS run_date FROM shop_products"

ORDERS_AS_OF_2021_11_16 = """
SELECT *, DATE '2021-11-16' AS run_date FROM shop_orders
WHERE order_date < DATE '2021-11-16' OR order_date IS NULL
"""

PUBLISHED_FACT_ORDERS = f"WITH {_PUBLISHED} SELECT * FROM fact_orders"
PUBLISHED_DIM_PRODUCTS = f"WITH {_PUBLISHED} SELECT * FROM dim_products"
PUBLISHED_DIM_DEPARTMENTS = f"WITH {_PUBLISHED} SELECT * FROM dim_departments"
PUBLISHED_DIM_AISLES = f"WITH {_PUBLISHED} SELECT * FROM dim_aisles"
PUBLISHED_DIM_CLIENTS = f"WITH {_PUBLISHED} SELECT * FROM dim_clients"


def _reasons(*items: str) -> str:
    return "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"


def _null(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'null:{c}' END"


def _range(c: str) -> str:
    return f"CASE WHEN {c} NOT {_INT} THEN 'range:{c}' END"


def _length(c: str, n: int) -> str:
    return f"CASE WHEN length({c}) > {n} THEN 'length:{c}' END"


def _rejected(source: str, columns: str, reasons: str) -> str:
    return (f"WITH {_PUBLISHED}, checked AS (SELECT {columns}, {reasons} AS reasons FROM {source}) "
            "SELECT * FROM checked WHERE len(reasons) > 0")


REJECTED_FACT_ORDERS = _rejected(
    "shop_orders WHERE order_date >= DATE '2021-02-01'",
    "order_id, product_id, client_id, store_id, quantity, order_date",
    _reasons(_null("order_id"), _null("product_id"), _range("product_id"), _null("client_id"),
             _range("client_id"), _null("store_id"), _null("quantity"), _range("quantity"),
             _null("order_date")))
REJECTED_DIM_PRODUCTS = _rejected(
    "silver_products", "product_id, product_name, aisle_id, department_id",
    _reasons(_null("product_id"), _range("product_id"), _null("product_name"),
             _length("product_name", 127), _null("aisle_id"), _range("aisle_id"),
             _null("department_id"), _range("department_id")))
REJECTED_DIM_CLIENTS = _rejected(
    "shop_clients", "client_id, fullname",
    _reasons(_null("client_id"), _range("client_id"), _null("fullname"),
             _length("fullname", 127)))
REJECTED_DIM_AISLES = _rejected(
    "silver_aisles", "aisle_id, aisle",
    _reasons(_null("aisle_id"), _range("aisle_id"), _null("aisle"), _length("aisle", 51)))
REJECTED_DIM_DEPARTMENTS = _rejected(
    "silver_departments", "department_id, department",
    _reasons(_null("department_id"), _range("department_id"), _null("department"),
             _length("department", 51)))

STORE_DAILY_SALES = f"""
SELECT store_id, order_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders
FROM ({REFINED_ORDERS}) GROUP BY store_id, order_date
"""

SALES_BY_DEPARTMENT_MONTH = f"""
WITH {_PUBLISHED}
SELECT department, CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS n_orders
FROM fact_orders JOIN dim_products USING (product_id) JOIN dim_departments USING (department_id)
GROUP BY ALL
"""

SALES_BY_AISLE_MONTH = f"""
WITH {_PUBLISHED}
SELECT aisle_id, aisle, CAST(year(order_date) AS INT) AS year,
       CAST(month(order_date) AS INT) AS month, CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS lines, count(DISTINCT order_id) AS n_orders
FROM fact_orders JOIN dim_products USING (product_id) JOIN dim_aisles USING (aisle_id)
GROUP BY ALL
"""

CLIENT_ORDER_SUMMARY = f"""
WITH {_PUBLISHED}
SELECT f.client_id, c.fullname, count(DISTINCT f.order_id) AS n_orders, count(*) AS n_lines,
       CAST(sum(f.quantity) AS BIGINT) AS units, min(f.order_date) AS first_order_date,
       max(f.order_date) AS last_order_date
FROM fact_orders f LEFT JOIN dim_clients c USING (client_id)
GROUP BY f.client_id, c.fullname
"""

TOP_PRODUCTS_BY_UNITS = f"""
WITH {_PUBLISHED},
per_product AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
  FROM fact_orders GROUP BY product_id
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INT) AS rank, *
  FROM per_product
)
SELECT r.rank, r.product_id, p.product_name, r.units, r.lines
FROM ranked r LEFT JOIN dim_products p USING (product_id) WHERE r.rank <= 100
"""

CLIENT_FIRST_ORDER_COHORTS = f"""
WITH {_PUBLISHED},
active AS (SELECT DISTINCT client_id, date_trunc('month', order_date)::DATE AS month
           FROM fact_orders),
first AS (SELECT client_id, min(month) AS cohort_month FROM active GROUP BY client_id)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
       count(*) AS clients
FROM active JOIN first USING (client_id) GROUP BY ALL
"""

PRODUCTS_NEVER_ORDERED = f"""
WITH {_PUBLISHED}
SELECT product_id, product_name FROM dim_products
WHERE product_id NOT IN (SELECT product_id FROM fact_orders)
"""

ORPHAN_ORDER_REFERENCES = f"""
WITH {_PUBLISHED},
flagged AS (
  SELECT order_id, client_id, product_id, order_date,
         product_id NOT IN (SELECT product_id FROM dim_products) AS missing_product,
         client_id NOT IN (SELECT client_id FROM dim_clients) AS missing_client
  FROM fact_orders
)
SELECT * FROM flagged WHERE missing_product OR missing_client
"""

ORPHAN_PRODUCT_REFERENCES = f"""
WITH {_PUBLISHED},
flagged AS (
  SELECT product_id, aisle_id, department_id,
         aisle_id NOT IN (SELECT aisle_id FROM dim_aisles) AS missing_aisle,
         department_id NOT IN (SELECT department_id FROM dim_departments) AS missing_department
  FROM dim_products
)
SELECT * FROM flagged WHERE missing_aisle OR missing_department
"""

RUN_DATE_PATHS = """
SELECT DISTINCT run_date,
       strftime(run_date, '%Y') || '/' || year(run_date) || '_' || month(run_date) || '/'
       || year(run_date) || '_' || month(run_date) || '_' || day(run_date) AS path
FROM feed_responses
"""

CLASSIFIED_FEED_RESPONSES = """
SELECT response_id, run_date, page, status,
       CASE WHEN status BETWEEN 200 AND 299 AND json_valid(body)
                 AND NOT (json_type(body) = 'OBJECT'
                          AND list_contains(json_keys(body), 'message'))
            THEN 'data' ELSE 'error' END AS outcome
FROM feed_responses
"""

DIM_TIME_OF_ORDER_YEARS = f"""
WITH {_PUBLISHED},
bounds AS (SELECT make_date(year(min(order_date)), 1, 1) AS lo,
                  make_date(year(max(order_date)) + 1, 1, 1) AS hi FROM fact_orders),
days AS (SELECT unnest(range(lo, hi, INTERVAL 1 DAY)) AS d FROM bounds)
SELECT d::DATE AS action_date, CAST(isodow(d) AS INT) AS DayWeek, CAST(day(d) AS INT) AS DayMonth,
       CAST(date_diff('day', date_trunc('quarter', d)::DATE, d::DATE) + 1 AS INT) AS DayQuarter,
       CAST(dayofyear(d) AS INT) AS DayYear, dayname(d) AS DayName,
       CAST((day(d) - 1) // 7 + 1 AS INT) AS WeekMonth,
       CAST((date_diff('day', date_trunc('quarter', d)::DATE, d::DATE)) // 7 + 1 AS INT)
         AS WeekQuarter,
       CAST(weekofyear(d) AS INT) AS WeekYear, CAST((month(d) - 1) % 3 + 1 AS INT) AS MonthQuarter,
       CAST(month(d) AS INT) AS MonthYear, monthname(d) AS MonthName,
       CAST(quarter(d) AS INT) AS QuarterYear, 'Q' || quarter(d) AS QuarterName,
       CAST(year(d) AS INT) AS Year
FROM days
"""

DAILY_SALES_CALENDAR = f"""
WITH {_PUBLISHED}, cal AS ({DIM_TIME_OF_ORDER_YEARS})
SELECT action_date, DayName, WeekYear, count(f.order_id) AS lines,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units
FROM cal LEFT JOIN fact_orders f ON f.order_date = cal.action_date
GROUP BY ALL
"""

# ---- Feed path -------------------------------------------------------------

_FEED = f"""
classified AS ({CLASSIFIED_FEED_RESPONSES.replace("SELECT response_id,", "SELECT fetched_at, body, response_id,")}),
landed AS (
  SELECT run_date, page, response_id, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, page
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM classified WHERE outcome = 'data')
  WHERE rn = 1
),
elements AS (
  SELECT run_date, page, response_id,
         unnest(CASE WHEN json_type(body) = 'ARRAY' THEN from_json(body, '["JSON"]')
                     ELSE [body::JSON] END) AS r
  FROM landed
),
parsed AS (
  SELECT run_date, page, response_id,
         CASE WHEN json_type(r, '$.date') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(r, '$.date'),
                                         '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(json_extract_string(r, '$.date') AS DATE) END AS date,
         CASE WHEN json_type(r, '$.product_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(r, '$.product_id') AS BIGINT) END AS product_id
  FROM elements
),
silver AS (
  SELECT DISTINCT run_date, date, product_id FROM parsed
  WHERE date IS NOT NULL AND product_id IS NOT NULL
),
fact_oos AS (
  SELECT CAST(product_id AS INT) AS product_id, date AS oos_date, run_date FROM silver
  WHERE product_id {_INT}
)"""

LANDED_FEED_PAYLOADS = f"WITH {_FEED} SELECT * FROM landed"
LANDED_FEED_ERRORS = (f"WITH {_FEED} SELECT response_id, run_date, page, status, body "
                      "FROM classified WHERE outcome = 'error'")
PARSED_FEED_RECORDS = f"WITH {_FEED} SELECT * FROM parsed"
REFINED_FEED_ALL_DAYS = f"WITH {_FEED} SELECT * FROM silver"
REFINED_FEED_2021_09_01 = f"WITH {_FEED} SELECT * FROM silver WHERE run_date = DATE '2021-09-01'"
PUBLISHED_FACT_OOS = f"WITH {_FEED} SELECT product_id, oos_date FROM fact_oos"
FACT_OOS_2021_08_30_TO_09_02 = (
    f"WITH {_FEED} SELECT product_id, oos_date FROM fact_oos "
    "WHERE run_date BETWEEN DATE '2021-08-30' AND DATE '2021-09-02'")
FACT_OOS_2021_08_30_TO_09_01 = (
    f"WITH {_FEED} SELECT product_id, oos_date FROM fact_oos "
    "WHERE run_date BETWEEN DATE '2021-08-30' AND DATE '2021-09-01'")
FACT_OOS_2021_08_30_TO_11_30 = (
    f"WITH {_FEED} SELECT product_id, oos_date FROM fact_oos "
    "WHERE run_date BETWEEN DATE '2021-08-30' AND DATE '2021-11-30'")

REJECTED_FEED_RECORDS = f"""
WITH {_FEED}, checked AS (
  SELECT *, {_reasons(_null("date"), _null("product_id"), _range("product_id"))} AS reasons
  FROM parsed)
SELECT * FROM checked WHERE len(reasons) > 0
"""

PRODUCT_OOS_DAYS = f"""
WITH {_FEED}
SELECT product_id, count(DISTINCT oos_date) AS oos_days, count(*) AS reports,
       min(oos_date) AS first_oos_date, max(oos_date) AS last_oos_date
FROM fact_oos GROUP BY product_id
"""

OOS_EPISODES = f"""
WITH {_FEED},
days AS (SELECT DISTINCT product_id, oos_date FROM fact_oos),
islands AS (
  SELECT product_id, oos_date,
         oos_date - CAST(row_number() OVER (PARTITION BY product_id ORDER BY oos_date) AS INT)
           AS island
  FROM days)
SELECT product_id, min(oos_date) AS start_date, max(oos_date) AS end_date,
       CAST(max(oos_date) - min(oos_date) + 1 AS INT) AS days
FROM islands GROUP BY product_id, island
"""

ORDERS_ON_OOS_DAYS = f"""
WITH {_PUBLISHED}, {_FEED}
SELECT product_id, order_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM fact_orders
WHERE (product_id, order_date) IN (SELECT (product_id, oos_date) FROM fact_oos)
GROUP BY product_id, order_date
"""

LATE_FEED_RECORDS_REPORT = f"""
WITH {_FEED}
SELECT run_date, count(*) AS rows, count(*) FILTER (WHERE date < run_date) AS early_rows,
       count(*) FILTER (WHERE date = run_date) AS same_day_rows,
       count(*) FILTER (WHERE date > run_date) AS later_rows,
       CAST(run_date - min(date) AS INT) AS max_lag_days
FROM silver GROUP BY run_date
"""

FEED_LOAD_REPORT = f"""
WITH {_FEED},
r AS (SELECT run_date, count(*) AS responses,
             count(*) FILTER (WHERE outcome = 'error') AS errors
      FROM classified GROUP BY run_date),
l AS (SELECT run_date, count(*) AS n FROM landed GROUP BY run_date),
p AS (SELECT run_date, count(*) AS n FROM parsed GROUP BY run_date),
s AS (SELECT run_date, count(*) AS n FROM silver GROUP BY run_date)
SELECT r.run_date, r.responses, r.errors, coalesce(l.n, 0) AS pages_landed,
       coalesce(p.n, 0) AS records, coalesce(s.n, 0) AS silver_rows,
       CASE WHEN coalesce(l.n, 0) > 0 THEN 'loaded' ELSE 'no_data' END AS status
FROM r LEFT JOIN l USING (run_date) LEFT JOIN p USING (run_date) LEFT JOIN s USING (run_date)
"""

FEED_REFETCH_DIFFS = f"""
WITH {_FEED},
data AS (SELECT *, CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 1 END
                     AS n_records
         FROM classified WHERE outcome = 'data'),
ranked AS (
  SELECT *, row_number() OVER w_first AS first_rank, row_number() OVER w_last AS last_rank,
         count(*) OVER (PARTITION BY run_date, page) AS data_responses
  FROM data
  WINDOW w_first AS (PARTITION BY run_date, page ORDER BY fetched_at, response_id),
         w_last AS (PARTITION BY run_date, page ORDER BY fetched_at DESC, response_id DESC))
SELECT f.run_date, f.page, f.data_responses, f.response_id AS first_response_id,
       l.response_id AS latest_response_id, f.body = l.body AS same_body,
       CAST(f.n_records AS BIGINT) AS records_first, CAST(l.n_records AS BIGINT) AS records_latest
FROM ranked f JOIN ranked l ON f.run_date = l.run_date AND f.page = l.page
WHERE f.first_rank = 1 AND l.last_rank = 1 AND f.data_responses >= 2
"""

OOS_DAILY_COUNTS = f"""
WITH {_FEED}
SELECT date AS oos_date, count(DISTINCT product_id) AS products FROM silver GROUP BY date
"""

QUANTITY_PERCENTILES_BY_DEPARTMENT = f"""
WITH {_PUBLISHED},
q AS (SELECT department_id, list_sort(list(quantity)) AS v, count(*) AS lines
      FROM fact_orders JOIN dim_products USING (product_id) GROUP BY department_id)
SELECT department_id, lines, v[CAST(ceil(0.5 * lines) AS BIGINT)] AS p50,
       v[CAST(ceil(0.9 * lines) AS BIGINT)] AS p90, v[CAST(ceil(0.99 * lines) AS BIGINT)] AS p99
FROM q
"""

# ---- Per-table load reports -------------------------------------------------

_COUNTS = f"""
{_PUBLISHED},
tables AS (SELECT DISTINCT table_name FROM ({DISCOVER_SOURCE_TABLES})),
counts AS (
  SELECT 'shop_aisles' AS t, (SELECT count(*) FROM shop_aisles) AS source,
         (SELECT count(*) FROM silver_aisles) AS silver, (SELECT count(*) FROM dim_aisles) AS wh,
         'dim_aisles' AS target
  UNION ALL SELECT 'shop_clients', (SELECT count(*) FROM shop_clients),
         (SELECT count(*) FROM shop_clients), (SELECT count(*) FROM dim_clients), 'dim_clients'
  UNION ALL SELECT 'shop_departments', (SELECT count(*) FROM shop_departments),
         (SELECT count(*) FROM silver_departments), (SELECT count(*) FROM dim_departments),
         'dim_departments'
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
         (SELECT count(*) FROM ({REFINED_ORDERS})), (SELECT count(*) FROM fact_orders),
         'fact_orders'
  UNION ALL SELECT 'shop_products', (SELECT count(*) FROM shop_products),
         (SELECT count(*) FROM silver_products), (SELECT count(*) FROM dim_products),
         'dim_products'
  UNION ALL SELECT 'shop_stores', (SELECT count(*) FROM shop_stores),
         (SELECT count(*) FROM shop_stores), (SELECT count(*) FROM shop_stores), 'dim_stores'
),
loaded AS (SELECT * FROM counts WHERE t IN (SELECT table_name FROM tables))"""

SNAPSHOT_ALL_TABLES_2021_11_17 = (
    f"WITH {_COUNTS} SELECT t AS table_name, DATE '2021-11-17' AS run_date, source AS rows "
    "FROM loaded")
REFINE_ALL_TABLES = f"WITH {_COUNTS} SELECT t AS table_name, silver AS rows FROM loaded"
PUBLISH_ALL_TABLES = (f"WITH {_COUNTS} SELECT t AS table_name, target, wh AS rows, "
                      "silver - wh AS rejected FROM loaded")
LOAD_DATABASE_REPORT = f"""
WITH {_COUNTS}
SELECT 'bronze' AS stage, t AS table_name, source AS rows FROM loaded
UNION ALL SELECT 'silver', t, silver FROM loaded
UNION ALL SELECT 'warehouse', t, wh FROM loaded
"""
RECONCILED_LOAD_COUNTS = (
    f"WITH {_COUNTS} SELECT t AS table_name, source AS source_rows, source AS bronze_rows, "
    "silver AS silver_rows, wh AS warehouse_rows, silver - wh AS rejected_rows FROM loaded")

# ---- Source checks -----------------------------------------------------------

RECORDED_FEED_RESPONSES = "SELECT * FROM feed_responses"


def _expected_columns() -> str:
    from larder.schemas import EXPECTED_SOURCE_TYPES
    return ", ".join(f"('{t}', '{c}', '{ty}')" for t, cols in EXPECTED_SOURCE_TYPES.items()
                     for c, ty in cols.items())


def _expected_tables() -> str:
    from larder.schemas import EXPECTED_SOURCE_TYPES
    return ", ".join(f"'{t}'" for t in EXPECTED_SOURCE_TYPES)


VALIDATED_SOURCE_SCHEMAS = f"""
WITH expected(table_name, column_name, expected_type) AS (VALUES {_expected_columns()}),
actual AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'STRING' WHEN 'INTEGER' THEN 'INT'
              ELSE data_type END AS actual_type
  FROM information_schema.columns WHERE table_name IN ({_expected_tables()}))
SELECT table_name, column_name, expected_type, actual_type,
       CASE WHEN expected_type IS NULL THEN 'extra' WHEN actual_type IS NULL THEN 'missing'
            WHEN expected_type <> actual_type THEN 'type_changed' ELSE 'ok' END AS status
FROM expected FULL JOIN actual USING (table_name, column_name)
"""
