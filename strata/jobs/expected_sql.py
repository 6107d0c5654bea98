"""SQL (DuckDB dialect) stating what the jobs compute, where SQL can state it.

Each constant computes what the job of the same purpose returns, over the
landed tables registered as views under their own names (order_lines_raw,
golden_sales_prior, load_runs). The tests run them in DuckDB and compare the
rows with the Spark jobs.
"""

from __future__ import annotations

# The pinned clock of the jobs.
RUN_TS = "TIMESTAMP '2025-01-01 06:00:00'"
AS_OF = "DATE '2025-01-01'"

EXPORT_COLUMNS = (
    "row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, "
    "segment, country, city, state, postal_code, region, product_id, category, "
    "sub_category, product_name, sales"
)


def _piece(col: str, i: int) -> str:
    return f"NULLIF(string_split({col}, '/')[{i}], '')"


def _pad(col: str) -> str:
    n = f"TRY_CAST(trim({col}) AS INTEGER)"
    return f"CASE WHEN {n} IS NOT NULL THEN printf('%02d', {n}) END"


def _date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END")


def _amount(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END")


BRONZE_ROWS = f"""
SELECT *, source_file AS file_path, {RUN_TS} AS execution_datetime,
       {_piece('order_date', 3)} AS year, {_piece('order_date', 2)} AS month,
       {_piece('order_date', 1)} AS day
FROM order_lines_raw
"""

SILVER_ROWS = f"""
WITH bronze AS ({BRONZE_ROWS}),
deduped AS (
  SELECT {EXPORT_COLUMNS}, year, month, day, min(file_path) AS file_path
  FROM bronze GROUP BY ALL
)
SELECT row_id, order_id, {_date('order_date')} AS order_date,
       {_date('ship_date')} AS ship_date, ship_mode, customer_id, customer_name, segment,
       country, city, state, postal_code, region, product_id, category, sub_category,
       product_name, {_amount('sales')} AS sales, file_path, {RUN_TS} AS execution_datetime,
       year, {_pad('month')} AS month, {_pad('day')} AS day
FROM deduped
"""

SHIPMENT_KEY = "order_id, order_date, shipment_date, shipment_mode, city, year, month, day"

SHIPMENT_CANDIDATES = f"""
SELECT DISTINCT order_id, order_date, ship_date AS shipment_date, ship_mode AS shipment_mode,
       city, year, month, day
FROM ({SILVER_ROWS})
"""

# New shipments of silver against the prior sales table, nulls matching.
SALES_DELTA_TUPLES = f"""
SELECT * FROM ({SHIPMENT_CANDIDATES})
EXCEPT
SELECT {SHIPMENT_KEY} FROM golden_sales_prior
"""


def customer_window_counts(windows=(5, 15, 30), exclude_future: bool = False,
                           distinct_orders: bool = False, dataset_root: str | None = None) -> str:
    """The customer summary; its lineage columns only when ``dataset_root``
    is given."""
    age = f"date_diff('day', order_date, {AS_OF})"
    lower = f" AND {age} >= 0" if exclude_future else ""
    if distinct_orders:
        cols = ",\n       ".join(
            f"count(DISTINCT order_id) FILTER (WHERE {age} <= {n}{lower}) "
            f"AS quantity_of_orders_last_{n}_days" for n in windows)
        total = "count(DISTINCT order_id) AS total_quantity_of_orders"
    else:
        cols = ",\n       ".join(
            f"count(*) FILTER (WHERE {age} <= {n}{lower}) AS quantity_of_orders_last_{n}_days"
            for n in windows)
        total = "count(*) AS total_quantity_of_orders"
    lineage = (f", '{dataset_root}' AS file_path, {RUN_TS} AS execution_datetime"
               if dataset_root is not None else "")
    return f"""
WITH g AS (
  SELECT customer_id, customer_name, segment, country,
       {cols},
       {total}
  FROM ({SILVER_ROWS}) GROUP BY customer_id, customer_name, segment, country
)
SELECT customer_id, string_split(customer_name, ' ')[1] AS customer_first_name,
       string_split(customer_name, ' ')[2] AS customer_last_name,
       segment AS customer_segment, country,
       {", ".join(f"quantity_of_orders_last_{n}_days" for n in windows)},
       total_quantity_of_orders{lineage}
FROM g
"""


CUSTOMER_WINDOW_COUNTS = customer_window_counts()

CUSTOMER_TRAILING_LINES = f"""
SELECT customer_id,
       count(*) FILTER (WHERE date_diff('day', order_date, {AS_OF}) <= 7) AS lines_7d,
       count(*) FILTER (WHERE date_diff('day', order_date, {AS_OF}) <= 28) AS lines_28d,
       count(*) FILTER (WHERE date_diff('day', order_date, {AS_OF}) <= 90) AS lines_90d,
       count(*) FILTER (WHERE date_diff('day', order_date, {AS_OF}) <= 365) AS lines_365d,
       count(*) AS lines_total
FROM ({SILVER_ROWS}) GROUP BY customer_id
"""

DUPLICATE_LANDED_ROWS = f"""
SELECT row_id, order_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM order_lines_raw GROUP BY {EXPORT_COLUMNS} HAVING count(*) > 1
"""

PARSE_FAILURES = f"""
WITH d AS (
  SELECT {EXPORT_COLUMNS}, min(source_file) AS file_path FROM order_lines_raw GROUP BY ALL
), f AS (
  SELECT *, order_date IS NOT NULL AND ({_date('order_date')}) IS NULL AS od,
         ship_date IS NOT NULL AND ({_date('ship_date')}) IS NULL AS sd,
         sales IS NOT NULL AND ({_amount('sales')}) IS NULL AS sa
  FROM d
)
SELECT row_id, order_id, file_path, order_date AS order_date_text,
       ship_date AS ship_date_text, sales AS sales_text,
       list_filter([CASE WHEN od THEN 'order_date' END, CASE WHEN sd THEN 'ship_date' END,
                    CASE WHEN sa THEN 'sales' END], lambda x: x IS NOT NULL) AS reasons
FROM f WHERE od OR sd OR sa
"""

PARTITION_KEY_ANOMALIES = f"""
SELECT year, month, day, count(*) AS lines, count(order_date) AS dated_lines
FROM ({SILVER_ROWS})
WHERE NOT coalesce(regexp_full_match(year, '[0-9]{{4}}')
                   AND regexp_full_match(month, '0[1-9]|1[0-2]')
                   AND regexp_full_match(day, '[0-9]{{2}}')
                   AND try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d') IS NOT NULL,
                   false)
GROUP BY year, month, day
"""

PARTITIONS_TOUCHED_BY_FILE = f"""
SELECT source_file, year, {_pad('month')} AS month, {_pad('day')} AS day, count(*) AS lines
FROM ({BRONZE_ROWS}) GROUP BY ALL
"""

LATE_ARRIVALS = f"""
WITH k AS (
  SELECT source_file, landed_at, {_piece('order_date', 3)} AS year,
         {_pad(_piece('order_date', 2))} AS month, {_pad(_piece('order_date', 1))} AS day
  FROM order_lines_raw
), f AS (
  SELECT *, min(landed_at) OVER (PARTITION BY year, month, day) AS first_landed
  FROM k
)
SELECT year, month, day, count(*) AS lines, count(DISTINCT source_file) AS files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(*) FILTER (WHERE date_diff('day', CAST(timezone('UTC', first_landed) AS DATE),
                                        CAST(timezone('UTC', landed_at) AS DATE)) > 1) AS late_lines
FROM f GROUP BY year, month, day
"""

LANDING_FILE_PROFILE = f"""
SELECT source_file, min(landed_at) AS landed_at, count(*) AS lines,
       count(DISTINCT order_id) AS orders,
       min({_date('order_date')}) AS min_order_date, max({_date('order_date')}) AS max_order_date,
       count(*) FILTER (WHERE order_date IS NOT NULL AND ({_date('order_date')}) IS NULL)
         AS bad_dates,
       count(*) FILTER (WHERE sales IS NOT NULL AND ({_amount('sales')}) IS NULL) AS bad_amounts,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customers
FROM order_lines_raw GROUP BY source_file
"""

CUSTOMER_IDENTITY_CONFLICTS = f"""
SELECT customer_id, count(DISTINCT (customer_name, segment, country)) AS variants,
       count(*) AS lines
FROM ({SILVER_ROWS}) WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT (customer_name, segment, country)) > 1
"""

TARGET_DUPLICATES = f"""
SELECT {SHIPMENT_KEY}, count(*) AS copies, min(execution_datetime) AS first_loaded,
       max(execution_datetime) AS last_loaded
FROM golden_sales_prior GROUP BY ALL HAVING count(*) > 1
"""

SALES_DRY_RUN = f"""
SELECT year, month, day, count(*) AS would_append FROM ({SALES_DELTA_TUPLES})
GROUP BY year, month, day
"""

DELETED_SHIPMENTS = f"""
SELECT p.* FROM golden_sales_prior p
WHERE NOT EXISTS (
  SELECT 1 FROM ({SHIPMENT_CANDIDATES}) c
  WHERE c.order_id IS NOT DISTINCT FROM p.order_id
    AND c.order_date IS NOT DISTINCT FROM p.order_date
    AND c.shipment_date IS NOT DISTINCT FROM p.shipment_date
    AND c.shipment_mode IS NOT DISTINCT FROM p.shipment_mode
    AND c.city IS NOT DISTINCT FROM p.city
    AND c.year IS NOT DISTINCT FROM p.year
    AND c.month IS NOT DISTINCT FROM p.month
    AND c.day IS NOT DISTINCT FROM p.day)
"""

BRONZE_SILVER_RECONCILIATION = f"""
WITH b AS (
  SELECT year, {_pad('month')} AS month, {_pad('day')} AS day, count(*) AS bronze_rows
  FROM ({BRONZE_ROWS}) GROUP BY ALL
), s AS (
  SELECT year, month, day, count(*) AS silver_rows FROM ({SILVER_ROWS}) GROUP BY ALL
)
SELECT s.year, s.month, s.day, b.bronze_rows, s.silver_rows,
       b.bronze_rows - s.silver_rows AS removed
FROM s JOIN b ON s.year IS NOT DISTINCT FROM b.year AND s.month IS NOT DISTINCT FROM b.month
             AND s.day IS NOT DISTINCT FROM b.day
"""

TARGET_SILVER_RECONCILIATION = f"""
WITH c AS (SELECT *, 1 AS is_c, 0 AS t FROM ({SHIPMENT_CANDIDATES})),
p AS (SELECT {SHIPMENT_KEY}, 0 AS is_c, 1 AS t FROM golden_sales_prior),
u AS (
  SELECT {SHIPMENT_KEY}, max(is_c) AS is_c, sum(t) AS t
  FROM (SELECT * FROM c UNION ALL SELECT * FROM p) GROUP BY ALL
)
SELECT year, month, day, count(*) FILTER (WHERE is_c = 1) AS candidates,
       CAST(sum(t) AS BIGINT) AS target_rows,
       count(*) FILTER (WHERE is_c = 1 AND t = 0) AS missing,
       CAST(coalesce(sum(t) FILTER (WHERE is_c = 0), 0) AS BIGINT) AS extra
FROM u GROUP BY year, month, day
"""

SHIPMENT_SOURCE_FILES = f"""
SELECT order_id, {_date('order_date')} AS order_date, {_date('ship_date')} AS shipment_date,
       ship_mode AS shipment_mode, city, {_piece('order_date', 3)} AS year,
       {_pad(_piece('order_date', 2))} AS month, {_pad(_piece('order_date', 1))} AS day,
       list_sort(list(DISTINCT source_file)) AS files, count(*) AS lines
FROM order_lines_raw GROUP BY ALL
"""


SILVER_COLUMNS = (
    EXPORT_COLUMNS + ", file_path, execution_datetime, year, month, day"
).split(", ")

SILVER_NULL_PROFILE = f"""
WITH s AS ({SILVER_ROWS})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) AS rows FROM s" for c in SILVER_COLUMNS)

# The split point of the two-step jobs: rows landed before it form the
# earlier load.
SPLIT = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

SILVER_OF_TOUCHED_PARTITIONS = f"""
WITH s AS ({SILVER_ROWS}),
t AS (
  SELECT DISTINCT {_piece('order_date', 3)} AS year, {_pad(_piece('order_date', 2))} AS month,
         {_pad(_piece('order_date', 1))} AS day
  FROM order_lines_raw WHERE landed_at >= {SPLIT}
)
SELECT s.* FROM s WHERE EXISTS (
  SELECT 1 FROM t WHERE t.year IS NOT DISTINCT FROM s.year
    AND t.month IS NOT DISTINCT FROM s.month AND t.day IS NOT DISTINCT FROM s.day)
"""

BRONZE_OF_NEW_FILES = f"""
SELECT * FROM ({BRONZE_ROWS}) b
WHERE source_file NOT IN (
  SELECT DISTINCT source_file FROM order_lines_raw WHERE landed_at < {SPLIT})
"""

SILVER_OF_MONTH = f"""
SELECT * FROM ({SILVER_ROWS}) WHERE year = '2023' AND month = '03'
"""

PRIOR_SALES = "SELECT * FROM golden_sales_prior"

# The building blocks, one statement each.

DATE_PARTITION_KEYS = f"""
SELECT row_id, source_file, order_date, {_piece('order_date', 3)} AS year,
       {_piece('order_date', 2)} AS month, {_piece('order_date', 1)} AS day
FROM order_lines_raw
"""

PADDED_PARTITION_KEYS = f"""
SELECT row_id, source_file, {_piece('order_date', 3)} AS year,
       {_pad(_piece('order_date', 2))} AS month, {_pad(_piece('order_date', 1))} AS day
FROM order_lines_raw
"""

PARSED_DATES = f"""
SELECT row_id, source_file, order_date AS order_date_text, {_date('order_date')} AS order_date,
       ship_date AS ship_date_text, {_date('ship_date')} AS ship_date
FROM order_lines_raw
"""

PARSED_AMOUNTS = f"""
SELECT row_id, source_file, sales AS sales_text, {_amount('sales')} AS sales
FROM order_lines_raw
"""

SPLIT_NAMES = """
SELECT DISTINCT customer_name, string_split(customer_name, ' ')[1] AS customer_first_name,
       string_split(customer_name, ' ')[2] AS customer_last_name
FROM order_lines_raw
"""

DEDUPED_LANDED_ROWS = f"""
SELECT {EXPORT_COLUMNS}, min(source_file) AS file_path FROM order_lines_raw GROUP BY ALL
"""

SHIPMENTS_EXCEPT_ALL_PRIOR = f"""
SELECT * FROM ({SHIPMENT_CANDIDATES})
EXCEPT ALL
SELECT {SHIPMENT_KEY} FROM golden_sales_prior
"""

CUSTOMER_GROUP_LINES = f"""
SELECT customer_id, customer_name, segment, country, count(*) AS total_quantity_of_orders
FROM ({SILVER_ROWS}) GROUP BY customer_id, customer_name, segment, country
"""

CUSTOMER_GROUP_WINDOW_LINES = f"""
SELECT customer_id, customer_name, segment, country,
       count(*) FILTER (WHERE date_diff('day', order_date, {AS_OF}) <= 5)
         AS quantity_of_orders_last_5_days,
       count(*) FILTER (WHERE date_diff('day', order_date, {AS_OF}) <= 15)
         AS quantity_of_orders_last_15_days,
       count(*) FILTER (WHERE date_diff('day', order_date, {AS_OF}) <= 30)
         AS quantity_of_orders_last_30_days,
       count(*) AS total_quantity_of_orders
FROM ({SILVER_ROWS}) GROUP BY customer_id, customer_name, segment, country
"""

PRIOR_SHIPMENT_COLUMNS = f"SELECT {SHIPMENT_KEY} FROM golden_sales_prior"

RUN_STAMPED_ROWS = f"SELECT row_id, source_file, {RUN_TS} AS execution_datetime FROM order_lines_raw"

SILVER_AGES = f"""
SELECT row_id, file_path, order_date, date_diff('day', order_date, {AS_OF}) AS age
FROM ({SILVER_ROWS})
"""

SILVER_RECENCY_FLAGS = f"""
SELECT row_id, file_path, order_date,
       date_diff('day', order_date, {AS_OF}) <= 5 AS last_5_days,
       date_diff('day', order_date, {AS_OF}) <= 15 AS last_15_days,
       date_diff('day', order_date, {AS_OF}) <= 30 AS last_30_days
FROM ({SILVER_ROWS})
"""

RENAMED_SHIPMENT_COLUMNS = f"""
SELECT order_id, ship_date AS shipment_date, ship_mode AS shipment_mode,
       segment AS customer_segment
FROM ({SILVER_ROWS})
"""

CANDIDATES_WITH_ROOT = f"""
SELECT *, 'lake/silver/sales_dataset' AS file_path FROM ({SHIPMENT_CANDIDATES})
"""

# The run clock as an instant, for unions with stored instants.
RUN_INSTANT = "TIMESTAMPTZ '2025-01-01 06:00:00+00'"

# Distinct landed rows with the landing time of their first copy.
_FIRST_LANDED_ROWS = f"""
SELECT {EXPORT_COLUMNS}, min(landed_at) AS first_landed FROM order_lines_raw GROUP BY ALL
"""

CUSTOMER_SUMMARIES_PER_RUN = f"""
WITH d AS ({_FIRST_LANDED_ROWS}),
s AS (
  SELECT r.run_id, r.as_of, r.run_ts, d.customer_id, d.customer_name, d.segment, d.country,
         {_date('d.order_date')} AS order_date
  FROM load_runs r JOIN d ON d.first_landed < r.landed_until
)
SELECT run_id, customer_id, string_split(customer_name, ' ')[1] AS customer_first_name,
       string_split(customer_name, ' ')[2] AS customer_last_name,
       segment AS customer_segment, country,
       count(*) FILTER (WHERE date_diff('day', order_date, as_of) <= 5)
         AS quantity_of_orders_last_5_days,
       count(*) FILTER (WHERE date_diff('day', order_date, as_of) <= 15)
         AS quantity_of_orders_last_15_days,
       count(*) FILTER (WHERE date_diff('day', order_date, as_of) <= 30)
         AS quantity_of_orders_last_30_days,
       count(*) AS total_quantity_of_orders,
       'lake/silver/sales_dataset' AS file_path, run_ts AS execution_datetime
FROM s GROUP BY run_id, as_of, run_ts, customer_id, customer_name, segment, country
"""

MULTI_VERSION_ORDERS = f"""
WITH t AS (
  SELECT {SHIPMENT_KEY}, execution_datetime FROM golden_sales_prior
  UNION ALL
  SELECT *, {RUN_INSTANT} FROM ({SALES_DELTA_TUPLES})
), v AS (
  SELECT {SHIPMENT_KEY}, min(execution_datetime) AS f, max(execution_datetime) AS l
  FROM t GROUP BY ALL
)
SELECT order_id, count(*) AS versions, min(f) AS first_loaded, max(l) AS last_loaded
FROM v GROUP BY order_id HAVING count(*) > 1
"""

_PRIOR_AND_DELTA_COUNTS = f"""
p AS (SELECT count(*) AS n FROM golden_sales_prior),
d AS (SELECT count(*) AS n FROM ({SALES_DELTA_TUPLES}))
"""

LAYER_ROW_COUNTS = f"""
WITH {_PRIOR_AND_DELTA_COUNTS}
SELECT 'bronze' AS dataset, (SELECT count(*) FROM order_lines_raw) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM ({SILVER_ROWS}))
UNION ALL SELECT 'sales_delta', (SELECT n FROM d)
UNION ALL SELECT 'sales', (SELECT n FROM p) + (SELECT n FROM d)
UNION ALL SELECT 'customer', (SELECT count(*) FROM ({CUSTOMER_WINDOW_COUNTS}))
"""

SAVE_MODE_OUTCOMES = f"""
WITH {_PRIOR_AND_DELTA_COUNTS}
SELECT 'append' AS mode, 'written' AS outcome, p.n + d.n AS rows_after FROM p, d
UNION ALL SELECT 'overwrite', 'written', d.n FROM d
UNION ALL SELECT 'ignore', 'skipped', p.n FROM p
UNION ALL SELECT 'errorifexists', 'error', p.n FROM p
"""

GUARDED_APPEND_CALLS = f"""
WITH {_PRIOR_AND_DELTA_COUNTS}
SELECT 1 AS call, d.n AS appended, p.n + d.n AS target_rows, d.n > 0 AS new_files FROM p, d
UNION ALL SELECT 2, 0, p.n + d.n, false FROM p, d
"""

RUN_REPLAY_COUNTS = f"""
WITH runs AS (
  SELECT run_id, landed_until, lag(landed_until) OVER (ORDER BY run_id) AS previous_until
  FROM load_runs
),
r AS ({_FIRST_LANDED_ROWS}),
tuples AS (
  SELECT order_id, {_date('order_date')} AS order_date, {_date('ship_date')} AS shipment_date,
         ship_mode AS shipment_mode, city, {_piece('order_date', 3)} AS year,
         {_pad(_piece('order_date', 2))} AS month, {_pad(_piece('order_date', 1))} AS day,
         min(first_landed) AS first_landed
  FROM r GROUP BY ALL
),
fresh AS (
  SELECT t.* FROM tuples t WHERE NOT EXISTS (
    SELECT 1 FROM golden_sales_prior p
    WHERE p.order_id IS NOT DISTINCT FROM t.order_id
      AND p.order_date IS NOT DISTINCT FROM t.order_date
      AND p.shipment_date IS NOT DISTINCT FROM t.shipment_date
      AND p.shipment_mode IS NOT DISTINCT FROM t.shipment_mode
      AND p.city IS NOT DISTINCT FROM t.city AND p.year IS NOT DISTINCT FROM t.year
      AND p.month IS NOT DISTINCT FROM t.month AND p.day IS NOT DISTINCT FROM t.day)
)
SELECT run_id,
  (SELECT count(*) FROM order_lines_raw o WHERE o.landed_at < runs.landed_until) AS lines_seen,
  (SELECT count(*) FROM r WHERE r.first_landed < runs.landed_until) AS silver_rows,
  (SELECT count(*) FROM fresh f WHERE f.first_landed < runs.landed_until
     AND (runs.previous_until IS NULL OR f.first_landed >= runs.previous_until)) AS appended,
  (SELECT count(*) FROM golden_sales_prior)
    + (SELECT count(*) FROM fresh f WHERE f.first_landed < runs.landed_until) AS target_rows,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_name, segment, country FROM r
                         WHERE r.first_landed < runs.landed_until)) AS customers
FROM runs
"""

# The silver dataset as golden rows record it.
SILVER_LINEAGE = "'lake/silver/sales_dataset'"

_GOLDEN_COLUMNS = (
    f"order_id, order_date, shipment_date, shipment_mode, city, {SILVER_LINEAGE} AS file_path, "
    f"{RUN_TS} AS execution_datetime, year, month, day"
)

APPENDED_SALES = f"SELECT {_GOLDEN_COLUMNS} FROM ({SALES_DELTA_TUPLES})"

FIRST_LOAD_SALES = f"SELECT {_GOLDEN_COLUMNS} FROM ({SHIPMENT_CANDIDATES})"

SALES_AFTER_LOAD = f"""
SELECT order_id, order_date, shipment_date, shipment_mode, city, file_path,
       execution_datetime, year, month, day FROM golden_sales_prior
UNION ALL
SELECT order_id, order_date, shipment_date, shipment_mode, city, {SILVER_LINEAGE},
       {RUN_INSTANT}, year, month, day FROM ({SALES_DELTA_TUPLES})
"""

PARTIAL_BATCH_SALES = f"""
SELECT {_GOLDEN_COLUMNS} FROM (
  SELECT DISTINCT order_id, order_date, ship_date AS shipment_date, ship_mode AS shipment_mode,
         city, year, month, day
  FROM ({SILVER_ROWS.replace("FROM order_lines_raw", f"FROM order_lines_raw WHERE landed_at >= {SPLIT}")})
  EXCEPT
  SELECT {SHIPMENT_KEY} FROM golden_sales_prior
)
"""

CUSTOMER_SUMMARY = customer_window_counts(dataset_root="lake/silver/sales_dataset")

LANDED_ROWS = "SELECT * FROM order_lines_raw"

LANDED_EXPORT_COLUMNS = f"SELECT {EXPORT_COLUMNS} FROM order_lines_raw"

CURRENT_LINES = f"""
SELECT row_id, order_id, {_date('order_date')} AS order_date,
       {_date('ship_date')} AS ship_date, ship_mode, customer_id, customer_name, segment,
       country, city, state, postal_code, region, product_id, category, sub_category,
       product_name, {_amount('sales')} AS sales, source_file AS file_path, landed_at,
       CASE WHEN landed_at < TIMESTAMP '2024-07-01' THEN TIMESTAMP '2024-07-01 06:00:00'
            ELSE {RUN_TS} END AS execution_datetime,
       {_piece('order_date', 3)} AS year, {_pad(_piece('order_date', 2))} AS month,
       {_pad(_piece('order_date', 1))} AS day
FROM order_lines_raw
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY landed_at DESC, source_file DESC) = 1
"""

MONTHLY_REVENUE = f"""
WITH months AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, region, category,
         count(*) AS lines, count(DISTINCT order_id) AS orders,
         coalesce(sum(sales), 0) AS revenue,
         coalesce(sum(sales) FILTER (WHERE sales < 0), 0) AS returned,
         count(*) FILTER (WHERE sales IS NULL) AS unpriced
  FROM ({CURRENT_LINES}) GROUP BY ALL
)
SELECT m.*, b.revenue AS revenue_year_before
FROM months m LEFT JOIN months b
  ON b.month = m.month - INTERVAL 1 YEAR AND b.region IS NOT DISTINCT FROM m.region
     AND b.category IS NOT DISTINCT FROM m.category
"""

SHIPMENT_LEAD_TIMES = f"""
WITH timed AS (
  SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         ship_date - order_date AS days
  FROM ({CURRENT_LINES})
)
SELECT order_month AS month, ship_mode, region, count(*) AS lines,
       count(*) FILTER (WHERE days IS NULL) AS undated,
       quantile_disc(days, 0.5) AS median_days, quantile_disc(days, 0.95) AS p95_days,
       max(days) AS max_days
FROM timed GROUP BY ALL
"""

# The customer table after the last scheduled run.
CUSTOMER_AFTER_LAST_RUN = f"""
SELECT * EXCLUDE (run_id) FROM ({CUSTOMER_SUMMARIES_PER_RUN})
WHERE run_id = (SELECT max(run_id) FROM load_runs)
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH held AS (
  SELECT DISTINCT order_id, product_id FROM ({CURRENT_LINES}) WHERE product_id IS NOT NULL
), products AS (
  SELECT product_id, count(*) AS orders FROM held GROUP BY ALL
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held)
         / (CAST(a.orders AS DOUBLE) * CAST(b.orders AS DOUBLE)) AS lift
FROM pairs JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b
"""
