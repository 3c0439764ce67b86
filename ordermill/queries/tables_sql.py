"""DuckDB SQL equivalents of the queries in `tables`."""

from ordermill.queries.common_sql import (
    ACTIVE_AMOUNTS,
    AMOUNT,
    CLEAN_CUSTOMERS,
    CLEAN_ORDERS,
    ORDER_COLUMNS,
    ORDER_DAY,
    RUN_TIME,
    SUMMARY_COLUMNS,
    total,
)

ORDERS_PARTITIONED_BY_DATE = f"""
WITH {CLEAN_ORDERS},
stored AS (SELECT {ORDER_COLUMNS}, min(loaded_at) AS first_loaded_at FROM clean_orders GROUP BY ALL)
SELECT {ORDER_DAY} AS order_day, count(*) AS row_count,
    count(*) FILTER (first_loaded_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00') AS added_rows,
    {total(AMOUNT)} AS total_amount
FROM stored GROUP BY 1
"""

CATALOG_REGISTRATION = f"""
WITH {CLEAN_ORDERS}, {ACTIVE_AMOUNTS},
published (table_name, column_list, row_count) AS (
    SELECT 'cleaned_customer', 'cust_id, cust_name, email_id, cust_region, process_date', count(*)
    FROM customer_snapshot
    UNION ALL SELECT 'cleaned_order', '{ORDER_COLUMNS}, process_date', count(*)
    FROM (SELECT DISTINCT {ORDER_COLUMNS} FROM clean_orders)
    UNION ALL
    SELECT 'order_summary', '{SUMMARY_COLUMNS}, is_active, start_date, end_date, op_ts', count(*)
    FROM order_summary
    UNION ALL SELECT 'customer_spend', 'cust_name, total_amount, order_date, process_date', count(*)
    FROM (SELECT DISTINCT cust_name, order_date FROM active_amounts))
SELECT table_name, column_name, CAST(place AS INT) AS column_position,
    CASE WHEN column_name = 'price_per_unit' THEN 'decimal(10,2)'
        WHEN column_name = 'total_amount' THEN 'decimal(31,2)'
        WHEN column_name = 'qty' THEN 'int'
        WHEN column_name = 'is_active' THEN 'boolean'
        WHEN column_name IN ('process_date', 'start_date', 'end_date', 'op_ts') THEN 'timestamp'
        ELSE 'string' END AS data_type,
    row_count
FROM (
    SELECT *, unnest(string_split(column_list, ', ')) AS column_name,
        generate_subscripts(string_split(column_list, ', '), 1) AS place
    FROM published)
"""

CATALOG_SQL_REGION_REVENUE = f"""
WITH {ACTIVE_AMOUNTS},
sold AS (
    SELECT s.cust_region, item_name, cust_id, amount
    FROM active_amounts JOIN customer_snapshot s USING (cust_id) WHERE item_name IS NOT NULL),
grains AS (
    SELECT 'region_item' AS grain, * FROM sold
    UNION ALL SELECT 'region', cust_region, NULL, cust_id, amount FROM sold
    UNION ALL SELECT 'item', NULL, item_name, cust_id, amount FROM sold
    UNION ALL SELECT 'all', NULL, NULL, cust_id, amount FROM sold)
SELECT grain, cust_region, item_name, count(*) AS row_count,
    count(DISTINCT cust_id) AS customer_count, {total("amount")} AS revenue
FROM grains GROUP BY ALL
"""

CUSTOMER_UPSERT = f"""
WITH {CLEAN_CUSTOMERS},
records AS (
    SELECT cust_id, cust_name, email_id, cust_region, loaded_at AS op_ts, false AS is_stored
    FROM clean_customers
    UNION ALL SELECT cust_id, cust_name, email_id, cust_region, process_date, true
    FROM customer_snapshot)
SELECT * EXCLUDE (is_stored) FROM records
QUALIFY row_number() OVER (
    PARTITION BY cust_id ORDER BY op_ts DESC, is_stored, cust_name, email_id, cust_region) = 1
"""

ORDER_UPSERT_COUNTS = f"""
WITH {CLEAN_ORDERS},
incoming AS (
    SELECT order_id, loaded_at, struct_pack({ORDER_COLUMNS}) AS record,
        count(*) OVER (PARTITION BY order_id, loaded_at) - 1 AS others
    FROM clean_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, loaded_at ORDER BY {ORDER_COLUMNS}) = 1),
compared AS (
    SELECT *, lag(record) OVER (PARTITION BY order_id ORDER BY loaded_at) AS earlier FROM incoming),
per_drop AS (
    SELECT loaded_at, count(*) FILTER (earlier IS NULL) AS inserted,
        count(*) FILTER (earlier <> record) AS updated, count(*) FILTER (earlier = record) AS unchanged,
        CAST(sum(others) AS BIGINT) AS discarded
    FROM compared GROUP BY loaded_at)
SELECT *, CAST(sum(inserted) OVER (ORDER BY loaded_at) AS BIGINT) AS table_rows FROM per_drop
"""

_SECOND_LOAD_START = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"

PARTITIONED_ORDER_UPSERT = f"""
WITH {CLEAN_ORDERS},
loads AS (
    SELECT *, {ORDER_DAY} AS order_day FROM clean_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id, loaded_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'
        ORDER BY loaded_at DESC, {ORDER_COLUMNS}) = 1)
SELECT {ORDER_COLUMNS}, loaded_at AS op_ts, order_day,
    count(DISTINCT struct_pack({ORDER_COLUMNS})) OVER (PARTITION BY order_id) AS version_count,
    first_value(order_day) OVER (PARTITION BY order_id ORDER BY loaded_at) AS first_order_day
FROM loads QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id)
"""


def _two_stage_ctes(order_key: str) -> str:
    return f"""{CLEAN_CUSTOMERS}, {CLEAN_ORDERS},
    stages (stage, seen_until) AS (VALUES ('first', {_SECOND_LOAD_START}), ('second', TIMESTAMPTZ 'infinity')),
    staged_customers AS (
        SELECT stage, c.* FROM stages JOIN clean_customers c ON loaded_at < seen_until
        QUALIFY row_number() OVER (
            PARTITION BY stage, cust_id ORDER BY loaded_at DESC, cust_name, email_id, cust_region) = 1),
    staged_orders AS (
        SELECT stage, o.* FROM stages JOIN clean_orders o ON loaded_at < seen_until
        QUALIFY row_number() OVER (
            PARTITION BY stage, {order_key} ORDER BY loaded_at DESC, {ORDER_COLUMNS}) = 1)"""


UPSERTED_TABLES_SQL = f"""
WITH {_two_stage_ctes("order_id")}
SELECT stage, cust_region, count(*) AS order_count, count(DISTINCT o.cust_id) AS customer_count,
    {total(AMOUNT)} AS revenue
FROM staged_orders o LEFT JOIN staged_customers USING (stage, cust_id) GROUP BY ALL
"""

STORED_TABLE_EXPORT = f"""
WITH {_two_stage_ctes("cust_id, order_id")},
distinct_pairs AS (
    SELECT {SUMMARY_COLUMNS}, bool_or(stage = 'second') AS is_active,
        CASE WHEN bool_or(stage = 'first') THEN {_SECOND_LOAD_START} ELSE {RUN_TIME} END AS start_date
    FROM staged_orders JOIN staged_customers USING (stage, cust_id) GROUP BY ALL)
SELECT 'history' AS table_name, *, CASE WHEN NOT is_active THEN {RUN_TIME} END AS end_date,
    coalesce(end_date, start_date) AS op_ts
FROM distinct_pairs
UNION ALL BY NAME
SELECT 'customers' AS table_name, cust_id, cust_name, email_id, cust_region, loaded_at AS op_ts
FROM staged_customers WHERE stage = 'second'
"""
