"""DuckDB SQL equivalents of the queries in `quality`."""

from ordermill.queries.common_sql import (
    AMOUNT,
    CLEAN_CUSTOMERS,
    CLEAN_ORDERS,
    CURRENT_ORDERS,
    INCOMING,
    ORDER_COLUMNS,
    ORDER_DAY,
    month_start,
    total,
    total_or_zero,
)

_DROP_DAY = "CAST(timezone('UTC', loaded_at) AS DATE)"

CLEANING_REMOVED_COUNTS = """
WITH delivered AS (
    SELECT 'customer' AS feed, loaded_at, [cust_id, cust_name, email_id, cust_region] AS fields
    FROM customer_drops
    UNION ALL SELECT 'order', loaded_at,
        [order_id, item_name, price_per_unit::VARCHAR, qty::VARCHAR, order_date, cust_id]
    FROM order_drops),
classed AS (
    SELECT *, CASE WHEN list_count(fields) < len(fields) OR list_contains(fields, '') THEN 'null'
        WHEN list_has_any(fields, ['Null', 'null', 'NULL']) THEN 'marker' ELSE 'clean' END AS class
    FROM delivered)
SELECT feed, loaded_at, count(*) AS read_rows,
    count(*) FILTER (class = 'null') AS null_rows,
    count(*) FILTER (class = 'marker') AS marker_rows,
    count(*) FILTER (class = 'clean') - count(DISTINCT fields) FILTER (class = 'clean')
        AS duplicate_rows,
    count(DISTINCT fields) FILTER (class = 'clean') AS kept_rows
FROM classed GROUP BY feed, loaded_at
"""

ORDER_RULE_VIOLATIONS = f"""
SELECT {ORDER_COLUMNS}, loaded_at, concat_ws(',',
    CASE WHEN price_per_unit IS NULL THEN 'price_missing' END,
    CASE WHEN price_per_unit <= 0 THEN 'price_not_positive' END,
    CASE WHEN qty IS NULL THEN 'qty_missing' END,
    CASE WHEN qty <= 0 THEN 'qty_not_positive' END,
    CASE WHEN ({ORDER_DAY}) IS NULL THEN 'date_invalid' END) AS reasons
FROM order_drops WHERE reasons <> ''
"""


def _column_profile_sql(feed: str, column: str) -> str:
    string_expr = "NULL::VARCHAR" if column in ("price_per_unit", "qty") else column
    return f"""
    SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        count(*) FILTER (trim({string_expr}, ' ') = '') AS blank_count,
        count(*) FILTER ({string_expr} IN ('Null', 'null', 'NULL')) AS marker_count,
        count(DISTINCT {column}) AS distinct_count, CAST(max(length({string_expr})) AS INT) AS max_length
    FROM {feed}_drops
    """


COLUMN_PROFILE = "UNION ALL".join(
    [
        _column_profile_sql("customer", name)
        for name in ("cust_id", "cust_name", "email_id", "cust_region")
    ]
    + [_column_profile_sql("order", name) for name in ORDER_COLUMNS.split(", ")]
)

CONFLICTING_ORDER_KEYS = f"""
WITH {CLEAN_ORDERS},
ranked AS (
    SELECT *, {AMOUNT} AS amount,
        row_number() OVER (PARTITION BY loaded_at, cust_id, order_id ORDER BY {ORDER_COLUMNS}) AS place
    FROM (SELECT DISTINCT * FROM clean_orders))
SELECT loaded_at, cust_id, order_id, count(*) AS variants, count(DISTINCT item_name) AS item_count,
    {total("CASE WHEN place = 1 THEN amount END")} AS kept_amount,
    {total("CASE WHEN place > 1 THEN amount END")} AS lost_amount
FROM ranked GROUP BY ALL HAVING count(*) > 1
"""

SUMMARY_STALE_CUSTOMERS = """
WITH compared AS (
    SELECT h.cust_id, h.start_date, s.cust_id IS NOT NULL AS in_snapshot,
        s.cust_id IS NULL OR h.cust_name IS DISTINCT FROM s.cust_name
            OR h.email_id IS DISTINCT FROM s.email_id
            OR h.cust_region IS DISTINCT FROM s.cust_region AS is_stale
    FROM order_summary h LEFT JOIN customer_snapshot s ON h.cust_id = s.cust_id WHERE is_active)
SELECT cust_id, in_snapshot, count(*) AS active_rows, count(*) FILTER (is_stale) AS stale_rows,
    min(start_date) FILTER (is_stale) AS oldest_stale_start
FROM compared GROUP BY cust_id, in_snapshot HAVING bool_or(is_stale)
"""

PRICE_OUTLIERS = f"""
WITH {CLEAN_ORDERS},
priced AS (SELECT DISTINCT {ORDER_COLUMNS} FROM clean_orders WHERE price_per_unit > 0),
medians AS (
    SELECT item_name, price_per_unit AS median_price FROM priced
    QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY price_per_unit)
        = (count(*) OVER (PARTITION BY item_name) + 1) // 2)
SELECT {ORDER_COLUMNS}, median_price,
    CASE WHEN price_per_unit > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (item_name)
WHERE price_per_unit > 5 * median_price OR 5 * price_per_unit < median_price
"""

DROP_VOLUME_ALERTS = f"""
WITH delivered AS (
    SELECT 'customer' AS feed, {_DROP_DAY} AS delivered_on, count(*) AS n
    FROM customer_drops GROUP BY ALL
    UNION ALL SELECT 'order', {_DROP_DAY}, count(*) FROM order_drops GROUP BY ALL),
calendar AS (
    SELECT feed, CAST(unnest(generate_series(
        min(delivered_on), (SELECT max(delivered_on) FROM delivered), INTERVAL 1 DAY)) AS DATE)
        AS delivered_on
    FROM delivered GROUP BY feed),
volumes AS (
    SELECT feed, delivered_on, coalesce(n, 0) AS row_count,
        CASE WHEN count(*) OVER earlier >= 7 THEN quantile_disc(coalesce(n, 0), 0.5) OVER earlier END
            AS usual_rows
    FROM calendar LEFT JOIN delivered USING (feed, delivered_on)
    WINDOW earlier AS (
        PARTITION BY feed ORDER BY delivered_on ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN usual_rows IS NULL THEN 'no_baseline'
    WHEN 2 * row_count < usual_rows THEN 'low'
    WHEN row_count > 2 * usual_rows THEN 'high' ELSE 'ok' END AS status
FROM volumes
"""

ORDER_ARRIVAL_DELAYS = f"""
WITH {CLEAN_ORDERS},
arrivals AS (
    SELECT {ORDER_DAY} AS order_day,
        CASE WHEN loaded_at > (SELECT min(loaded_at) FROM order_drops)
            THEN CAST({_DROP_DAY} - order_day AS INT) END AS delay
    FROM clean_orders WHERE order_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cust_id, order_id ORDER BY loaded_at, order_day) = 1)
SELECT {month_start("order_day")} AS order_month,
    count(*) FILTER (delay IS NULL) AS in_first_drop,
    count(*) FILTER (delay <= 0) AS on_time,
    count(*) FILTER (delay BETWEEN 1 AND 7) AS within_7_days,
    count(*) FILTER (delay BETWEEN 8 AND 30) AS within_30_days,
    count(*) FILTER (delay > 30) AS after_30_days,
    max(delay) AS max_days_late
FROM arrivals GROUP BY order_month
"""

SUMMARY_UNMATCHED_ORDERS = f"""
WITH {CLEAN_CUSTOMERS}, {CURRENT_ORDERS},
unmatched AS (
    SELECT cust_id, order_id, CAST({AMOUNT} AS DECIMAL(21, 2)) AS amount,
        (SELECT min(c.cust_id) FROM clean_customers c
            WHERE lower(trim(c.cust_id, ' ')) = lower(trim(o.cust_id, ' '))) AS likely_cust_id
    FROM current_orders o ANTI JOIN clean_customers USING (cust_id))
SELECT cust_id, order_id, amount,
    CASE WHEN likely_cust_id IS NOT NULL THEN 'misspelled_id'
        WHEN cust_id IN (SELECT cust_id FROM customer_drops) THEN 'customer_unclean'
        ELSE 'customer_unknown' END AS reason,
    likely_cust_id
FROM unmatched
"""

ORDER_AMOUNT_BRIDGE = f"""
WITH {INCOMING},
steps (step_no, step, row_count, total_amount) AS (
    SELECT 1, 'delivered', count(*), {total_or_zero(AMOUNT)} FROM order_drops
    UNION ALL SELECT 2, 'clean', count(*), {total_or_zero(AMOUNT)} FROM clean_orders
    UNION ALL SELECT 3, 'distinct', count(*), {total_or_zero(AMOUNT)}
        FROM (SELECT DISTINCT {ORDER_COLUMNS} FROM clean_orders)
    UNION ALL SELECT 4, 'one_per_order', count(*), {total_or_zero(AMOUNT)} FROM current_orders
    UNION ALL SELECT 5, 'with_customer', count(*), {total_or_zero(AMOUNT)} FROM incoming)
SELECT s.*, b.row_count - s.row_count AS removed_rows,
    CAST(b.total_amount - s.total_amount AS DECIMAL(31, 2)) AS removed_amount
FROM steps s JOIN steps b ON b.step_no = greatest(s.step_no - 1, 1)
"""
