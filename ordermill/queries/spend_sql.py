"""DuckDB SQL equivalents of the queries in `spend`."""

from ordermill.queries.common_sql import (
    ACTIVE_AMOUNTS,
    AMOUNT,
    CURRENT_ORDERS,
    CUSTOMERS_PER_DROP,
    ORDER_DAY,
    RUN_TIME,
    VERSIONS,
    is_effective_at,
    next_month_start,
    month_start,
    total,
    total_or_zero,
)

CUSTOMER_SPEND_JOB = f"""
WITH {ACTIVE_AMOUNTS}
SELECT cust_name, {total("amount")} AS total_amount, order_date, {RUN_TIME} AS process_date
FROM active_amounts GROUP BY cust_name, order_date
"""

SPEND_BY_LEVEL = f"""
WITH {ACTIVE_AMOUNTS},
levels (spend_level, cust_name, spend_period, amount) AS (
    SELECT 'daily', cust_name, if(order_day IS NULL, 'unknown', order_date), amount FROM active_amounts
    UNION ALL
    SELECT 'monthly', cust_name, if(order_day IS NULL, 'unknown', order_date[1:7]), amount
    FROM active_amounts
    UNION ALL SELECT 'total', cust_name, 'all', amount FROM active_amounts)
SELECT spend_level, cust_name, spend_period, {total("amount")} AS total_amount FROM levels GROUP BY ALL
"""

SPEND_CHECKS = f"""
WITH {VERSIONS}
SELECT if(sum(amount) < 0, 'negative_total', 'missing_group') AS finding, cust_name, order_date,
    count(*) AS active_rows, {total("amount")} AS total_amount
FROM versions WHERE is_active
GROUP BY cust_name, order_date HAVING sum(amount) < 0 OR count(amount) = 0
UNION ALL
SELECT 'missing_customer', cust_name, NULL, count(*), NULL
FROM versions WHERE is_active GROUP BY cust_name HAVING count(amount) = 0
"""

SPEND_NAMESAKES = f"""
WITH {ACTIVE_AMOUNTS},
shared AS (
    SELECT cust_name, {total("amount")} AS name_amount, count(DISTINCT cust_id) AS customers_sharing
    FROM active_amounts GROUP BY cust_name HAVING customers_sharing > 1)
SELECT cust_name, cust_id, {total("amount")} AS customer_amount, name_amount, customers_sharing
FROM active_amounts JOIN shared USING (cust_name) GROUP BY ALL
"""

SPEND_INCREMENTAL_REFRESH = f"""
WITH {VERSIONS},
judged AS (
    SELECT *, {is_effective_at("TIMESTAMPTZ '2023-12-01 00:00:00+00'")} AS was_in_force,
        {is_effective_at("TIMESTAMPTZ '2024-01-01 00:00:00+00'")} AS is_in_force
    FROM versions),
compared AS (
    SELECT cust_name, order_date, {total("CASE WHEN was_in_force THEN amount END")} AS old_amount,
        {total("CASE WHEN is_in_force THEN amount END")} AS new_amount
    FROM judged GROUP BY ALL)
SELECT cust_name, order_date,
    CASE WHEN old_amount IS NULL THEN 'insert' WHEN new_amount IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    old_amount, new_amount
FROM compared WHERE old_amount IS DISTINCT FROM new_amount
"""

SPEND_RESTATEMENT = f"""
WITH {VERSIONS},
judged AS (
    SELECT *, {month_start("order_day")} AS order_month, {next_month_start("order_month")} AS closed_at,
        min(start_date) OVER (PARTITION BY cust_id, order_id) AS first_start
    FROM versions),
summed AS (
    SELECT order_month,
        {total_or_zero(f"CASE WHEN {is_effective_at('closed_at')} THEN amount END")} AS reported_amount,
        {total_or_zero("CASE WHEN is_active THEN amount END")} AS current_amount,
        {total_or_zero("CASE WHEN is_active AND first_start > closed_at THEN amount END")} AS late_amount
    FROM judged WHERE amount IS NOT NULL AND order_day IS NOT NULL GROUP BY order_month)
SELECT *, CAST(current_amount - reported_amount - late_amount AS DECIMAL(31, 2)) AS corrected_amount
FROM summed
"""

MONTH_END_POSITIONS = f"""
WITH {VERSIONS},
months AS (SELECT DISTINCT {month_start("timezone('UTC', start_date)")} AS report_month FROM versions),
closes AS (SELECT report_month, {next_month_start("report_month")} AS closed_at FROM months)
SELECT report_month, cust_region, count(*) AS version_count, count(DISTINCT cust_id) AS customer_count,
    {total_or_zero("amount")} AS total_amount
FROM closes, versions WHERE {is_effective_at("closed_at")} GROUP BY ALL
"""

ORDERS_WITH_CUSTOMER_AT_ORDER_DATE = f"""
WITH {CURRENT_ORDERS}, {CUSTOMERS_PER_DROP},
dated AS (
    SELECT cust_id, order_id, {ORDER_DAY} AS order_day, CAST({AMOUNT} AS DECIMAL(21, 2)) AS amount
    FROM current_orders WHERE order_day IS NOT NULL),
candidates AS (
    SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) <= order_day AS in_time
    FROM dated LEFT JOIN customer_steps USING (cust_id))
SELECT cust_id, order_id, order_day, amount, cust_name, cust_region,
    CASE WHEN in_time THEN 'as_of' WHEN NOT in_time THEN 'earliest' ELSE 'unknown' END AS basis
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY cust_id, order_id
    ORDER BY CASE WHEN in_time THEN loaded_at END DESC NULLS LAST, loaded_at) = 1
"""

TOP_CUSTOMERS_BY_REGION = f"""
WITH {ACTIVE_AMOUNTS},
spend AS (
    SELECT cust_region, {month_start("order_day")} AS order_month, cust_id,
        {total("amount")} AS total_amount, count(DISTINCT order_id) AS order_count
    FROM active_amounts WHERE cust_region IS NOT NULL AND order_day IS NOT NULL GROUP BY ALL)
SELECT cust_region, order_month,
    CAST(row_number() OVER (
        PARTITION BY cust_region, order_month ORDER BY total_amount DESC, cust_id) AS INT) AS spend_rank,
    cust_id, total_amount, order_count
FROM spend QUALIFY spend_rank <= 10
"""
