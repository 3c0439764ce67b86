"""Common table expressions (CTEs) and SQL fragments shared across queries."""

RUN_TIME = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"
NULL_MARKERS = "('', 'Null', 'null', 'NULL')"
ORDER_COLUMNS = "order_id, item_name, price_per_unit, qty, order_date, cust_id"
SUMMARY_COLUMNS = "cust_id, cust_name, email_id, cust_region, order_id, item_name, price_per_unit, qty, order_date"
AMOUNT = "CAST(price_per_unit AS DECIMAL(21, 2)) * qty"
ORDER_DAY = """CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND order_date >= '0001' THEN TRY_CAST(order_date AS DATE) END"""

IS_CLEAN_ORDER = f"""coalesce(
    order_id NOT IN {NULL_MARKERS} AND item_name NOT IN {NULL_MARKERS} AND order_date NOT IN {NULL_MARKERS}
    AND cust_id NOT IN {NULL_MARKERS} AND price_per_unit IS NOT NULL AND qty IS NOT NULL, false)"""
CLEAN_ORDERS = f"clean_orders AS (SELECT * FROM order_drops WHERE {IS_CLEAN_ORDER})"
CLEAN_CUSTOMERS = f"""clean_customers AS (
    SELECT * FROM customer_drops
    WHERE cust_id NOT IN {NULL_MARKERS} AND cust_name NOT IN {NULL_MARKERS}
      AND email_id NOT IN {NULL_MARKERS} AND cust_region NOT IN {NULL_MARKERS})"""
CURRENT_CUSTOMERS = f"""{CLEAN_CUSTOMERS},
current_customers AS (
    SELECT * FROM clean_customers
    QUALIFY row_number() OVER (
        PARTITION BY cust_id ORDER BY loaded_at DESC, cust_name, email_id, cust_region) = 1)"""
CUSTOMERS_PER_DROP = f"""{CLEAN_CUSTOMERS},
customer_steps AS (
    SELECT * FROM clean_customers
    QUALIFY row_number() OVER (
        PARTITION BY cust_id, loaded_at ORDER BY cust_name, email_id, cust_region) = 1)"""
CURRENT_ORDERS = f"""{CLEAN_ORDERS},
current_orders AS (
    SELECT * FROM clean_orders
    QUALIFY row_number() OVER (
        PARTITION BY cust_id, order_id ORDER BY loaded_at DESC, {ORDER_COLUMNS}) = 1)"""
INCOMING = f"""{CURRENT_CUSTOMERS}, {CURRENT_ORDERS},
incoming AS (SELECT {SUMMARY_COLUMNS} FROM current_orders JOIN current_customers USING (cust_id))"""

VERSIONS = f"versions AS (SELECT *, {AMOUNT} AS amount, {ORDER_DAY} AS order_day FROM order_summary)"
ACTIVE_AMOUNTS = f"""{VERSIONS},
active_amounts AS (SELECT * FROM versions WHERE is_active AND amount IS NOT NULL)"""
PURCHASES = f"""{ACTIVE_AMOUNTS},
purchases AS (
    SELECT * FROM active_amounts WHERE price_per_unit > 0 AND qty > 0 AND order_day IS NOT NULL)"""


def total(amount: str) -> str:
    return f"CAST(sum({amount}) AS DECIMAL(31, 2))"


def total_or_zero(amount: str) -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(31, 2))"


def is_effective_at(timestamp: str) -> str:
    return (
        f"(start_date <= {timestamp} AND (end_date IS NULL OR end_date > {timestamp}))"
    )


def month_start(day: str) -> str:
    return f"CAST(date_trunc('month', {day}) AS DATE)"


def next_month_start(month: str) -> str:
    return f"timezone('UTC', {month} + INTERVAL 1 MONTH)"
