"""DuckDB SQL equivalents of the `history` queries."""

from ordermill.queries.common_sql import (
    CLEAN_ORDERS,
    CURRENT_CUSTOMERS,
    CUSTOMERS_PER_DROP,
    INCOMING,
    IS_CLEAN_ORDER,
    ORDER_COLUMNS,
    RUN_TIME,
    SUMMARY_COLUMNS,
    is_effective_at,
)

_CUSTOMER_DETAILS = "cust_name, email_id, cust_region"
_ORDER_DETAILS = "item_name, price_per_unit, qty, order_date"
_NEW_VERSION_COLUMNS = f"true AS is_active, {RUN_TIME} AS start_date, NULL::TIMESTAMPTZ AS end_date, {RUN_TIME} AS op_ts"


def _columns_equal(left: str, right: str, columns: str) -> str:
    predicates = (
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )
    return f"({' AND '.join(predicates)})"


def _merge_sql(source_table: str, change_columns: str = SUMMARY_COLUMNS) -> str:
    return f"""
    SELECT {SUMMARY_COLUMNS}, is_active AND NOT closes AS is_active, start_date,
        CASE WHEN closes THEN {RUN_TIME} ELSE end_date END AS end_date,
        CASE WHEN closes THEN {RUN_TIME} ELSE op_ts END AS op_ts
    FROM (
        SELECT h.*,
            h.is_active AND i.cust_id IS NOT NULL AND NOT {_columns_equal("h", "i", change_columns)} AS closes
        FROM order_summary h
        LEFT JOIN {source_table} i ON h.cust_id = i.cust_id AND h.order_id = i.order_id)
    UNION ALL
    SELECT *, {_NEW_VERSION_COLUMNS} FROM {source_table} i
    WHERE NOT EXISTS (
        SELECT 1 FROM order_summary h WHERE h.is_active AND {_columns_equal("h", "i", change_columns)})"""


def _versions_sql(source_table: str, key: str, columns: str) -> str:
    window_spec = f"(PARTITION BY {key} ORDER BY loaded_at)"
    return f"""
    SELECT {columns}, next_start IS NULL AS is_active, loaded_at AS start_date,
        next_start AS end_date, coalesce(next_start, loaded_at) AS op_ts
    FROM (
        SELECT *, lead(loaded_at) OVER {window_spec} AS next_start
        FROM (
            SELECT * FROM {source_table}
            QUALIFY struct_pack({columns}) IS DISTINCT FROM lag(struct_pack({columns})) OVER {window_spec}))
    """


def _orders_per_drop_sql(key: str) -> str:
    return f"""{CLEAN_ORDERS},
    order_steps AS (
        SELECT * FROM clean_orders
        QUALIFY row_number() OVER (PARTITION BY {key}, loaded_at ORDER BY {ORDER_COLUMNS}) = 1)"""


ORDER_SUMMARY_INITIAL_LOAD = (
    f"WITH {INCOMING} SELECT *, {_NEW_VERSION_COLUMNS} FROM incoming"
)

ORDER_SUMMARY_MERGE_JOB = f"WITH {INCOMING} {_merge_sql('incoming')}"

CUSTOMER_CHANGE_JOB = f"""
WITH {INCOMING},
affected AS (SELECT * FROM incoming ANTI JOIN customer_snapshot USING (cust_id, {_CUSTOMER_DETAILS}))
{_merge_sql("affected")}
"""

ORDER_CHANGE_CLASSIFICATION = f"""
WITH {INCOMING},
latest_active AS (
    SELECT * FROM order_summary WHERE is_active
    QUALIFY row_number() OVER (PARTITION BY cust_id, order_id ORDER BY start_date DESC) = 1)
SELECT coalesce(i.cust_id, h.cust_id) AS cust_id, coalesce(i.order_id, h.order_id) AS order_id,
    CASE WHEN h.cust_id IS NULL THEN 'new' WHEN i.cust_id IS NULL THEN 'absent'
        WHEN {_columns_equal("h", "i", SUMMARY_COLUMNS)} THEN 'unchanged' ELSE 'changed' END AS change_type,
    CASE WHEN h.cust_id = i.cust_id THEN NOT {_columns_equal("h", "i", _CUSTOMER_DETAILS)} END
        AS customer_changed,
    CASE WHEN h.cust_id = i.cust_id THEN NOT {_columns_equal("h", "i", _ORDER_DETAILS)} END AS order_changed
FROM incoming i FULL JOIN latest_active h ON h.cust_id = i.cust_id AND h.order_id = i.order_id
"""

CUSTOMER_SNAPSHOT_DIFF = f"""
WITH {CURRENT_CUSTOMERS}, {CLEAN_ORDERS}
SELECT c.cust_id, c.cust_name, c.email_id, c.cust_region,
    CASE WHEN s.cust_id IS NULL THEN 'new' ELSE 'modified' END AS change_type,
    c.cust_name <> s.cust_name AS name_changed, c.email_id <> s.email_id AS email_changed,
    c.cust_region <> s.cust_region AS region_changed,
    (SELECT count(DISTINCT order_id) FROM clean_orders o WHERE o.cust_id = c.cust_id) AS affected_orders
FROM current_customers c LEFT JOIN customer_snapshot s ON c.cust_id = s.cust_id
WHERE NOT {_columns_equal("c", "s", _CUSTOMER_DETAILS)}
"""

CUSTOMER_HISTORY = f"""
WITH {CUSTOMERS_PER_DROP} {_versions_sql("customer_steps", "cust_id", f"cust_id, {_CUSTOMER_DETAILS}")}
"""

ORDER_HISTORY = f"WITH {_orders_per_drop_sql('order_id')} {_versions_sql('order_steps', 'order_id', ORDER_COLUMNS)}"

ORDER_SUMMARY_BACKFILL = f"""
WITH {CUSTOMERS_PER_DROP}, {_orders_per_drop_sql("cust_id, order_id")},
moments AS (
    SELECT cust_id, order_id, loaded_at FROM order_steps
    UNION SELECT cust_id, order_id, c.loaded_at FROM order_steps JOIN customer_steps c USING (cust_id)),
pairs AS (
    SELECT m.*, {_CUSTOMER_DETAILS}, {_ORDER_DETAILS}
    FROM moments m
    ASOF JOIN order_steps o
        ON m.cust_id = o.cust_id AND m.order_id = o.order_id AND m.loaded_at >= o.loaded_at
    ASOF JOIN customer_steps c ON m.cust_id = c.cust_id AND m.loaded_at >= c.loaded_at)
{_versions_sql("pairs", "cust_id, order_id", SUMMARY_COLUMNS)}
"""

ORDER_SUMMARY_AS_OF = f"""
SELECT {SUMMARY_COLUMNS}, start_date, end_date FROM order_summary
WHERE {is_effective_at("TIMESTAMPTZ '2023-06-20 23:00:00+00'")}
"""

_ADJACENT_VERSIONS = """neighbours AS (
    SELECT *, lead(start_date) OVER (PARTITION BY cust_id, order_id ORDER BY start_date) AS next_start,
        count(*) FILTER (is_active) OVER (PARTITION BY cust_id, order_id) AS active_versions
    FROM order_summary)"""

HISTORY_INVARIANT_AUDIT = f"""
WITH {_ADJACENT_VERSIONS}
SELECT * FROM (
    SELECT cust_id, order_id, start_date, unnest([
        CASE WHEN is_active AND end_date IS NOT NULL THEN 'active_with_end' END,
        CASE WHEN NOT is_active AND end_date IS NULL THEN 'closed_without_end' END,
        CASE WHEN end_date < start_date THEN 'end_before_start' END,
        CASE WHEN op_ts IS NULL THEN 'op_ts_missing' END,
        CASE WHEN is_active AND active_versions > 1 THEN 'several_active' END,
        CASE WHEN next_start IS NULL AND active_versions = 0 THEN 'none_active' END,
        CASE WHEN coalesce(end_date, 'infinity') > next_start THEN 'overlap' END,
        CASE WHEN end_date < next_start THEN 'gap' END]) AS rule_name
    FROM neighbours)
WHERE rule_name IS NOT NULL
"""

HISTORY_TIMELINE_REPAIR = f"""
WITH {_ADJACENT_VERSIONS},
judged AS (
    SELECT *, is_active <> (next_start IS NULL) OR end_date IS DISTINCT FROM next_start
        OR op_ts IS NULL AS repaired
    FROM neighbours)
SELECT {SUMMARY_COLUMNS}, next_start IS NULL AS is_active, start_date, next_start AS end_date,
    CASE WHEN repaired THEN {RUN_TIME} ELSE op_ts END AS op_ts, repaired
FROM judged
"""

HISTORY_CHANGE_FEED = "UNION ALL".join(f"""
    (SELECT cust_id, order_id, start_date AS changed_at, '{name}' AS column_name,
        CAST(lag({name}) OVER versions AS VARCHAR) AS old_value, CAST({name} AS VARCHAR) AS new_value
    FROM order_summary
    WINDOW versions AS (PARTITION BY cust_id, order_id ORDER BY start_date)
    QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value)
    """ for name in f"{_CUSTOMER_DETAILS}, {_ORDER_DETAILS}".split(", "))

HISTORY_REDUNDANT_VERSIONS = f"""
WITH compared AS (
    SELECT cust_id, order_id, start_date, struct_pack({SUMMARY_COLUMNS}) IS NOT DISTINCT FROM
        lag(struct_pack({SUMMARY_COLUMNS})) OVER (PARTITION BY cust_id, order_id ORDER BY start_date)
        AS repeats
    FROM order_summary)
SELECT cust_id, order_id, start_date,
    max(start_date) FILTER (NOT repeats) OVER (PARTITION BY cust_id, order_id ORDER BY start_date)
        AS unchanged_since
FROM compared QUALIFY repeats
"""

ORDER_LINE_SUMMARY_LOAD = f"""
WITH {CURRENT_CUSTOMERS},
current_lines AS (
    SELECT * FROM order_line_drops WHERE {IS_CLEAN_ORDER} AND line_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cust_id, order_id, line_no ORDER BY loaded_at DESC, {ORDER_COLUMNS}) = 1)
SELECT {SUMMARY_COLUMNS}, line_no, {_NEW_VERSION_COLUMNS} FROM current_lines JOIN current_customers USING (cust_id)
"""

LIVE_HISTORY_TIME_TRAVEL = f"""
WITH {INCOMING},
merged AS ({_merge_sql("incoming", f"cust_id, order_id, cust_region, {_ORDER_DETAILS}")}),
instants (as_of) AS (VALUES (TIMESTAMPTZ '2023-09-30 23:00:00+00'), ({RUN_TIME}))
SELECT as_of, {SUMMARY_COLUMNS}, start_date, end_date FROM instants JOIN merged ON {is_effective_at("as_of")}
"""

ORDER_SUMMARY_ROLLBACK = f"""
WITH judged AS (
    SELECT *, CASE WHEN start_date > TIMESTAMPTZ '2023-11-30 23:00:00+00' THEN 'withdrawn'
        WHEN end_date > TIMESTAMPTZ '2023-11-30 23:00:00+00' THEN 'reopened' ELSE 'kept' END AS outcome
    FROM order_summary)
SELECT * FROM judged WHERE outcome <> 'reopened'
UNION ALL
SELECT {SUMMARY_COLUMNS}, true, start_date, NULL, {RUN_TIME}, outcome FROM judged WHERE outcome = 'reopened'
"""
