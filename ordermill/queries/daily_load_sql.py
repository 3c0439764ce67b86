"""DuckDB SQL equivalents of the `daily_load` queries."""

_IS_VALID_CUSTOMER = (
    "coalesce(cid > 0 AND trim(fname, ' ') <> '' AND trim(lname, ' ') <> '', false)"
)
IS_VALID_ORDER = "coalesce(oid > 0 AND cid > 0 AND trim(oname, ' ') <> '', false)"
_ACCEPTED_ROWS = f"""
valid_customers AS (SELECT * FROM customer_master WHERE {_IS_VALID_CUSTOMER}),
valid_orders AS (SELECT * FROM order_entries WHERE {IS_VALID_ORDER}),
kept_customers AS (
    SELECT cid, fname, lname FROM valid_customers
    QUALIFY row_number() OVER (PARTITION BY cid ORDER BY fname, lname) = 1),
kept_orders AS (
    SELECT oid, cid, oname FROM valid_orders
    QUALIFY row_number() OVER (PARTITION BY oid ORDER BY cid, oname) = 1)"""


def _title_case(column: str) -> str:
    words = f"string_split(lower(trim({column}, ' ')), ' ')"
    return (
        f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || w[2:]), ' ')"
    )


CUSTOMER_ORDERS_PREVIEW = f"""
WITH {_ACCEPTED_ROWS}
SELECT cid, fname, lname, {_title_case("fname")} || ' ' || {_title_case("lname")} AS full_name,
    oid, oname, count(*) OVER (PARTITION BY cid) AS order_count, DATE '2024-06-30' AS processed_date
FROM kept_orders JOIN kept_customers USING (cid)
"""

CUSTOMER_ORDERS_DAILY_RERUN = f"""
WITH {_ACCEPTED_ROWS},
runs (processed_date, seen_until) AS (VALUES
    (DATE '2024-06-28', DATE '2024-06-28'),
    (DATE '2024-06-29', DATE 'infinity'),
    (DATE '2024-06-30', DATE '2024-06-30')),
run_orders AS (
    SELECT processed_date, seen_until, cid FROM runs JOIN valid_orders ON received_on <= seen_until
    QUALIFY row_number() OVER (PARTITION BY processed_date, oid ORDER BY cid, oname) = 1)
SELECT processed_date, cid, count(*) AS stored_rows, count(*) AS order_count
FROM run_orders o
WHERE EXISTS (SELECT 1 FROM valid_customers c WHERE c.cid = o.cid AND c.received_on <= o.seen_until)
GROUP BY ALL
"""

CUSTOMER_QUARANTINE = f"""
SELECT * FROM (
    SELECT cid, nullif(m.fname, '') AS fname, nullif(m.lname, '') AS lname,
        CASE WHEN cid IS NULL THEN 'cid_null'
            WHEN cid <= 0 THEN 'cid_not_positive'
            WHEN coalesce(trim(m.fname, ' '), '') = '' THEN 'fname_blank'
            WHEN coalesce(trim(m.lname, ' '), '') = '' THEN 'lname_blank'
            WHEN row_number() OVER (PARTITION BY cid, is_valid ORDER BY m.fname, m.lname) > 1
                THEN 'duplicate_key'
        END AS reason,
        DATE '2024-06-30' AS run_date
    FROM (SELECT *, {_IS_VALID_CUSTOMER} AS is_valid FROM customer_master) m)
WHERE reason IS NOT NULL
"""

ORDER_QUARANTINE = f"""
SELECT * FROM (
    SELECT oid, cid, nullif(e.oname, '') AS oname,
        CASE WHEN oid IS NULL THEN 'oid_null'
            WHEN oid <= 0 THEN 'oid_not_positive'
            WHEN cid IS NULL THEN 'cid_null'
            WHEN cid <= 0 THEN 'cid_not_positive'
            WHEN coalesce(trim(e.oname, ' '), '') = '' THEN 'oname_blank'
            WHEN row_number() OVER (PARTITION BY oid, is_valid ORDER BY cid, e.oname) > 1
                THEN 'duplicate_key'
        END AS reason,
        DATE '2024-06-30' AS run_date
    FROM (SELECT *, {IS_VALID_ORDER} AS is_valid FROM order_entries) e)
WHERE reason IS NOT NULL
"""

ERROR_RATE_GATE = f"""
WITH judged AS (
    SELECT 'customers' AS entity, received_on, cid AS id, {_IS_VALID_CUSTOMER} AS is_valid
    FROM customer_master
    UNION ALL SELECT 'orders', received_on, oid, {IS_VALID_ORDER} FROM order_entries),
counted AS (
    SELECT entity, received_on, count(*) AS total_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
        count(*) FILTER (is_valid) - count(DISTINCT id) FILTER (is_valid) AS duplicate_rows
    FROM judged GROUP BY entity, received_on)
SELECT *, CAST(100 * (invalid_rows + duplicate_rows) AS DOUBLE) / total_rows AS error_percentage,
    10 * (invalid_rows + duplicate_rows) <= total_rows AS passed
FROM counted
"""

RUN_ROW_COUNTS = f"""
WITH {_ACCEPTED_ROWS},
funnel (entity, read_rows, valid_rows, kept_rows, matched_rows) AS (
    SELECT 'customers', (SELECT count(*) FROM customer_master), (SELECT count(*) FROM valid_customers),
        count(*), count(*) FILTER (cid IN (SELECT cid FROM kept_orders))
    FROM kept_customers
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM order_entries), (SELECT count(*) FROM valid_orders),
        count(*), count(*) FILTER (cid IN (SELECT cid FROM kept_customers))
    FROM kept_orders)
SELECT entity, read_rows, read_rows - valid_rows AS invalid_rows,
    valid_rows - kept_rows AS duplicate_rows, kept_rows - matched_rows AS unmatched_rows, matched_rows
FROM funnel
"""

ORPHAN_ORDERS = f"""
WITH {_ACCEPTED_ROWS}
SELECT oid, cid, oname,
    CASE WHEN cid IN (SELECT cid FROM customer_master) THEN 'customer_rejected'
        ELSE 'customer_unknown' END AS reason
FROM kept_orders ANTI JOIN kept_customers USING (cid)
"""

_OLD_CUSTOMER = "to_json([NULL, cid::TEXT, nullif(fname, ''), nullif(lname, ''), NULL])"
_OLD_ORDER = "to_json([oid::TEXT, cid::TEXT, NULL, NULL, nullif(oname, '')])"

ENTRIES_AND_CORRECTIONS = f"""
entries AS (
    SELECT 'customers' AS entity, received_on, {_OLD_CUSTOMER} AS old_row,
        CASE WHEN {_IS_VALID_CUSTOMER} THEN cid END AS valid_key,
        row_number() OVER (PARTITION BY valid_key ORDER BY fname, lname) AS place
    FROM customer_master
    UNION ALL
    SELECT 'orders', received_on, {_OLD_ORDER}, CASE WHEN {IS_VALID_ORDER} THEN oid END AS valid_key,
        row_number() OVER (PARTITION BY valid_key ORDER BY cid, oname)
    FROM order_entries),
fixes AS (
    SELECT 'customers' AS entity, {_OLD_CUSTOMER} AS old_row, corrected_on, correction_id,
        CASE WHEN new_cid > 0 AND trim(new_fname, ' ') <> '' AND trim(new_lname, ' ') <> ''
            THEN new_cid END AS new_key
    FROM customer_corrections
    UNION ALL
    SELECT 'orders', {_OLD_ORDER}, corrected_on, correction_id,
        CASE WHEN new_oid > 0 AND new_cid > 0 AND trim(new_oname, ' ') <> '' THEN new_oid END
    FROM order_corrections),
first_fixes AS (
    SELECT * FROM fixes
    QUALIFY row_number() OVER (
        PARTITION BY entity, old_row ORDER BY new_key IS NULL, corrected_on, correction_id) = 1)"""

QUARANTINE_REPLAY = f"""
WITH {ENTRIES_AND_CORRECTIONS},
rejects AS (
    SELECT entity, old_row, count(*) AS rejected_rows FROM entries
    WHERE valid_key IS NULL OR place > 1 GROUP BY ALL),
claims AS (
    SELECT *, row_number() OVER (PARTITION BY entity, new_key ORDER BY corrected_on, correction_id) AS turn
    FROM rejects LEFT JOIN first_fixes USING (entity, old_row))
SELECT entity, (old_row ->> 0)::BIGINT AS oid, (old_row ->> 1)::BIGINT AS cid, old_row ->> 2 AS fname,
    old_row ->> 3 AS lname, old_row ->> 4 AS oname, rejected_rows,
    CASE WHEN c.correction_id IS NULL THEN 'open'
        WHEN new_key IS NULL THEN 'still_invalid'
        WHEN turn > 1 OR EXISTS (FROM entries e WHERE e.entity = c.entity AND valid_key = new_key)
            THEN 'key_taken'
        ELSE 'loaded' END AS status,
    CASE WHEN new_key IS NOT NULL THEN c.correction_id END AS correction_id
FROM claims c
"""
