"""DuckDB SQL equivalents of the `files` queries."""

from ordermill.queries.common_sql import AMOUNT, ORDER_COLUMNS, RUN_TIME, total_or_zero

CUSTOMER_HEADER = "'custid,name,emailid,region'"
ORDER_HEADER = "'orderid,itemname,priceperunit,qty,date,custid'"

RECORDS = r"""
split_lines AS (
    SELECT file_id, feed, file_name LIKE '%.csv' AS is_csv, line_no, line_text,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g')
                ELSE f END) AS fields
    FROM landing_lines JOIN landing_files USING (file_id)),
headers AS (
    SELECT file_id, is_csv AS of_csv, lower(line_text) AS header,
        list_transform(fields, lambda f: lower(f)) AS names
    FROM split_lines WHERE line_no = 1),
records AS (
    SELECT * FROM split_lines LEFT JOIN headers USING (file_id) WHERE line_no > 1 AND line_text <> '')"""

TYPED_ORDERS = rf"""{RECORDS},
typed_orders AS (
    SELECT *, nullif(fields[1], '') AS order_id, nullif(fields[2], '') AS item_name,
        CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(fields[3] AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END AS price_per_unit,
        CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN TRY_CAST(fields[4] AS INT) END AS qty,
        nullif(fields[5], '') AS order_date, nullif(fields[6], '') AS cust_id
    FROM records WHERE is_csv AND feed = 'order')"""

LANDING_FILE_CHECK = f"""
WITH {RECORDS},
counted AS (
    SELECT file_id, count(*) AS n, count(*) FILTER (len(fields) <> len(names)) AS wrong
    FROM records GROUP BY file_id)
SELECT file_id, feed,
    CASE WHEN file_name NOT LIKE '%.csv' THEN 'not_csv'
        WHEN header IS NULL THEN 'empty'
        WHEN header IS DISTINCT FROM
            CASE feed WHEN 'customer' THEN {CUSTOMER_HEADER} WHEN 'order' THEN {ORDER_HEADER} END
            THEN 'bad_header'
        WHEN n IS NULL THEN 'no_records'
        ELSE 'ok' END AS status,
    coalesce(n, 0) AS record_count,
    CASE WHEN status = 'ok' THEN wrong END AS wrong_width_records
FROM landing_files LEFT JOIN headers USING (file_id) LEFT JOIN counted USING (file_id)
"""

ORDER_CSV_TYPED_READ = f"""
WITH {TYPED_ORDERS}
SELECT file_id, line_no, order_id, item_name, price_per_unit, qty, order_date, cust_id,
    CASE WHEN len(fields) <> 6 OR (fields[3] <> '' AND price_per_unit IS NULL)
        OR (fields[4] <> '' AND qty IS NULL) THEN line_text END AS corrupt_line
FROM typed_orders
"""

CSV_READ_BY_HEADER = f"""
WITH {RECORDS}
SELECT file_id, line_no,
    nullif(fields[list_position(names, 'orderid')], '') AS order_id,
    nullif(fields[list_position(names, 'itemname')], '') AS item_name,
    nullif(fields[list_position(names, 'priceperunit')], '') AS price_text,
    nullif(fields[list_position(names, 'qty')], '') AS qty_text,
    nullif(fields[list_position(names, 'date')], '') AS order_date,
    nullif(fields[list_position(names, 'custid')], '') AS cust_id
FROM records
WHERE is_csv AND feed = 'order' AND list_has_any(names, string_split({ORDER_HEADER}, ','))
"""

CSV_SCHEMA_INFERENCE = rf"""
WITH {RECORDS},
header_fields AS (
    SELECT file_id, generate_subscripts(names, 1) AS place, unnest(names) AS column_name
    FROM headers WHERE of_csv AND header <> ''),
cells AS (SELECT file_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS v FROM records),
evidence AS (
    SELECT file_id, place, count(*) AS value_count,
        bool_and(regexp_full_match(v, '[+-]?[0-9]+')) AS all_whole,
        CASE WHEN all_whole AND bool_and(TRY_CAST(v AS INT) IS NOT NULL) THEN 'int'
            WHEN all_whole AND bool_and(TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(v, '\d\d\d\d-\d\d-\d\d') AND v >= '0001'
                AND TRY_CAST(v AS DATE) IS NOT NULL) THEN 'date'
        END AS narrowest
    FROM cells WHERE v <> '' GROUP BY file_id, place)
SELECT file_id, CAST(place AS INT) AS column_position, column_name,
    coalesce(narrowest, 'string') AS inferred_type, coalesce(value_count, 0) AS value_count
FROM header_fields LEFT JOIN evidence USING (file_id, place)
"""

ORDER_FORMAT_EXCHANGE = f"""
SELECT unnest(['csv', 'json', 'orc', 'parquet']) AS file_format, * FROM (
    SELECT loaded_at, count(*) AS row_count,
        6 * count(*) - count(nullif(order_id, '')) - count(nullif(item_name, ''))
            - count(price_per_unit) - count(qty) - count(nullif(order_date, ''))
            - count(nullif(cust_id, '')) AS missing_values,
        CAST(sum(length(concat(order_id, item_name, order_date, cust_id))) AS BIGINT) AS text_length,
        {total_or_zero(AMOUNT)} AS total_amount
    FROM order_drops GROUP BY loaded_at)
"""

REPEATED_UPLOADS = """
WITH contents AS (
    SELECT file_id, string_agg(line_no || ':' || line_text, chr(10) ORDER BY line_no) AS content,
        count(*) FILTER (line_no > 1 AND line_text <> '') AS record_count
    FROM landing_lines GROUP BY file_id)
SELECT file_id, feed, file_name,
    first(file_id) OVER (PARTITION BY feed, content ORDER BY arrived_at, file_id) AS original_file_id,
    record_count
FROM landing_files JOIN contents USING (file_id) WHERE record_count > 0
QUALIFY file_id <> original_file_id
"""

HAS_ALL_VALUES = "NOT list_has_any(fields, ['', 'Null', 'null', 'NULL'])"

CUSTOMER_INGEST_JOB = f"""
WITH {RECORDS}
SELECT DISTINCT fields[1] AS cust_id, fields[2] AS cust_name, fields[3] AS email_id,
    fields[4] AS cust_region, {RUN_TIME} AS process_date
FROM records
WHERE is_csv AND feed = 'customer' AND header = {CUSTOMER_HEADER} AND len(fields) = 4
    AND {HAS_ALL_VALUES}
"""

ORDER_INGEST_JOB = f"""
WITH {TYPED_ORDERS}
SELECT DISTINCT {ORDER_COLUMNS}, {RUN_TIME} AS process_date
FROM typed_orders
WHERE header = {ORDER_HEADER} AND len(fields) = 6 AND {HAS_ALL_VALUES}
    AND price_per_unit IS NOT NULL AND qty IS NOT NULL
"""
