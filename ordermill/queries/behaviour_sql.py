"""DuckDB reference SQL for the queries in `behaviour`."""

from ordermill.queries.common_sql import (
    ACTIVE_AMOUNTS,
    CLEAN_ORDERS,
    NULL_MARKERS,
    PURCHASES,
    month_start,
    total,
)


def _quintile_score(order_by: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER () AS INT)"


CUSTOMER_RFM_SCORES = f"""
WITH {PURCHASES},
buyers AS (
    SELECT cust_id, CAST(DATE '2024-01-01' - max(order_day) AS INT) AS recency_days,
        count(DISTINCT order_id) AS frequency, {total("amount")} AS monetary
    FROM purchases GROUP BY cust_id)
SELECT *, {_quintile_score("recency_days DESC")} AS r_score, {_quintile_score("frequency")} AS f_score,
    {_quintile_score("monetary")} AS m_score
FROM buyers
"""

COHORT_RETENTION = f"""
WITH {PURCHASES},
members AS (
    SELECT cust_id, cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT cust_id, {month_start("min(order_day)")} AS cohort_month FROM purchases GROUP BY cust_id))
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_day) AS INT) AS months_since,
    cohort_size, count(DISTINCT cust_id) AS buyers, buyers / cohort_size AS retention,
    {total("amount")} AS total_amount
FROM purchases JOIN members USING (cust_id) GROUP BY 1, 2, 3
"""

CUSTOMER_ROLLING_SPEND = f"""
WITH {ACTIVE_AMOUNTS},
days AS (
    SELECT cust_id, order_day, {total("amount")} AS day_amount
    FROM active_amounts WHERE order_day IS NOT NULL GROUP BY ALL)
SELECT d.cust_id, d.order_day, d.day_amount,
    {total("CASE WHEN d.order_day - e.order_day < 30 THEN e.day_amount END")} AS amount_30d,
    {total("e.day_amount")} AS lifetime_amount,
    CAST(min(nullif(d.order_day - e.order_day, 0)) AS INT) AS days_since_previous
FROM days d JOIN days e ON d.cust_id = e.cust_id AND e.order_day <= d.order_day GROUP BY ALL
"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT cust_id, lower(trim(email_id, ' ')) AS address
    FROM (SELECT cust_id, email_id FROM customer_snapshot
        UNION ALL SELECT cust_id, email_id FROM customer_drops)
    WHERE cust_id NOT IN {NULL_MARKERS}),
linking AS (
    SELECT * FROM uses WHERE contains(address, '@') QUALIFY count(*) OVER (PARTITION BY address) <= 5),
links AS (SELECT a.cust_id AS here, b.cust_id AS there FROM linking a JOIN linking b USING (address)),
reach (cust_id, here) AS (
    SELECT cust_id, cust_id FROM uses
    UNION SELECT cust_id, there FROM reach JOIN links USING (here))
SELECT cust_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY cust_id
"""

# DuckDB's levenshtein counts bytes, so it only prefilters candidate pairs; the exact check compares code points.
SIMILAR_CUSTOMER_NAMES = """
WITH people AS (SELECT cust_id, cust_region, lower(trim(cust_name, ' ')) AS name FROM customer_snapshot),
close_pairs AS MATERIALIZED (
    SELECT a.cust_id, b.cust_id AS other_id, a.name AS x, b.name AS y
    FROM people a JOIN people b USING (cust_region)
    WHERE CASE WHEN a.cust_id <> b.cust_id AND abs(length(a.name) - length(b.name)) <= 1
        THEN levenshtein(a.name, b.name) <= 4 END),
matches AS (
    SELECT cust_id, other_id, CAST(x <> y AS INT) AS distance FROM close_pairs
    WHERE x = y OR list_bool_or(list_transform(
        range(greatest(length(x), length(y))),
        lambda i: left(x, i) = left(y, i) AND (substr(x, i + 2) IN (substr(y, i + 2), substr(y, i + 1))
            OR substr(x, i + 1) = substr(y, i + 2)))))
SELECT cust_id, count(*) AS match_count, first(other_id ORDER BY distance, other_id) AS nearest_cust_id,
    min(distance) AS name_distance
FROM matches GROUP BY cust_id
"""

_BASKETS = f"""{CLEAN_ORDERS},
contents AS (SELECT DISTINCT order_id, item_name FROM clean_orders),
baskets AS (SELECT count(DISTINCT order_id) AS n FROM contents)"""

ITEMS_BOUGHT_TOGETHER = f"""
WITH {_BASKETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY item_name) AS item_baskets FROM contents)
SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS pair_baskets,
    pair_baskets / a.item_baskets AS confidence,
    confidence / (b.item_baskets / (SELECT n FROM baskets)) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.item_name < b.item_name
GROUP BY a.item_name, b.item_name, a.item_baskets, b.item_baskets HAVING count(*) >= 3
"""

FREQUENT_ITEM_BUNDLES = f"""
WITH RECURSIVE {_BASKETS},
found (order_id, bundle, last_item) AS (
    SELECT order_id, [item_name], item_name FROM contents
    UNION ALL
    SELECT f.order_id, list_append(f.bundle, c.item_name), c.item_name
    FROM found f JOIN contents c ON f.order_id = c.order_id AND c.item_name > f.last_item
    QUALIFY count(*) OVER (PARTITION BY f.bundle, c.item_name)
        >= (SELECT greatest(2, (n + 4999) // 5000) FROM baskets))
SELECT bundle, CAST(len(bundle) AS INT) AS bundle_size, count(*) AS basket_count
FROM found WHERE len(bundle) >= 3 GROUP BY bundle
"""
