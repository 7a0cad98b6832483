"""DuckDB SQL for the ingested loads and their orders."""

from larder.plans.deliveries_sql import (
    CSV_FIELDS,
    FEED_ENTRIES,
    FEED_RECORDS,
    INVENTORY_FEED_SCAN,
    IS_USABLE,
    LOSS_FEED_SCAN,
    PRODUCT_ATTRIBUTE_FLATTEN,
    SALES_FEED_SCAN,
    STANDARD_COLUMNS,
)
from larder.plans.demand_sql import HAS_SERIES_DAY
from larder.plans.intake_sql import UNION_COLUMNS
from larder.plans.ordering_sql import build_latest_stock_query, order_quantity

_CSV_RECORDS = f"""
WITH merged AS (
    SELECT file_id, load_id, replace(file_name, '.csv', '') AS kind, line, column_name,
        arg_min(cell, place) FILTER (cell IS NOT NULL) AS cell
    FROM ({CSV_FIELDS})
    WHERE file_name IN ('sales.csv', 'inventory.csv', 'products.csv', 'losses.csv')
    GROUP BY ALL
)
SELECT DISTINCT file_id, load_id, kind, list_sort(map_keys(fields)) AS offered, unknown_cells,
    {STANDARD_COLUMNS}
FROM (
    SELECT file_id, load_id, kind, map(list(column_name), list(cell)) AS fields,
        list(cell ORDER BY column_name) FILTER (column_name NOT IN (
            'date', 'store_id', 'warehouse_id', 'product_id', 'sku', 'name', 'category',
            'quantity', 'amount', 'reason', 'expiration_days'
        )) AS unknown_cells
    FROM merged
    GROUP BY file_id, load_id, kind, line
)
"""

CSV_INGEST_JOB = f"SELECT load_id, {UNION_COLUMNS} FROM ({_CSV_RECORDS})"

COMPLETE_LOADS = f"""
SELECT load_id
FROM feed_responses
WHERE {IS_USABLE} AND feed IN ('sales', 'inventory', 'products', 'losses')
GROUP BY load_id
HAVING count(DISTINCT feed) = 4
"""

FEED_INGEST_JOB = f"""
SELECT DISTINCT load_id, {UNION_COLUMNS}
FROM (
    SELECT 'sales' AS kind, NULL::VARCHAR AS store_id, * FROM ({SALES_FEED_SCAN})
    UNION ALL BY NAME SELECT 'inventory' AS kind, * FROM ({INVENTORY_FEED_SCAN})
    UNION ALL BY NAME SELECT 'losses' AS kind, * FROM ({LOSS_FEED_SCAN})
    UNION ALL BY NAME
    SELECT 'products' AS kind, load_id, item_code AS product_id, item_code AS sku,
        item_name AS name, product_group AS category, expiration_days
    FROM ({PRODUCT_ATTRIBUTE_FLATTEN})
)
WHERE load_id IN ({COMPLETE_LOADS})
"""

FEED_AUDIT_JOB = f"""
WITH records AS (
    SELECT * REPLACE (
        NULL::VARCHAR AS store_id, if(feed = 'inventory', warehouse_id, NULL) AS warehouse_id,
        if(feed = 'losses', NULL, name) AS name, if(feed = 'sales', category, NULL) AS category,
        if(feed = 'inventory', NULL, amount) AS amount, if(feed = 'losses', reason, NULL) AS reason,
        NULL::DOUBLE AS expiration_days
    ), feed AS kind, date = '2024-12-31' OR feed = 'sales' AND year(date) = 2024 AS is_taken
    FROM ({FEED_ENTRIES}) LEFT JOIN ({FEED_RECORDS}) USING (response_id, place, load_id, feed)
    WHERE feed IN ('sales', 'inventory', 'losses') AND json_type(entry) = 'OBJECT'
    UNION ALL BY NAME
    SELECT response_id, position + 1 AS place, load_id, 'products' AS kind, item_code AS sku,
        item_name AS name, product_group AS category, expiration_days, true AS is_taken
    FROM ({PRODUCT_ATTRIBUTE_FLATTEN})
), fates AS (
    SELECT response_id, place, CASE
        WHEN is_taken IS NOT TRUE THEN 'off_date'
        WHEN load_id NOT IN ({COMPLETE_LOADS}) THEN 'withheld'
        WHEN row_number() OVER same_row > 1 THEN 'duplicates'
        ELSE 'published'
    END AS fate
    FROM records
    WINDOW same_row AS (PARTITION BY load_id, {UNION_COLUMNS} ORDER BY response_id, place)
)
SELECT response_id, load_id, feed, outcome, count(place) AS entries,
    count(place) - count(fate) AS skipped, count(*) FILTER (fate = 'off_date') AS off_date,
    count(*) FILTER (fate = 'withheld') AS withheld,
    count(*) FILTER (fate = 'duplicates') AS duplicates,
    count(*) FILTER (fate = 'published') AS published
FROM (
    SELECT response_id, load_id, feed, CASE
        WHEN http_status IS NULL THEN 'no_reply'
        WHEN http_status >= 400 THEN 'http_error'
        ELSE if({IS_USABLE}, 'usable', 'unreadable')
    END AS outcome
    FROM feed_responses
)
LEFT JOIN (SELECT response_id, place FROM ({FEED_ENTRIES})) USING (response_id)
LEFT JOIN fates USING (response_id, place)
GROUP BY ALL
"""

_LOAD_ROWS = f"""
SELECT load_id, 'feed' AS source, {UNION_COLUMNS}, ['quantity'] AS offered
FROM ({FEED_INGEST_JOB})
UNION ALL
SELECT load_id, 'csv', {UNION_COLUMNS}, offered FROM ({_CSV_RECORDS})
WHERE load_id NOT IN ({COMPLETE_LOADS})
"""

SOURCE_FALLBACK_JOB = f"SELECT * EXCLUDE (offered) FROM ({_LOAD_ROWS})"

LOAD_DAILY_DEMAND = f"""
SELECT load_id, store_id, sku, date, measure,
    coalesce(sum(if(measure = 'quantity', quantity, amount)), 0) AS demand
FROM (
    SELECT * REPLACE (if(list_contains(offered, 'store_id'), store_id, 'ALL') AS store_id),
        if(list_contains(offered, 'quantity'), 'quantity', 'amount') AS measure
    FROM ({_LOAD_ROWS})
    WHERE kind = 'sales' AND list_has_any(offered, ['quantity', 'amount'])
)
WHERE {HAS_SERIES_DAY}
GROUP BY load_id, store_id, sku, date, measure
"""

LOAD_ORDER_JOB = f"""
WITH load_rows AS MATERIALIZED ({SOURCE_FALLBACK_JOB}),
means AS (
    SELECT load_id, store_id, sku, sum(demand) / count(*) AS forecast_demand
    FROM ({LOAD_DAILY_DEMAND})
    GROUP BY ALL
    HAVING count(*) >= 3
),
stock AS ({build_latest_stock_query("FROM load_rows WHERE kind = 'inventory'", "load_id, sku")}),
lives AS (
    SELECT load_id, sku, min(coalesce(expiration_days, 7)) AS life
    FROM load_rows WHERE kind = 'products'
    GROUP BY ALL
)
SELECT *, {order_quantity()} AS order_qty
FROM (
    SELECT load_id, store_id, sku, source, forecast_demand,
        coalesce(current_stock, 0) AS current_stock, coalesce(life, 7) AS expiration_days
    FROM means
    JOIN (SELECT DISTINCT load_id, source FROM load_rows) USING (load_id)
    LEFT JOIN stock USING (load_id, sku)
    LEFT JOIN lives USING (load_id, sku)
)
"""
