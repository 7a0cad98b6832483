"""DuckDB SQL for parsing feed responses and CSV files from the landing zone."""

from larder.functions.headers import ALIAS_TO_STANDARD_NAME
from larder.plans.intake_sql import parse_date_sql, parse_number_sql

_CSV_FIELD = r'(?:"(?:[^"]|"")*")?[^,\r\n]*'


def _normalize_header(header: str) -> str:
    normalized = rf"replace(lower(regexp_replace({header}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_')"
    return f"coalesce(MAP {ALIAS_TO_STANDARD_NAME}[{normalized}], {normalized})"


CSV_CELLS = f"""
WITH files AS (
    SELECT * EXCLUDE (body), list_filter(
        regexp_extract_all(
            regexp_replace(body, '^' || chr(65279), ''), '{_CSV_FIELD}(?:,{_CSV_FIELD})*'
        ),
        lambda line: line <> ''
    ) AS lines
    FROM csv_exports
),
records AS (
    SELECT file_id, load_id, file_name, generate_subscripts(lines, 1) AS line,
        regexp_extract_all(unnest(lines) || ',', '({_CSV_FIELD}),', 1) AS fields
    FROM files
),
cells AS (
    SELECT * EXCLUDE (fields), len(fields) AS width, generate_subscripts(fields, 1) AS place,
        unnest(fields) AS field
    FROM records
)
SELECT * EXCLUDE (field), if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS cell
FROM cells
"""

NORMALIZE_HEADERS = f"""
SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM (
    SELECT file_id, (place - 1)::INT AS position, cell AS raw_name,
        {_normalize_header("cell")} AS column_name
    FROM ({CSV_CELLS})
    WHERE line = 1 AND ends_with(file_name, '.csv')
)
"""

# One row per valid record and header field. Empty or missing fields are null.
CSV_FIELDS = f"""
WITH all_cells AS MATERIALIZED ({CSV_CELLS}),
headers AS (
    SELECT file_id, place, width, cell AS header, {_normalize_header("cell")} AS column_name
    FROM all_cells WHERE line = 1
),
slots AS (
    SELECT headers.*, load_id, file_name, line
    FROM headers JOIN all_cells firsts USING (file_id)
    WHERE line > 1 AND firsts.place = 1 AND firsts.width <= headers.width
)
SELECT slots.*, nullif(cell, '') AS cell FROM slots LEFT JOIN all_cells USING (file_id, line, place)
"""

DEMAND_SERIES_IMPORT = f"""
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line) - 1)::INT AS position,
    load_id, {parse_date_sql("cells[date_at]")} AS date, {parse_number_sql("cells[demand_at]")} AS demand
FROM (
    SELECT file_id, load_id, line, list(cell ORDER BY place) AS cells,
        coalesce(min(place) FILTER (lower(header) IN ('date', 'day', 'period')), 1) AS date_at,
        coalesce(min(place) FILTER (lower(header) IN ('demand', 'quantity', 'qty')), 2) AS demand_at
    FROM ({CSV_FIELDS})
    WHERE starts_with(file_name, 'series_') AND ends_with(file_name, '.csv')
    GROUP BY file_id, load_id, line
)
WHERE demand_at <= len(cells)
"""

# Extract the standard columns from ``fields``, a per-record map of standard names to strings.
STANDARD_COLUMNS = f"""
    {parse_date_sql("fields['date']")} AS date, fields['store_id'] AS store_id,
    fields['warehouse_id'] AS warehouse_id,
    if(map_contains(fields, 'product_id'), fields['product_id'], fields['sku']) AS product_id,
    coalesce(fields['sku'], fields['product_id']) AS sku, fields['name'] AS name,
    fields['category'] AS category, {parse_number_sql("fields['quantity']")} AS quantity,
    {parse_number_sql("fields['amount']")} AS amount, fields['reason'] AS reason,
    {parse_number_sql("fields['expiration_days']")} AS expiration_days
"""

IS_USABLE = "coalesce(http_status < 400 AND json_valid(body), false)"

FEED_ENTRIES = f"""
WITH usable AS MATERIALIZED (SELECT * FROM feed_responses WHERE {IS_USABLE}),
listed AS (
    SELECT response_id, load_id, feed, CASE
        WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
        WHEN json_type(body, '$.items') = 'ARRAY' AND feed = 'products'
            THEN json_extract(body, '$.items[*]')
        WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
        WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]')
        WHEN json_type(body, '$.results') = 'ARRAY' THEN json_extract(body, '$.results[*]')
        WHEN json_type(body, '$.records') = 'ARRAY' THEN json_extract(body, '$.records[*]')
        WHEN json_type(body, '$.result') = 'ARRAY' THEN json_extract(body, '$.result[*]')
        WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
    END AS entries
    FROM usable
)
SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
FROM listed
"""

FEED_RECORDS = f"""
WITH objects AS ({FEED_ENTRIES}),
pairs AS (
    SELECT * EXCLUDE (entry), unnest(json_keys(entry)) AS header,
        unnest(json_extract_string(entry, '$.*')) AS cell
    FROM objects WHERE json_type(entry) = 'OBJECT'
),
renamed AS (
    SELECT response_id, load_id, feed, place, {_normalize_header("header")} AS column_name,
        min(cell) AS cell
    FROM pairs
    GROUP BY ALL
)
SELECT response_id, place, load_id, feed, {STANDARD_COLUMNS}
FROM (
    SELECT response_id, place, load_id, feed, map(list(column_name), list(cell)) AS fields
    FROM renamed
    GROUP BY response_id, load_id, feed, place
)
"""

SALES_FEED_SCAN = f"""
SELECT DISTINCT load_id, date, product_id, sku, name, category, quantity, amount
FROM ({FEED_RECORDS})
WHERE feed = 'sales' AND date BETWEEN '2024-01-01' AND '2024-12-31'
"""

INVENTORY_FEED_SCAN = f"""
SELECT DISTINCT load_id, date, warehouse_id, product_id, sku, name, quantity
FROM ({FEED_RECORDS})
WHERE feed = 'inventory' AND date = '2024-12-31'
"""

LOSS_FEED_SCAN = f"""
SELECT DISTINCT load_id, date, product_id, sku, quantity, amount, reason
FROM ({FEED_RECORDS})
WHERE feed = 'losses' AND date = '2024-12-31'
"""


def _extract_attribute(key: str) -> str:
    return f"[json_extract(o, '$.{key}') FOR o IN objects IF json_exists(o, '$.{key}')][-1]"


def _extract_if_type(json_type: str, value: str) -> str:
    return f"if(json_type({value}) = '{json_type}', json_extract_string({value}, '$'), NULL)"


def _extract_number(value: str) -> str:
    return parse_number_sql(f"json_extract_string({value}, '$')")


PRODUCT_ATTRIBUTE_FLATTEN = f"""
WITH usable AS MATERIALIZED (SELECT * FROM feed_responses WHERE feed = 'products' AND {IS_USABLE}),
listed AS (SELECT response_id, load_id, json_extract(body, '$.items[*]') AS items FROM usable),
entries AS (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM listed)
SELECT response_id, (place - 1)::INT AS position, load_id,
    {_extract_if_type("VARCHAR", "json_extract(item, '$.item_code')")} AS item_code,
    {_extract_if_type("VARCHAR", "json_extract(item, '$.item_name')")} AS item_name,
    {_extract_number(_extract_attribute("ExpirationDays"))} AS expiration_days,
    {_extract_number(_extract_attribute("DaysCount"))} AS days_count,
    {_extract_number(_extract_attribute("MinStockLevel"))} AS min_stock_level,
    {_extract_if_type("VARCHAR", _extract_attribute("ProductGroup"))} AS product_group,
    {_extract_if_type("VARCHAR", _extract_attribute("UnitOfMeasure"))} AS unit_of_measure,
    {_extract_if_type("BOOLEAN", _extract_attribute("Needfridge"))}::BOOLEAN AS need_fridge,
    {_extract_if_type("BOOLEAN", _extract_attribute("Needfreezer"))}::BOOLEAN AS need_freezer,
    len(list_distinct(flatten([json_keys(o) FOR o IN objects])))::INT AS attribute_count
FROM (SELECT *, json_extract(item, '$.item_information[*]') AS objects FROM entries)
WHERE json_type(item) = 'OBJECT'
"""
