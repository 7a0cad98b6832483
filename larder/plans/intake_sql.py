"""DuckDB SQL for the clean tables and input quality reports."""


def parse_date_sql(expr: str) -> str:
    """Build a SQL expression that parses a date in any supported format."""
    date_str = f"split_part(split_part(trim({expr}, ' '), ' ', 1), 'T', 1)"
    return rf"""CASE
        WHEN contains({date_str}, '0000') THEN NULL
        WHEN regexp_full_match({date_str}, '\d\d?\.\d\d?\.\d{{4}}') THEN try_strptime({date_str}, '%d.%m.%Y')
        WHEN regexp_full_match({date_str}, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime({date_str}, '%Y-%m-%d')
        WHEN regexp_full_match({date_str}, '\d{{4}}/\d\d?/\d\d?') THEN try_strptime({date_str}, '%Y/%m/%d')
    END::DATE"""


def finite_or_null_sql(expr: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_number_sql(expr: str) -> str:
    """Build a SQL expression that parses a finite decimal number."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN {finite_or_null_sql(f"try_cast({expr} AS DOUBLE)")} END"""


TYPED_SALES = f"""
SELECT {parse_date_sql("date")} AS date, store_id, product_id, coalesce(sku, product_id) AS sku, name,
    category, {finite_or_null_sql("quantity")} AS quantity, {finite_or_null_sql("amount")} AS amount, received_at
FROM till_sales
"""

CLEAN_SALES = f"SELECT DISTINCT * EXCLUDE (received_at) FROM ({TYPED_SALES})"

CLEAN_INVENTORY = f"""
SELECT DISTINCT {parse_date_sql("date")} AS date, warehouse_id, product_id,
    coalesce(sku, product_id) AS sku, {finite_or_null_sql("quantity")} AS quantity
FROM stock_balances
"""

TYPED_PRODUCTS = f"""
SELECT product_id, coalesce(sku, product_id) AS sku, name, category,
    {parse_number_sql("expiration_days")} AS expiration_days, received_at
FROM product_master
"""

CLEAN_PRODUCTS = f"SELECT DISTINCT * EXCLUDE (received_at) FROM ({TYPED_PRODUCTS})"

CLEAN_LOSSES = f"""
SELECT DISTINCT {parse_date_sql("date")} AS date, product_id, coalesce(sku, product_id) AS sku,
    {finite_or_null_sql("quantity")} AS quantity, {finite_or_null_sql("amount")} AS amount, reason
FROM write_offs
"""

UNION_COLUMNS = """
    kind, date, store_id, warehouse_id, product_id, sku, name, category, quantity, amount, reason,
    expiration_days
"""

CLEAN_INPUTS = f"""
SELECT {UNION_COLUMNS}
FROM (
    SELECT 'sales' AS kind, * FROM ({CLEAN_SALES})
    UNION ALL BY NAME SELECT 'inventory' AS kind, * FROM ({CLEAN_INVENTORY})
    UNION ALL BY NAME SELECT 'products' AS kind, * FROM ({CLEAN_PRODUCTS})
    UNION ALL BY NAME SELECT 'losses' AS kind, * FROM ({CLEAN_LOSSES})
)
"""

PARSE_DATES = f"""
SELECT source_table, raw_date, {parse_date_sql("raw_date")} AS parsed_date, count(*) AS row_count
FROM (
    SELECT 'till_sales' AS source_table, date AS raw_date FROM till_sales
    UNION ALL SELECT 'stock_balances', date FROM stock_balances
    UNION ALL SELECT 'write_offs', date FROM write_offs
)
WHERE raw_date IS NOT NULL
GROUP BY source_table, raw_date
"""


def _build_quality_query(
    table: str, clean_query: str, missing_date_filter: str, measure_col: str
) -> str:
    return f"""
    SELECT '{table}' AS source_table,
        (SELECT count(*) FROM {table}) AS raw_rows,
        count(*) AS clean_rows,
        (SELECT count(*) FROM {table}) - count(*) AS duplicate_rows,
        (SELECT count(product_id) FROM {table} WHERE sku IS NULL) AS sku_filled,
        count(*) - count(sku) AS no_sku,
        count(*) FILTER ({missing_date_filter}) AS no_date,
        count(*) - count({measure_col}) AS no_number,
        count(sku) - count(listed) AS unknown_sku
    FROM ({clean_query})
    LEFT JOIN (SELECT DISTINCT sku AS listed FROM ({CLEAN_PRODUCTS})) ON sku = listed
    """


INPUT_QUALITY_REPORT = " UNION ALL ".join(
    [
        _build_quality_query("till_sales", CLEAN_SALES, "date IS NULL", "quantity"),
        _build_quality_query(
            "stock_balances", CLEAN_INVENTORY, "date IS NULL", "quantity"
        ),
        _build_quality_query(
            "product_master", CLEAN_PRODUCTS, "false", "expiration_days"
        ),
        _build_quality_query("write_offs", CLEAN_LOSSES, "date IS NULL", "quantity"),
    ]
)

SHELF_LIVES = f"""
SELECT sku, min(coalesce(expiration_days, 7)) AS expiration_days
FROM ({CLEAN_PRODUCTS})
GROUP BY sku
"""

CATEGORIES = (
    f"SELECT sku, min(category) AS category FROM ({CLEAN_PRODUCTS}) GROUP BY sku"
)
