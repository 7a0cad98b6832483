"""DuckDB SQL for the run metrics, waste reports and exported orders."""

from larder.plans.demand_sql import CORRECTED_DEMAND, DAILY_DEMAND, OUTLIERS_IQR
from larder.plans.features_sql import FEATURE_TABLE
from larder.plans.intake_sql import (
    CATEGORIES,
    CLEAN_INVENTORY,
    CLEAN_LOSSES,
    CLEAN_PRODUCTS,
    CLEAN_SALES,
)
from larder.plans.ordering_sql import ORDER_RECOMMENDATIONS


def _rows(query: str) -> str:
    return f"(SELECT count(*) FROM ({query}))"


_RUN_METRICS = {
    "sales_rows": _rows(CLEAN_SALES),
    "inventory_rows": _rows(CLEAN_INVENTORY),
    "products_rows": _rows(CLEAN_PRODUCTS),
    "losses_rows": _rows(CLEAN_LOSSES),
    "sales_duplicates": f"{_rows('FROM till_sales')} - {_rows(CLEAN_SALES)}",
    "inventory_duplicates": f"{_rows('FROM stock_balances')} - {_rows(CLEAN_INVENTORY)}",
    "products_duplicates": f"{_rows('FROM product_master')} - {_rows(CLEAN_PRODUCTS)}",
    "losses_duplicates": f"{_rows('FROM write_offs')} - {_rows(CLEAN_LOSSES)}",
    "demand_rows": _rows(DAILY_DEMAND),
    "outliers_removed": f"{_rows(DAILY_DEMAND)} - {_rows(OUTLIERS_IQR)}",
    "censored_rows": _rows(f"FROM ({CORRECTED_DEMAND}) WHERE censored"),
    "feature_rows": _rows(FEATURE_TABLE),
    "order_rows": _rows(ORDER_RECOMMENDATIONS),
    "order_units": f"(SELECT coalesce(sum(order_qty), 0)::BIGINT FROM ({ORDER_RECOMMENDATIONS}))",
}

RUN_SUMMARY = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, {value} AS value"
    for metric, value in _RUN_METRICS.items()
)

WRITE_OFF_RATE = f"""
WITH sold AS (
    SELECT sku, date_trunc('month', date)::DATE AS month_start, sum(demand) AS units
    FROM ({DAILY_DEMAND})
    GROUP BY ALL
),
lost AS (
    SELECT sku, date_trunc('month', date)::DATE AS month_start, sum(quantity) AS units
    FROM ({CLEAN_LOSSES})
    WHERE sku IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT sku, month_start, coalesce(sold.units, 0) AS demand, coalesce(lost.units, 0) AS written_off,
    if(demand > 0, written_off / demand, NULL) AS waste_rate
FROM sold FULL JOIN lost USING (sku, month_start)
"""

WRITE_OFFS_BY_REASON = f"""
SELECT coalesce(category, 'unknown') AS category,
    coalesce(nullif(lower(trim(reason, ' ')), ''), 'unknown') AS reason, count(*) AS entries,
    coalesce(sum(quantity), 0) AS quantity, coalesce(sum(amount), 0) AS amount
FROM ({CLEAN_LOSSES}) LEFT JOIN ({CATEGORIES}) USING (sku)
GROUP BY 1, 2
"""

RESULT_EXPORT = f"""
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, * FROM ({ORDER_RECOMMENDATIONS})
"""
