"""DuckDB SQL for the feature tables."""

from larder.plans.demand_sql import SERIES_WINDOW, FILL_MISSING_DATES, OUTLIERS_IQR

_CALENDAR_FEATURES = """
    (isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month,
    day(date)::INT AS day_of_month, (isodow(date) >= 6)::INT AS is_weekend
"""

WAPE_AND_BIAS = """
    sum(abs(forecast - demand)) / nullif(sum(abs(demand)), 0) AS wape,
    sum(forecast - demand) / nullif(sum(abs(demand)), 0) AS bias
"""


def history_features(
    lags: tuple[int, ...] = (1, 2, 3), windows: tuple[int, ...] = (3, 6)
) -> str:
    """Build the SELECT list for per-series lags and rolling statistics."""
    columns = [
        f"lag(demand, {lag}) OVER ({SERIES_WINDOW}) AS lag_{lag}" for lag in lags
    ]
    for size in windows:
        frame = f"({SERIES_WINDOW} ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING)"
        columns.append(f"avg(demand) OVER {frame} AS rolling_mean_{size}")
        columns.append(f"stddev_samp(demand) OVER {frame} AS rolling_std_{size}")
    return ", ".join(columns)


SKU_CODES = f"""
SELECT sku, (row_number() OVER (ORDER BY sku) - 1)::INT AS sku_code
FROM (SELECT DISTINCT sku FROM ({OUTLIERS_IQR}))
"""


def _complete_features(demand_sql: str) -> str:
    return f"""
    SELECT store_id, sku, date, demand, sku_code, {history_features()}, {_CALENDAR_FEATURES}
    FROM ({demand_sql}) JOIN ({SKU_CODES}) USING (sku)
    QUALIFY lag_3 IS NOT NULL
    """


FEATURE_TABLE = _complete_features(OUTLIERS_IQR)

LATEST_FEATURE_ROW = f"""
SELECT * FROM ({FEATURE_TABLE}) QUALIFY date = max(date) OVER (PARTITION BY store_id, sku)
"""

_DEMAND_WITH_NEXT_DAY = f"""
WITH known AS MATERIALIZED ({OUTLIERS_IQR})
SELECT * FROM known
UNION ALL SELECT DISTINCT store_id, sku, (SELECT max(date) + 1 FROM known), NULL FROM known
"""

NEXT_DAY_FEATURES = f"""
SELECT * EXCLUDE (demand) FROM ({_complete_features(_DEMAND_WITH_NEXT_DAY)}) WHERE demand IS NULL
"""

CALENDAR_LAG_FEATURES = f"""
SELECT store_id, sku, date, demand, {history_features((1, 7, 14), (7, 14))}, {_CALENDAR_FEATURES}
FROM ({FILL_MISSING_DATES})
"""

SPLIT_FEATURES = f"""
SELECT *, if(
    row_number() OVER (ORDER BY date, store_id, sku) <= count(*) OVER () * 4 // 5, 'train', 'test'
) AS split
FROM ({FEATURE_TABLE})
"""

TIME_SPLIT = f"SELECT store_id, sku, date, demand, split FROM ({SPLIT_FEATURES})"

BASELINE_ACCURACY = f"""
WITH marked AS MATERIALIZED ({SPLIT_FEATURES}),
means AS (
    SELECT store_id, sku, avg(demand) AS mean FROM marked WHERE split = 'train' GROUP BY ALL
),
pairs AS (
    SELECT store_id, demand,
        unnest(['lag_1', 'rolling_mean_3', 'rolling_mean_6', 'train_mean']) AS baseline,
        unnest([lag_1, rolling_mean_3, rolling_mean_6, coalesce(mean, 0)]) AS forecast
    FROM marked LEFT JOIN means USING (store_id, sku)
    WHERE split = 'test'
)
SELECT store_id, baseline, count(*) AS days, {WAPE_AND_BIAS} FROM pairs GROUP BY store_id, baseline
"""

FIRST_SERIES_HISTORY = f"""
SELECT store_id, sku, date, (row_number() OVER ({SERIES_WINDOW}))::INT AS step, demand
FROM ({FEATURE_TABLE})
QUALIFY rank() OVER (ORDER BY store_id, sku) = 1
"""
