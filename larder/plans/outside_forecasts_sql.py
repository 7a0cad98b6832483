"""DuckDB SQL for the external forecasts and their accuracy metrics."""

from larder.plans.demand_sql import DAILY_DEMAND, OUTLIERS_IQR
from larder.plans.features_sql import WAPE_AND_BIAS
from larder.plans.intake_sql import CATEGORIES, parse_date_sql, parse_number_sql

SERIES_PAYLOAD_EXPORT = f"""
SELECT store_id, sku, store_id || ':' || sku AS identifier, count(*)::INT AS points,
    min(month_start) AS first_date, max(month_start) AS last_date, sum(units) AS total_value,
    json_object(
        'identifier', store_id || ':' || sku,
        'data', list({{'date': month_start, 'value': units}} ORDER BY month_start),
        'periods', 6, 'frequency', 'M', 'data_type', 'sales', 'model', 'standard'
    )::VARCHAR AS payload
FROM (
    SELECT store_id, sku, date_trunc('month', date)::DATE AS month_start, sum(demand) AS units
    FROM ({DAILY_DEMAND})
    GROUP BY ALL
)
GROUP BY store_id, sku
"""

EXTERNAL_FORECAST_SCAN = f"""
WITH replies AS MATERIALIZED (
    SELECT DISTINCT * FROM forecast_responses WHERE http_status < 400 AND json_valid(body)
),
listed AS (SELECT *, json_extract(body, '$.forecast[*]') AS points FROM replies),
entries AS (SELECT *, unnest(points) AS point, generate_subscripts(points, 1) AS place FROM listed)
SELECT request_id, (place - 1)::INT AS position, store_id, sku, requested_at,
    if(json_type(body, '$.method') = 'VARCHAR', body ->> 'method', 'unknown') AS method,
    {parse_date_sql("(point ->> 'date')")} AS date,
    {parse_number_sql("(point ->> 'value')")} AS value,
    {parse_number_sql("(point ->> 'lower')")} AS lower,
    {parse_number_sql("(point ->> 'upper')")} AS upper
FROM entries
WHERE json_type(point) = 'OBJECT'
"""

_ADVANCE_FORECASTS = f"""
SELECT *, value AS forecast, (date - make_timestamp(epoch_us(requested_at))::DATE)::INT AS horizon
FROM ({EXTERNAL_FORECAST_SCAN})
WHERE horizon > 0 AND value IS NOT NULL
"""

LATEST_EXTERNAL_FORECAST = f"""
SELECT store_id, sku, date, request_id, method, forecast, lower, upper
FROM ({_ADVANCE_FORECASTS})
QUALIFY row_number() OVER (
    PARTITION BY store_id, sku, date ORDER BY requested_at DESC, request_id DESC, position DESC
) = 1
"""

FORECAST_ATTACH = f"""
SELECT store_id, sku, date, demand, coalesce(latest.forecast, 0) AS forecast,
    latest.forecast IS NOT NULL AS has_forecast
FROM ({DAILY_DEMAND}) LEFT JOIN ({LATEST_EXTERNAL_FORECAST}) latest USING (store_id, sku, date)
"""

FORECAST_DAYS = f"""
SELECT * FROM ({DAILY_DEMAND}) JOIN ({LATEST_EXTERNAL_FORECAST}) USING (store_id, sku, date)
"""

FORECAST_ACCURACY = f"""
SELECT store_id, sku, count(*) AS days, sum(abs(forecast - demand)) AS absolute_error,
    {WAPE_AND_BIAS}
FROM ({FORECAST_DAYS})
GROUP BY store_id, sku
"""

FORECAST_ACCURACY_ROLLUP = f"""
SELECT level, member, count(*) AS days, {WAPE_AND_BIAS}
FROM (
    SELECT demand, forecast, unnest(['all', 'store', 'category', 'method']) AS level,
        unnest(['all', store_id, coalesce(category, 'unknown'), method]) AS member
    FROM ({FORECAST_DAYS}) LEFT JOIN ({CATEGORIES}) USING (sku)
)
GROUP BY level, member
"""

FORECAST_HORIZON_ACCURACY = f"""
SELECT method, horizon, count(*) AS points, {WAPE_AND_BIAS},
    count(lower + upper) AS bounded_points,
    count(*) FILTER (demand BETWEEN lower AND upper) / nullif(bounded_points, 0) AS coverage
FROM ({_ADVANCE_FORECASTS}) JOIN ({DAILY_DEMAND}) USING (store_id, sku, date)
GROUP BY method, horizon
"""

ERROR_HISTOGRAM = f"""
WITH misses AS MATERIALIZED (
    SELECT store_id, demand - forecast AS miss
    FROM ({OUTLIERS_IQR}) JOIN ({LATEST_EXTERNAL_FORECAST}) USING (store_id, sku, date)
),
spans AS (
    SELECT store_id, min(miss) AS low, max(miss) AS high, avg(miss) AS mean_error,
        if(low = high, 1, least(30, greatest(1, count(*) // 2))) AS bins
    FROM misses
    GROUP BY store_id
),
grid AS (
    SELECT *, low + (high - low) * bin / bins AS bin_low,
        if(bin = bins - 1, high, low + (high - low) * (bin + 1) / bins) AS bin_high
    FROM (SELECT *, unnest(range(bins))::INT AS bin FROM spans)
)
SELECT grid.store_id, bin, bin_low, bin_high, count(miss) AS errors, mean_error
FROM grid
LEFT JOIN misses
    ON misses.store_id = grid.store_id AND miss >= bin_low AND (miss < bin_high OR bin = bins - 1)
GROUP BY ALL
"""

ACTUAL_VS_PREDICTED = f"""
SELECT store_id, date, count(*) AS skus, sum(demand) AS actual, sum(forecast) AS predicted
FROM ({FORECAST_DAYS})
GROUP BY store_id, date
"""
