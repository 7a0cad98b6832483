"""DuckDB batch queries that compute the expected final output of the sales streams."""

from larder.plans.demand_sql import DAILY_DEMAND, HAS_SERIES_DAY
from larder.plans.intake_sql import CLEAN_SALES, TYPED_SALES

STREAM_CLEAN_SALES = f"SELECT * FROM ({CLEAN_SALES}) WHERE {HAS_SERIES_DAY}"

STREAM_DAILY_DEMAND = f"""
SELECT store_id, sku, date, coalesce(sum(quantity), 0) AS demand, count(*) AS lines
FROM ({STREAM_CLEAN_SALES})
GROUP BY store_id, sku, date
"""

STREAM_RECENT_DEMAND = f"""
SELECT store_id, sku, last_date, recent[1] AS lag_1, recent[2] AS lag_2, recent[3] AS lag_3,
    list_avg(recent[:3]) AS rolling_mean_3, list_stddev_samp(recent[:3]) AS rolling_std_3,
    list_avg(recent[:6]) AS rolling_mean_6, list_stddev_samp(recent[:6]) AS rolling_std_6
FROM (
    SELECT store_id, sku, max(date) AS last_date, list(demand ORDER BY date DESC) AS recent
    FROM ({DAILY_DEMAND})
    GROUP BY store_id, sku
)
"""

STREAM_INTAKE_MONITOR = f"""
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS lines,
    count(*) FILTER (NOT ({HAS_SERIES_DAY})) AS unusable_lines,
    count(*) FILTER (delay > 0) AS late_lines, max(delay)::INT AS max_delay_days
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE - date AS delay FROM ({TYPED_SALES}))
GROUP BY hour_start
"""
