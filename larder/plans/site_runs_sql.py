"""DuckDB SQL for each load's orders, given a ``forecasts`` table of its model's predictions."""

from larder.plans.ingestion_sql import LOAD_DAILY_DEMAND, LOAD_ORDER_JOB
from larder.plans.ordering_sql import order_quantity

LOAD_ORDERS_OF_FORECASTS = f"""
WITH quartiles AS (
    SELECT *, quantile_cont(demand, 0.25) OVER pooled AS q1,
        quantile_cont(demand, 0.75) OVER pooled AS q3
    FROM ({LOAD_DAILY_DEMAND}) WINDOW pooled AS (PARTITION BY load_id)
), series AS (
    SELECT load_id, store_id, sku, count(*) - 3 AS feature_rows,
        list_avg(list(demand ORDER BY date DESC)[:6]) AS recent_mean
    FROM quartiles WHERE demand BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
    GROUP BY ALL HAVING count(*) > 3
), trained AS (
    SELECT load_id, floor(0.8 * sum(feature_rows))::BIGINT AS train_rows
    FROM series GROUP BY ALL HAVING sum(feature_rows) >= 10
)
SELECT load_id, store_id, sku, source, train_rows, recent_mean, forecast_demand, current_stock,
    expiration_days, {order_quantity()} AS order_qty
FROM series
JOIN trained USING (load_id)
JOIN (SELECT * EXCLUDE (forecast_demand) FROM ({LOAD_ORDER_JOB})) USING (load_id, store_id, sku)
LEFT JOIN (SELECT load_id, store_id, sku, forecast_demand FROM forecasts)
    USING (load_id, store_id, sku)
"""
