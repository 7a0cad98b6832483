"""DuckDB SQL for forecasts that do not require a trained model."""

from larder.plans.demand_sql import OUTLIERS_IQR

_PRIOR_DAYS_WINDOW = (
    "ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING"
)

COLD_START_FORECAST = f"""
WITH known AS MATERIALIZED ({OUTLIERS_IQR}), levels AS (
    SELECT *, ln(1 + greatest(demand, 0)) AS level FROM known
    UNION ALL
    SELECT store_id, sku, (SELECT max(date) + 1 FROM known), NULL, NULL
    FROM known GROUP BY store_id, sku HAVING count(*) <= 3
), skus AS (
    SELECT *, coalesce(avg(demand) OVER pooled, 0) AS pooled_mean,
        (coalesce(sum(level) OVER pooled, 0) + ln(2)) / (count(level) OVER pooled + 1) AS prior,
        count(level) OVER of_sku AS sku_rows,
        (coalesce(sum(level) OVER of_sku, 0) + 0.5 * prior) / (sku_rows + 0.5) AS sku_level
    FROM levels WINDOW pooled AS ({_PRIOR_DAYS_WINDOW}), of_sku AS (PARTITION BY sku {_PRIOR_DAYS_WINDOW})
), series AS (
    SELECT *, (count(*) OVER own)::INT AS history_rows,
        coalesce(sum(level) OVER own, 0) AS own_level,
        coalesce(sum(excess) OVER of_store, 0) / (count(excess) OVER of_store + 20) AS store_excess
    FROM (SELECT *, if(sku_rows > 0, level - sku_level, NULL) AS excess FROM skus)
    WINDOW own AS (PARTITION BY store_id, sku {_PRIOR_DAYS_WINDOW}),
        of_store AS (PARTITION BY store_id {_PRIOR_DAYS_WINDOW})
)
SELECT store_id, sku, date, history_rows, demand, pooled_mean,
    exp(greatest((own_level + sku_level + store_excess) / (history_rows + 1), 0)) - 1
        AS predicted_demand
FROM series WHERE history_rows < 3 OR demand IS NULL
"""
