"""DuckDB SQL for daily demand and its corrections."""

from larder.plans.intake_sql import (
    CATEGORIES,
    CLEAN_INVENTORY,
    CLEAN_LOSSES,
    CLEAN_SALES,
    SHELF_LIVES,
)

SERIES_WINDOW = "PARTITION BY store_id, sku ORDER BY date"
HAS_SERIES_DAY = "store_id IS NOT NULL AND sku IS NOT NULL AND date IS NOT NULL"

DAILY_DEMAND = f"""
SELECT store_id, sku, date, coalesce(sum(quantity), 0) AS demand
FROM ({CLEAN_SALES})
WHERE {HAS_SERIES_DAY}
GROUP BY store_id, sku, date
"""

OUTLIERS_IQR = f"""
WITH days AS MATERIALIZED ({DAILY_DEMAND})
SELECT days.*
FROM days, (SELECT quantile_cont(demand, 0.25) AS q1, quantile_cont(demand, 0.75) AS q3 FROM days)
WHERE demand BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

OUTLIERS_ZSCORE = f"""
WITH days AS MATERIALIZED ({DAILY_DEMAND})
SELECT days.*
FROM days, (SELECT avg(demand) AS mean, coalesce(stddev_samp(demand), 0) AS deviation FROM days)
WHERE deviation = 0 OR abs(demand - mean) <= 1.5 * deviation
"""

OUTLIERS_IQR_PER_SERIES = f"""
SELECT store_id, sku, date, demand,
    q1 - 1.5 * (q3 - q1) AS low_bound,
    q3 + 1.5 * (q3 - q1) AS high_bound,
    demand < low_bound OR demand > high_bound AS is_outlier
FROM (
    SELECT *, quantile_cont(demand, 0.25) OVER series AS q1,
        quantile_cont(demand, 0.75) OVER series AS q3
    FROM ({DAILY_DEMAND})
    WINDOW series AS (PARTITION BY store_id, sku)
)
"""


def _fill_date_gaps(demand_sql: str) -> str:
    return f"""
    WITH observed AS MATERIALIZED ({demand_sql}),
    calendar AS (
        SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM observed
    )
    SELECT store_id, sku, date, coalesce(demand, 0) AS demand, demand IS NULL AS filled
    FROM (SELECT DISTINCT store_id, sku FROM observed) CROSS JOIN calendar
    LEFT JOIN observed USING (store_id, sku, date)
    """


FILL_MISSING_DATES = _fill_date_gaps(DAILY_DEMAND)

STOCKOUT_DAYS = f"""
SELECT sku, date, coalesce(sum(quantity), 0) AS stock, stock <= 0 AS stockout
FROM ({CLEAN_INVENTORY})
WHERE sku IS NOT NULL AND date IS NOT NULL
GROUP BY sku, date
"""

STOCKOUT_SPELLS = f"""
WITH sold_out AS MATERIALIZED (SELECT sku, date FROM ({STOCKOUT_DAYS}) WHERE stockout),
starts AS (SELECT sku, date FROM sold_out EXCEPT SELECT sku, date + 1 FROM sold_out),
ends AS (SELECT sku, date FROM sold_out EXCEPT SELECT sku, date - 1 FROM sold_out),
spells AS (
    SELECT starts.sku, starts.date AS start_date, min(ends.date) AS end_date
    FROM starts JOIN ends ON starts.sku = ends.sku AND starts.date <= ends.date
    GROUP BY starts.sku, starts.date
)
SELECT spells.sku, start_date, end_date, (end_date - start_date + 1)::INT AS days,
    coalesce(sum(demand), 0) AS units_sold, count(DISTINCT store_id) AS stores
FROM spells
LEFT JOIN ({DAILY_DEMAND}) sales ON sales.sku = spells.sku AND date BETWEEN start_date AND end_date
GROUP BY spells.sku, start_date, end_date
"""


def _flagged(demand_sql: str) -> str:
    return f"""
    SELECT store_id, sku, date, demand, coalesce(stockout, false) AS censored
    FROM ({demand_sql}) LEFT JOIN ({STOCKOUT_DAYS}) USING (sku, date)
    """


CORRECTED_DEMAND = _flagged(OUTLIERS_IQR)

EXCLUDE_CENSORED = (
    f"SELECT * EXCLUDE (censored) FROM ({CORRECTED_DEMAND}) WHERE NOT censored"
)

IMPUTE_CENSORED = f"""
SELECT store_id, sku, date, demand AS observed, censored,
    if(censored, avg(demand) OVER ({SERIES_WINDOW} ROWS 6 PRECEDING), demand) AS demand
FROM ({CORRECTED_DEMAND})
"""

FILLED_IMPUTED_DEMAND = f"""
SELECT store_id, sku, date, demand AS observed, censored,
    if(censored, coalesce(avg(demand) FILTER (NOT censored) OVER week_before, demand), demand)
        AS demand
FROM ({_flagged(_fill_date_gaps(OUTLIERS_IQR))})
WINDOW week_before AS ({SERIES_WINDOW} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
"""

HIDDEN_DEMAND_BY_SKU = f"""
SELECT sku, count(*) AS series_days, count(*) FILTER (censored) AS censored_days,
    censored_days / series_days AS censored_share, sum(observed) AS observed_units,
    sum(greatest(0, demand - observed)) AS hidden_units
FROM ({FILLED_IMPUTED_DEMAND})
GROUP BY sku
"""

MODELING_DATASET = f"""
SELECT store_id, sku, date, demand, stock, coalesce(stockout, false) AS censored,
    coalesce(lost, 0) AS written_off, coalesce(category, 'unknown') AS category,
    coalesce(expiration_days, 7) AS expiration_days
FROM ({DAILY_DEMAND})
LEFT JOIN ({STOCKOUT_DAYS}) USING (sku, date)
LEFT JOIN (SELECT sku, date, sum(quantity) AS lost FROM ({CLEAN_LOSSES}) GROUP BY sku, date)
    USING (sku, date)
LEFT JOIN ({CATEGORIES}) USING (sku)
LEFT JOIN ({SHELF_LIVES}) USING (sku)
"""
