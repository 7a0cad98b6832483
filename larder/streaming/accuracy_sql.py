"""Batch equivalent of the forecast accuracy stream, in DuckDB SQL."""

from larder.plans.features_sql import WAPE_AND_BIAS
from larder.plans.outside_forecasts_sql import FORECAST_DAYS

STREAM_FORECAST_ACCURACY = f"""
SELECT store_id, date_trunc('week', date)::DATE AS week_start, count(*) AS days, {WAPE_AND_BIAS}
FROM ({FORECAST_DAYS})
GROUP BY store_id, week_start
"""
