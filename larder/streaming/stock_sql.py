"""DuckDB batch queries that compute the expected final output of the stock streams."""

from larder.plans.demand_sql import DAILY_DEMAND, STOCKOUT_DAYS
from larder.plans.ordering_sql import ORDER_RECOMMENDATIONS, STOCK_ON_HAND

STREAM_STOCK_ON_HAND = (
    f"SELECT *, current_stock <= 0 AS sold_out FROM ({STOCK_ON_HAND})"
)

STREAM_CENSOR_FLAG = f"""
SELECT store_id, sku, date, demand, coalesce(stockout, false) AS censored
FROM ({DAILY_DEMAND}) LEFT JOIN ({STOCKOUT_DAYS}) USING (sku, date)
"""

STREAM_ORDER_UPDATES = ORDER_RECOMMENDATIONS
