"""DuckDB SQL for the order tables."""

from larder.plans.demand_sql import DAILY_DEMAND
from larder.plans.intake_sql import CLEAN_INVENTORY, SHELF_LIVES
from larder.plans.outside_forecasts_sql import LATEST_EXTERNAL_FORECAST


def raw_quantity(mode: str = "'balanced'", target: str = "forecast_demand") -> str:
    """Build a SQL expression for the unrounded order quantity.

    Requires the ``forecast_demand``, ``current_stock`` and ``expiration_days`` columns.
    """
    shortfall = f"{target} - current_stock"
    return f"""CASE
        WHEN {shortfall} <= 0 THEN 0
        WHEN expiration_days <= 0 OR {mode} = 'service_first' THEN {shortfall}
        WHEN {mode} = 'waste_first'
            THEN least({shortfall}, greatest(0, 0.5 * expiration_days * forecast_demand - current_stock))
        ELSE least({shortfall}, greatest(0, expiration_days * forecast_demand - current_stock))
    END"""


def order_quantity(
    mode: str = "'balanced'",
    min_qty: str = "1",
    max_qty: str = "1000",
    pallet_size: str = "1",
    target: str = "forecast_demand",
) -> str:
    """Build SQL to truncate :func:`raw_quantity`, clamp it and round it up to full pallets."""
    clamped_qty = (
        f"greatest({min_qty}, least({max_qty}, trunc({raw_quantity(mode, target)})))"
    )
    return f"if({target} > current_stock, ceil({clamped_qty} / {pallet_size}) * {pallet_size}, 0)::BIGINT"


POLICY_ORDER = order_quantity("policy_mode", "minimum", "maximum", "pallet")

POLICIES = """
SELECT policy_id,
    if(lower(policy_mode) IN ('service_first', 'waste_first'), lower(policy_mode), 'balanced')
        AS policy_mode,
    coalesce(min_order_quantity, 1) AS minimum,
    coalesce(max_order_quantity, 1000) AS maximum,
    if(round_to_pallet, greatest(coalesce(pallet_size, 48), 1), 1) AS pallet,
    greatest(coalesce(lead_time_days, 0), 0) AS lead_time,
    greatest(coalesce(initial_stock, 50), 0) AS initial_stock
FROM order_policies
"""

MEAN_FORECAST = f"""
SELECT store_id, sku, count(*) AS days, sum(demand) / count(*) AS predicted_demand
FROM ({DAILY_DEMAND})
GROUP BY store_id, sku
HAVING count(*) >= 3
"""


def build_latest_stock_query(inventory_query: str, keys: str) -> str:
    """Build a query for the total stock per key on its latest inventory date."""
    return f"""
    SELECT {keys}, max(date) AS stock_date, coalesce(sum(quantity), 0) AS current_stock
    FROM (
        SELECT * FROM ({inventory_query}) WHERE sku IS NOT NULL
        QUALIFY date IS NOT DISTINCT FROM max(date) OVER (PARTITION BY {keys})
    )
    GROUP BY {keys}
    """


STOCK_ON_HAND = build_latest_stock_query(CLEAN_INVENTORY, "sku")


def with_stock_and_shelf_life(forecast_query: str) -> str:
    """Build a query that appends stock on hand and shelf life columns, joined on ``sku``."""
    return f"""
    SELECT forecasts.*, coalesce(current_stock, 0) AS current_stock,
        coalesce(expiration_days, 7) AS expiration_days
    FROM ({forecast_query}) forecasts
    LEFT JOIN ({STOCK_ON_HAND}) USING (sku)
    LEFT JOIN ({SHELF_LIVES}) USING (sku)
    """


ORDER_INPUTS = with_stock_and_shelf_life(
    f"SELECT store_id, sku, predicted_demand AS forecast_demand FROM ({MEAN_FORECAST})"
)

ORDER_RECOMMENDATIONS = (
    f"SELECT *, {order_quantity()} AS order_qty FROM ({ORDER_INPUTS})"
)

ORDER_QTY_BY_MODE = f"""
SELECT *, {order_quantity("'service_first'")} AS service_first_qty,
    {order_quantity("'balanced'")} AS balanced_qty,
    {order_quantity("'waste_first'")} AS waste_first_qty
FROM ({ORDER_INPUTS})
"""

ORDERS_BY_POLICY = f"""
SELECT policy_id, store_id, sku, policy_mode, {POLICY_ORDER} AS order_qty
FROM ({ORDER_INPUTS}), ({POLICIES})
"""

ORDER_QTY_NO_POLICY = f"""
SELECT store_id, sku, {raw_quantity()} AS raw_qty,
    if(forecast_demand > current_stock, greatest(1, least(1000, round_even(raw_qty, 0))), 0)::BIGINT
        AS order_qty
FROM ({ORDER_INPUTS})
"""

SAFETY_STOCK_ORDERS = f"""
SELECT store_id, sku, forecast_demand, current_stock, demand_std,
    1.2 * sqrt(7) * demand_std AS safety_stock, forecast_demand + safety_stock AS target_stock,
    greatest(target_stock - current_stock, 0) AS order_qty
FROM ({ORDER_INPUTS})
JOIN (SELECT store_id, sku, stddev_samp(demand) AS demand_std FROM ({DAILY_DEMAND}) GROUP BY ALL)
    USING (store_id, sku)
"""

_SAFETY_STOCK_ORDER_QTY = order_quantity(
    "policy_mode",
    "minimum",
    "maximum",
    "pallet",
    target="forecast_demand + safety_stock",
)

SAFETY_STOCK_POLICY_ORDERS = f"""
SELECT policy_id, store_id, sku, policy_mode, forecast_demand, current_stock, expiration_days,
    safety_stock, {_SAFETY_STOCK_ORDER_QTY} AS order_qty
FROM ({ORDER_INPUTS})
JOIN (SELECT store_id, sku, safety_stock FROM ({SAFETY_STOCK_ORDERS})) USING (store_id, sku),
    ({POLICIES})
"""

_NEXT_DAY_FORECASTS = f"""
SELECT store_id, sku, date, forecast AS forecast_demand
FROM ({LATEST_EXTERNAL_FORECAST})
WHERE date = (SELECT max(date) + 1 FROM ({DAILY_DEMAND}))
"""

EXTERNAL_FORECAST_ORDERS = f"""
SELECT *, {order_quantity()} AS order_qty FROM ({with_stock_and_shelf_life(_NEXT_DAY_FORECASTS)})
"""
