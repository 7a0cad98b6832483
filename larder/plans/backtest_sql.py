"""DuckDB SQL for policy replays: a recursive CTE tracks stock batches and open orders in lists."""

from larder.plans.deliveries_sql import DEMAND_SERIES_IMPORT
from larder.plans.demand_sql import SERIES_WINDOW
from larder.plans.features_sql import FEATURE_TABLE
from larder.plans.intake_sql import CATEGORIES, SHELF_LIVES
from larder.plans.ordering_sql import POLICIES, POLICY_ORDER
from larder.plans.outside_forecasts_sql import FORECAST_ATTACH

FLOW_COLUMNS = """
    demand, actual_sales, lost_sales, waste, stock_before, stock_after, order_placed, order_arrived
"""
_SERVICE_LEVEL = (
    "if(sum(demand) > 0, 1 - sum(lost_sales) / sum(demand), 1) AS service_level"
)
_WASTE_RATE = "if(sum(demand) > 0, sum(waste) / sum(demand), NULL) AS waste_rate"
_LOSSES = "sum(lost_sales) AS lost_sales, sum(waste) AS waste_quantity"
_POOLED_TURNOVER = """
    coalesce(total_sales / nullif(sum((stock_before + stock_after) / 2 / days), 0), 0)
        AS inventory_turnover
"""


def default_policies(modes: tuple[str, ...] = ("balanced",), lead_time: int = 0) -> str:
    """Build a query that returns one policy per mode with the default limits."""
    return f"""
    SELECT unnest(range({len(modes)})) AS policy_id, unnest({list(modes)}) AS policy_mode,
        1 AS minimum, 1000 AS maximum, 1 AS pallet, {lead_time} AS lead_time,
        50::DOUBLE AS initial_stock
    """


def with_default_shelf_life(daily_sql: str) -> str:
    """Add the default shelf life of seven days to a query as ``expiration_days``."""
    return f"SELECT *, 7::DOUBLE AS expiration_days FROM ({daily_sql})"


def _with_product_shelf_life(daily_sql: str) -> str:
    return f"""
    SELECT history.*, greatest(coalesce(expiration_days, 7), 0) AS expiration_days
    FROM ({daily_sql}) history LEFT JOIN ({SHELF_LIVES}) USING (sku)
    """


def build_replay_query(
    daily_sql: str, policies_sql: str, keys: str = "store_id, sku"
) -> str:
    """Build the ledger query that replays ``daily_sql`` under each policy.

    ``daily_sql`` must include ``forecast_demand`` and ``expiration_days``.
    """
    return f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY policy_id, {keys}) AS run,
            row_number() OVER (PARTITION BY policy_id, {keys} ORDER BY date) AS step
        FROM ({daily_sql}), ({policies_sql})
    ),
    states AS (
        SELECT run, 0::BIGINT AS step,
            [{{'units': initial_stock, 'life': expiration_days}}] AS batches,
            []::STRUCT(due DATE, units BIGINT)[] AS pending,
            0::DOUBLE AS waste, 0::BIGINT AS order_arrived, 0::DOUBLE AS stock_before,
            0::DOUBLE AS actual_sales, 0::BIGINT AS order_placed
        FROM steps WHERE step = 1
        UNION ALL
        SELECT run, step,
            list_filter(
                list_transform(shelf, lambda b, i: {{
                    'units': least(b.units, list_sum([o.units FOR o IN shelf[:i]]) - sold),
                    'life': b.life
                }}),
                lambda b: b.units > 0
            ),
            waiting || [{{'due': date + lead_time + 1, 'units': greatest({POLICY_ORDER}, 0)}}],
            expired, arrived, available, sold, {POLICY_ORDER}
        FROM (
            SELECT *, list_sum([b.units FOR b IN shelf]) AS available,
                greatest(0, least(demand, available)) AS sold, available - sold AS current_stock
            FROM (
                SELECT steps.*,
                    coalesce(list_sum([b.units FOR b IN batches IF b.life <= 1]), 0) AS expired,
                    coalesce(list_sum([o.units FOR o IN pending IF o.due <= date]), 0)::BIGINT
                        AS arrived,
                    [o FOR o IN pending IF o.due > date] AS waiting,
                    [{{'units': b.units, 'life': b.life - 1}} FOR b IN batches IF b.life > 1]
                        || [{{'units': arrived::DOUBLE, 'life': expiration_days}}] AS shelf
                FROM states JOIN steps ON steps.run = states.run AND steps.step = states.step + 1
            )
        )
    )
    SELECT *, greatest(0, demand - actual_sales) AS lost_sales,
        stock_before - actual_sales AS stock_after,
        list_sum([o.units FOR o IN pending])::BIGINT AS in_transit
    FROM steps JOIN states USING (run, step)
    """


def _with_mean_forecast(daily_sql: str, keys: str = "store_id, sku") -> str:
    """Filter to series with at least three days and use each series' mean as its forecast."""
    return f"""
    SELECT {keys}, date, demand, sum(demand) OVER series / count(*) OVER series AS forecast_demand
    FROM ({daily_sql})
    WINDOW series AS (PARTITION BY {keys})
    QUALIFY count(*) OVER series >= 3
    """


def _build_scores_query(ledger_sql: str, keys: str = "store_id, sku") -> str:
    """Build a query that aggregates a ledger into per-series totals and ratios."""
    return f"""
    SELECT {keys}, count(*) AS days, sum(demand) AS total_demand,
        sum(actual_sales) AS total_sales, {_LOSSES}, {_SERVICE_LEVEL}, {_WASTE_RATE},
        coalesce(total_sales / nullif(avg((stock_before + stock_after) / 2), 0), 0)
            AS inventory_turnover
    FROM ({ledger_sql})
    GROUP BY {keys}
    """


_MEAN_FORECAST_DAYS = _with_mean_forecast(FEATURE_TABLE)

BACKTEST_LEDGER = f"""
SELECT store_id, sku, date, {FLOW_COLUMNS} FROM ({build_replay_query(with_default_shelf_life(_MEAN_FORECAST_DAYS), default_policies())})
"""

BACKTEST_LEAD_TIME = f"""
SELECT store_id, sku, date, {FLOW_COLUMNS}, in_transit
FROM ({build_replay_query(with_default_shelf_life(_MEAN_FORECAST_DAYS), default_policies(lead_time=2))})
"""

_EXTERNAL_FORECAST_DAYS = f"""
SELECT store_id, sku, date, demand, forecast AS forecast_demand
FROM ({FORECAST_ATTACH})
QUALIFY bool_or(has_forecast) OVER ({SERIES_WINDOW})
"""

BACKTEST_DATED_FORECAST = f"""
SELECT store_id, sku, date, forecast_demand AS forecast, {FLOW_COLUMNS}
FROM ({build_replay_query(_with_product_shelf_life(_EXTERNAL_FORECAST_DAYS), default_policies())})
"""

POLICY_BACKTEST_JOB = _build_scores_query(BACKTEST_LEDGER)

INVENTORY_KPIS = f"""
SELECT store_id, count(DISTINCT sku) AS series, sum(demand) AS total_demand,
    sum(actual_sales) AS total_sales, {_LOSSES}, {_SERVICE_LEVEL}, {_WASTE_RATE}, {_POOLED_TURNOVER}
FROM (SELECT *, count(*) OVER (PARTITION BY store_id, sku) AS days FROM ({BACKTEST_LEDGER}))
GROUP BY store_id
"""

INVENTORY_LEVELS = f"""
SELECT store_id, date, sum(demand) AS demand, sum(stock_after) AS stock_after,
    sum(lost_sales) AS lost_sales, sum(waste) AS waste
FROM ({BACKTEST_LEDGER})
GROUP BY store_id, date
"""

_FILE_KEYS = "load_id, file_id"
_IMPORTED_DAYS = f"""
SELECT {_FILE_KEYS}, date, coalesce(sum(demand), 0) AS demand
FROM ({DEMAND_SERIES_IMPORT})
WHERE date IS NOT NULL
GROUP BY {_FILE_KEYS}, date
"""

IMPORTED_SERIES_BACKTEST = _build_scores_query(
    build_replay_query(
        with_default_shelf_life(_with_mean_forecast(_IMPORTED_DAYS, _FILE_KEYS)),
        default_policies(),
        _FILE_KEYS,
    ),
    _FILE_KEYS,
)

_POLICY_LEDGERS = build_replay_query(
    _with_product_shelf_life(_MEAN_FORECAST_DAYS), POLICIES
)

POLICY_COMPARISON = f"""
SELECT policy_id, count(DISTINCT run) AS series, sum(demand) AS total_demand,
    sum(actual_sales) AS total_sales, {_LOSSES}, sum(order_placed)::BIGINT AS units_ordered,
    {_SERVICE_LEVEL}, {_WASTE_RATE}, {_POOLED_TURNOVER}
FROM (SELECT *, count(*) OVER (PARTITION BY run) AS days FROM ({_POLICY_LEDGERS}))
GROUP BY policy_id
"""

BEST_POLICY_PER_SKU = f"""
SELECT *
FROM (
    SELECT sku, policy_id, sum(demand) AS total_demand, {_LOSSES}, {_SERVICE_LEVEL}
    FROM ({_POLICY_LEDGERS})
    GROUP BY sku, policy_id
)
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY lost_sales + waste_quantity, policy_id) = 1
"""

_ALL_MODE_POLICIES = default_policies(("service_first", "balanced", "waste_first"))

MODE_TRADEOFF_BY_CATEGORY = f"""
SELECT coalesce(category, 'unknown') AS category, policy_mode, sum(demand) AS total_demand,
    {_LOSSES}, {_SERVICE_LEVEL}, {_WASTE_RATE}
FROM ({build_replay_query(_with_product_shelf_life(_MEAN_FORECAST_DAYS), _ALL_MODE_POLICIES)}) LEFT JOIN ({CATEGORIES}) USING (sku)
GROUP BY 1, 2
"""

_ROLLING_FORECAST_DAYS = f"""
SELECT store_id, sku, date, demand, rolling_mean_6 AS forecast_demand FROM ({FEATURE_TABLE})
"""

BACKTEST_RESUME = f"""
SELECT store_id, sku, date_trunc('month', date)::DATE AS month_start,
    sum(actual_sales) AS total_sales, {_LOSSES}, arg_max(stock_after, date) AS closing_stock,
    arg_max(in_transit, date) AS in_transit
FROM ({build_replay_query(with_default_shelf_life(_ROLLING_FORECAST_DAYS), default_policies(lead_time=1))})
GROUP BY 1, 2, 3
"""
