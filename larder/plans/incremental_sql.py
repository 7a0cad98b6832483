"""DuckDB SQL that fully recomputes the final state of the incrementally maintained tables."""

from larder.plans.demand_sql import DAILY_DEMAND, HAS_SERIES_DAY
from larder.plans.features_sql import history_features
from larder.plans.intake_sql import TYPED_PRODUCTS, TYPED_SALES

DAILY_DEMAND_UPSERT = f"""
SELECT store_id, sku, date, coalesce(sum(quantity), 0) AS demand, min(batch) AS first_batch,
    max(batch) AS last_batch
FROM (
    SELECT * EXCLUDE (received_at),
        min(date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE) AS batch
    FROM ({TYPED_SALES})
    WHERE {HAS_SERIES_DAY}
    GROUP BY ALL
)
GROUP BY store_id, sku, date
"""

FEATURE_REFRESH = f"SELECT *, {history_features()} FROM ({DAILY_DEMAND})"

PRODUCT_MASTER_UPSERT = f"""
SELECT sku, product_id, name, category, expiration_days,
    min(received_at) OVER (PARTITION BY sku) AS first_seen, received_at AS updated_at
FROM ({TYPED_PRODUCTS})
WHERE sku IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sku
    ORDER BY received_at DESC, expiration_days NULLS LAST, name NULLS LAST, category NULLS LAST,
        product_id NULLS LAST
) = 1
"""
