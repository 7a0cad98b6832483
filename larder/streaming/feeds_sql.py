"""Batch equivalent of the feed ingestion stream, in DuckDB SQL."""

from larder.plans.deliveries_sql import IS_USABLE
from larder.plans.ingestion_sql import COMPLETE_LOADS, FEED_INGEST_JOB

STREAM_FEED_INGEST = f"""
SELECT load_id, responses, failed_responses, complete,
    count(*) FILTER (kind = 'sales') AS sales_rows,
    count(*) FILTER (kind = 'inventory') AS inventory_rows,
    count(*) FILTER (kind = 'products') AS products_rows,
    count(*) FILTER (kind = 'losses') AS losses_rows
FROM (
    SELECT load_id, count(*) AS responses, count(*) FILTER (NOT {IS_USABLE}) AS failed_responses,
        load_id IN ({COMPLETE_LOADS}) AS complete
    FROM feed_responses
    GROUP BY load_id
)
LEFT JOIN ({FEED_INGEST_JOB}) USING (load_id)
GROUP BY ALL
"""
