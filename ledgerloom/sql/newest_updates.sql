-- The last fetched value of each natural key in the feed.
SELECT ticker, statement_type, line_item, period, value, fetched_at, update_id
FROM fact_updates
WHERE ticker IS NOT NULL AND statement_type IS NOT NULL AND line_item IS NOT NULL
  AND period IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, statement_type, line_item, period ORDER BY fetched_at DESC, update_id DESC
) = 1
