WITH fetches AS (
    SELECT DISTINCT update_id, ticker, statement_type, line_item, period, value, fetched_at
    FROM fact_updates
    WHERE ticker IS NOT NULL AND statement_type IS NOT NULL AND line_item IS NOT NULL
      AND period IS NOT NULL AND value IS NOT NULL
),
marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (
        PARTITION BY ticker, statement_type, line_item, period ORDER BY fetched_at, update_id
    ) AS starts_run
    FROM fetches
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (
        PARTITION BY ticker, statement_type, line_item, period ORDER BY fetched_at, update_id
    ) AS version
    FROM marked
),
runs AS (
    SELECT ticker, statement_type, line_item, period, version, value, count(*) AS n_updates,
           min(fetched_at) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *,
       lead(valid_from) OVER (
           PARTITION BY ticker, statement_type, line_item, period ORDER BY version
       ) AS valid_to,
       valid_to IS NULL AS is_current
FROM runs
