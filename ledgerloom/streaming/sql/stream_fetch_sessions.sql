WITH marked AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (
        PARTITION BY ticker ORDER BY fetched_at, update_id
    )) > 1800000000 AS after_pause
    FROM (SELECT DISTINCT * FROM fact_updates) WHERE ticker IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY ticker ORDER BY fetched_at, update_id
    ) AS run
    FROM marked
)
SELECT ticker, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_updates,
       count(*) FILTER (statement_type = 'income') AS n_income,
       count(*) FILTER (statement_type = 'balance') AS n_balance,
       count(*) FILTER (statement_type = 'cashflow') AS n_cashflow,
       floor(max(epoch_us(received_at) - epoch_us(fetched_at)) / 1000000)::BIGINT
           AS max_delay_seconds
FROM numbered
GROUP BY ticker, run
