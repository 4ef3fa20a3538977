SELECT ticker, period, min(received_at) FILTER (statement_type = 'income') AS income_at,
       min(received_at) FILTER (statement_type = 'balance') AS balance_at,
       min(received_at) FILTER (statement_type = 'cashflow') AS cashflow_at,
       if(count(DISTINCT statement_type) = 3, greatest(income_at, balance_at, cashflow_at), NULL)
           AS completed_at,
       (epoch_us(completed_at) - epoch_us(min(received_at))) // 1000000 AS wait_seconds
FROM fact_updates
WHERE ticker IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL
  AND statement_type IN $statement_types
GROUP BY ticker, period
