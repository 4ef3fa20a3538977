WITH companies AS (
    SELECT c.ticker,
           coalesce(max(r.error) FILTER (statement_type = 'income'),
                    max(r.error) FILTER (statement_type = 'balance'),
                    max(r.error) FILTER (statement_type = 'cashflow')) AS error,
           coalesce(max(len(matrix) * len(periods)) FILTER (statement_type = 'income'), 0) AS i,
           coalesce(max(len(matrix) * len(periods)) FILTER (statement_type = 'balance'), 0) AS b,
           coalesce(max(len(matrix) * len(periods)) FILTER (statement_type = 'cashflow'), 0) AS f
    FROM company_registry c LEFT JOIN $latest_responses r USING (ticker)
    GROUP BY c.ticker
)
SELECT ticker,
       CASE WHEN error IS NOT NULL THEN 'error' WHEN i + b + f = 0 THEN 'no_data' ELSE 'ok' END
           AS status,
       error, if(error IS NULL, i, 0) AS income_rows, if(error IS NULL, b, 0) AS balance_rows,
       if(error IS NULL, f, 0) AS cashflow_rows
FROM companies
