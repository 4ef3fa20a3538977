SELECT statement_type, line_item, count(DISTINCT ticker) AS n_companies,
       min(fetched_at) AS first_seen, first(ticker ORDER BY fetched_at, update_id) AS first_ticker,
       NOT EXISTS (
           SELECT 1 FROM financial_statements f
           WHERE f.statement_type = u.statement_type AND f.line_item = u.line_item
       ) AS is_new
FROM fact_updates u
WHERE ticker IS NOT NULL AND statement_type IS NOT NULL AND line_item IS NOT NULL
GROUP BY statement_type, line_item
