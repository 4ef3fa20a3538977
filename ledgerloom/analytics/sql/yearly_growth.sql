WITH yearly AS (
    SELECT ticker, statement_type, line_item, year(period)::INT AS year, sum(f.value) AS value
    FROM financial_statements f WHERE f.value IS NOT NULL GROUP BY ALL
),
earlier AS (
    SELECT ticker, statement_type, line_item, year + 1 AS year, value AS prior_value FROM yearly
)
SELECT *, value - prior_value AS change, change / nullif(abs(prior_value), 0) AS growth
FROM yearly LEFT JOIN earlier USING (ticker, statement_type, line_item, year)
