WITH figures AS (
    SELECT ticker, statement_type, line_item, period, coalesce(u.value, f.value) AS figure
    FROM financial_statements f
    FULL JOIN $newest_updates u USING (ticker, statement_type, line_item, period)
)
SELECT ticker, year(period)::INT AS year,
       sum(figure) FILTER (line_item = 'Total Revenue') AS revenue,
       sum(figure) FILTER (line_item = 'Net Income') AS net_income,
       net_income / nullif(revenue, 0) AS net_margin
FROM figures SEMI JOIN companies USING (ticker)
WHERE figure IS NOT NULL AND line_item IN ('Total Revenue', 'Net Income')
  AND statement_type IN $statement_types
GROUP BY 1, 2
