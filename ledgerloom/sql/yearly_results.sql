-- Reported revenue, net income and net margin for each ticker and calendar year.
SELECT ticker, year(period)::INT AS year,
       sum(value) FILTER (line_item = 'Total Revenue') AS revenue,
       sum(value) FILTER (line_item = 'Net Income') AS net_income,
       net_income::DOUBLE / nullif(revenue, 0)::DOUBLE AS net_margin
FROM financial_statements
WHERE line_item IN ('Total Revenue', 'Net Income') AND value IS NOT NULL
GROUP BY 1, 2
