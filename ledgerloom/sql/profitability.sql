-- The profitability sheet for all companies.
SELECT ticker, make_date(year(period), 1, 1) AS period_year, sum(value) AS value_sum,
       sum(value) FILTER (line_item = 'Total Revenue') AS revenue,
       sum(value) FILTER (line_item = 'Net Income') AS net_income,
       net_income::DOUBLE / nullif(revenue, 0)::DOUBLE AS net_margin
FROM $financials
WHERE is_core_metric AND line_item IN ('Total Revenue', 'Net Income')
GROUP BY 1, 2
