SELECT ticker, line_item, make_date(year(period), 1, 1) AS period_year, sum(value) AS value
FROM $financials
WHERE is_core_metric AND line_item IN ('Total Revenue', 'Net Income')
GROUP BY ALL
