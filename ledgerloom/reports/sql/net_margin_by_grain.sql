SELECT ['sector_year', 'sector', 'year', 'all'][grouping(sector, year) + 1] AS grain, sector, year,
       count(DISTINCT ticker) AS n_companies,
       sum(value) FILTER (line_item = 'Total Revenue') AS revenue,
       sum(value) FILTER (line_item = 'Net Income') AS net_income,
       net_income::DOUBLE / nullif(revenue, 0)::DOUBLE AS net_margin
FROM (SELECT *, year(period)::INT AS year FROM $financials)
WHERE line_item IN ('Total Revenue', 'Net Income') AND value IS NOT NULL
GROUP BY CUBE (sector, year)
HAVING count(*) > 0
