SELECT row_number() OVER (ORDER BY sum(value) DESC NULLS LAST, ticker) AS position, ticker,
       sum(value) AS total_assets
FROM $financials
WHERE is_core_metric AND line_item = 'Total Assets' AND year(period) = 2025
GROUP BY ticker
