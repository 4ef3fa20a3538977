WITH items (line_item, has_date_range) AS (
    VALUES ('Total Revenue', false), ('Net Income', false), ('Total Assets', true),
           ('Total Liabilities Net Minority Interest', true),
           ('Total Equity Gross Minority Interest', true)
),
figures AS (SELECT * FROM $financials WHERE is_core_metric AND value IS NOT NULL)
SELECT ticker, line_item,
       CASE WHEN ticker NOT IN (SELECT ticker FROM companies) THEN 'not_loaded'
            WHEN count(period) = 0 THEN 'never_reported'
            ELSE 'outside_range' END AS reason,
       max(period) AS last_period
FROM (SELECT ticker, items.* FROM company_registry, items)
LEFT JOIN figures USING (ticker, line_item)
GROUP BY ticker, line_item
HAVING count(period) FILTER (NOT has_date_range OR year(period) = 2025) = 0
