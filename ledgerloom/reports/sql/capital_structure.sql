WITH parts AS (
    SELECT ticker, line_item, sum(f.value) AS value,
           sum(sum(f.value)) OVER (PARTITION BY ticker) AS company_total
    FROM $financials f
    WHERE is_core_metric AND year(period) = 2025 AND line_item IN (
        'Total Liabilities Net Minority Interest', 'Total Equity Gross Minority Interest'
    )
    GROUP BY ticker, line_item
)
SELECT dense_rank() OVER (ORDER BY company_total DESC NULLS LAST, ticker) AS position, * FROM parts
