WITH core AS (SELECT * FROM $financials WHERE is_core_metric),
marks AS (
    SELECT 'trend' AS sheet, ticker, line_item, make_date(year(period), 1, 1) AS period_year,
           sum(value) AS value
    FROM core WHERE line_item IN ('Total Revenue', 'Net Income') GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'margin' AS sheet, ticker, period_year, value_sum AS value, net_margin
    FROM $profitability
    UNION ALL BY NAME
    SELECT if(line_item = 'Total Assets', 'assets', 'capital') AS sheet, ticker, line_item,
           sum(value) AS value
    FROM core
    WHERE year(period) = 2025 AND line_item IN (
        'Total Assets', 'Total Liabilities Net Minority Interest',
        'Total Equity Gross Minority Interest'
    )
    GROUP BY ALL
)
SELECT sheet, ticker, coalesce(alias, ticker) AS display_name, line_item, period_year, value,
       net_margin
FROM marks LEFT JOIN ticker_aliases USING (ticker)
