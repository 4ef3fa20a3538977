-- Assets, liabilities and equity side by side for each company and period.
SELECT ticker, period,
       max(value) FILTER (line_item = 'Total Assets') AS assets,
       max(value) FILTER (line_item = 'Total Liabilities Net Minority Interest') AS liabilities,
       max(value) FILTER (line_item = 'Total Equity Gross Minority Interest') AS equity
FROM financial_statements
WHERE statement_type = 'balance'
GROUP BY ticker, period
HAVING coalesce(assets, liabilities, equity) IS NOT NULL
