WITH cells AS (
    SELECT *, try_cast(value::VARCHAR AS DECIMAL(28, 6)) AS amount FROM $extracted_rows
    WHERE length(ticker) BETWEEN 1 AND 10 AND length(company_name) BETWEEN 1 AND 100
), fetched AS (
    SELECT ticker, statement_type, line_item, period, min(amount) AS figure
    FROM cells GROUP BY ALL HAVING count(DISTINCT amount) = 1
), marks AS (
    SELECT if(line_item = 'Total Assets', 'assets', 'capital') AS sheet, ticker, line_item,
           sum(coalesce(figure, value)) AS amount
    FROM financial_statements FULL JOIN fetched USING (ticker, statement_type, line_item, period)
    WHERE year(period) = 2025 AND coalesce(figure, value) IS NOT NULL
      AND ticker IN (SELECT ticker FROM companies UNION SELECT ticker FROM cells)
      AND line_item IN (SELECT line_item FROM core_metrics)
      AND line_item IN ('Total Assets', 'Total Liabilities Net Minority Interest',
                        'Total Equity Gross Minority Interest')
    GROUP BY ALL
), totals AS (
    SELECT *, sum(amount) OVER (PARTITION BY sheet, ticker) AS total,
           (trunc(abs(amount))::HUGEINT + 500000000000) // 1000000000000 AS trillions
    FROM marks
)
SELECT sheet, dense_rank() OVER (PARTITION BY sheet ORDER BY total DESC, ticker) AS position,
       ticker, line_item, amount::DOUBLE AS value,
       if(amount = 0, '0', if(amount < 0, '-', '') || format('{:,} T', trillions::BIGINT)) AS label
FROM totals
