WITH cells AS (
    SELECT *, try_cast(value::VARCHAR AS DECIMAL(28, 6)) AS amount
    FROM $extracted_rows SEMI JOIN core_metrics USING (line_item)
    WHERE length(ticker) BETWEEN 1 AND 10 AND length(company_name) BETWEEN 1 AND 100
      AND line_item IN ('Total Revenue', 'Net Income') AND period IS NOT NULL
),
facts AS (
    SELECT ticker, line_item, period, min(amount) AS figure
    FROM cells
    GROUP BY ticker, statement_type, line_item, period
    HAVING count(DISTINCT amount) = 1
)
SELECT ticker, CASE WHEN length(m.sector) <= 50 THEN m.sector END AS sector,
       year(period)::INT AS year,
       (sum(figure) FILTER (line_item = 'Total Revenue'))::DOUBLE AS revenue,
       (sum(figure) FILTER (line_item = 'Net Income'))::DOUBLE AS net_income,
       net_income / nullif(revenue, 0) AS net_margin
FROM facts LEFT JOIN sector_map m USING (ticker)
GROUP BY 1, 2, 3
