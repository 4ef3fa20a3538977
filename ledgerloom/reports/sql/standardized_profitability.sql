WITH figures AS (
    SELECT ticker, period, m.line_item, value
    FROM financial_statements f
    SEMI JOIN companies USING (ticker)
    JOIN core_metrics m
      ON regexp_replace(lower(f.line_item), '[\s\pZ\x0B\x85]', '', 'g')
       = replace(lower(m.line_item), ' ', '')
    WHERE m.line_item IN ('Total Revenue', 'Net Income')
    QUALIFY row_number() OVER (
        PARTITION BY ticker, statement_type, m.line_item, period
        ORDER BY value IS NULL, f.line_item <> m.line_item, id DESC
    ) = 1
)
SELECT ticker, make_date(year(period), 1, 1) AS period_year, sum(value) AS value_sum,
       sum(value) FILTER (line_item = 'Total Revenue') AS revenue,
       sum(value) FILTER (line_item = 'Net Income') AS net_income,
       net_income / nullif(revenue, 0) AS net_margin
FROM figures
GROUP BY 1, 2
