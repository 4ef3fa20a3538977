WITH fields AS (
    SELECT statement_type, ticker, line_item, period,
           unnest(['ticker', 'company_name', 'line_item', 'period']) AS column_name,
           unnest([ticker, company_name, line_item, period]) AS content,
           unnest([10, 100, 150, NULL]) AS width
    FROM $raw_rows
)
SELECT statement_type, ticker, line_item, period, column_name,
       if(content <> '', 'max_length', 'not_null') AS rule,
       nullif(length(content), 0)::INT AS n_chars
FROM fields
WHERE coalesce(content, '') = '' OR length(content) > width
