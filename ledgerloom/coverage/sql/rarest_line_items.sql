SELECT statement_type,
       (row_number() OVER (PARTITION BY statement_type ORDER BY n_companies, line_item))::INT
           AS position,
       line_item, n_companies, tickers
FROM $item_coverage
WHERE NOT is_universal
QUALIFY position <= 15
