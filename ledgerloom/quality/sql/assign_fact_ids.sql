SELECT coalesce(f.id, (SELECT coalesce(max(id), 0) FROM financial_statements) + row_number() OVER (
           PARTITION BY f.id IS NULL ORDER BY ticker, statement_type, line_item, period
       )) AS id,
       ticker, statement_type, line_item, period, f.id IS NULL AS is_new
FROM $delivered_keys
LEFT JOIN financial_statements f USING (ticker, statement_type, line_item, period)
