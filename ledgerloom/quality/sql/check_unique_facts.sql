SELECT ticker, statement_type, line_item, period, n_in_batch, id AS stored_id
FROM $delivered_keys
LEFT JOIN financial_statements USING (ticker, statement_type, line_item, period)
WHERE n_in_batch > 1 OR id IS NOT NULL
