-- Each registered company's newest response of each statement type.
SELECT w.*, company_name
FROM wide_statements w JOIN company_registry USING (ticker)
WHERE statement_type IN $statement_types
QUALIFY row_number() OVER (
    PARTITION BY ticker, statement_type ORDER BY fetched_at DESC, response_id DESC
) = 1
