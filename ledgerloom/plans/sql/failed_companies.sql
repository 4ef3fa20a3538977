WITH errors AS (
    SELECT ticker,
           arg_min(error, list_position(['income', 'balance', 'cashflow'], statement_type)) AS error
    FROM $latest_responses r WHERE r.error IS NOT NULL GROUP BY ticker
)
SELECT ticker, if(error IS NULL, 'no_data', 'error') AS reason, error
FROM company_registry LEFT JOIN errors USING (ticker)
WHERE ticker NOT IN (SELECT ticker FROM $extracted_rows)
