WITH names AS (
    SELECT nullif(ticker, '') AS ticker, count(DISTINCT company_name) AS n_names
    FROM $raw_rows WHERE company_name <> '' GROUP BY 1
)
SELECT ticker, 'null_key' AS rule, n_names FROM names WHERE ticker IS NULL
UNION ALL
SELECT ticker, 'duplicate_key', n_names FROM names WHERE ticker IS NOT NULL AND n_names > 1
UNION ALL
SELECT ticker, 'already_stored', n_names FROM names SEMI JOIN companies USING (ticker)
