SELECT ticker, statement_type, count(*) AS n_rows
FROM $coerced_rows ANTI JOIN companies USING (ticker)
WHERE NOT is_missing AND ticker <> ''
GROUP BY ALL
