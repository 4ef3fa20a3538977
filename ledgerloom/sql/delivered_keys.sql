-- The natural keys for which the delivery reports something, and how often.
SELECT ticker, statement_type, line_item, period, count(*) AS n_in_batch
FROM $coerced_rows
WHERE NOT is_missing AND ticker <> '' AND line_item <> '' AND period IS NOT NULL
GROUP BY ALL
