-- The natural keys whose well-formed raw rows all have the same value.
SELECT ticker, statement_type, line_item, period, min(r.value) AS value, count(*) AS n_rows
FROM $coerced_rows r
WHERE length(line_item) BETWEEN 1 AND 150 AND period IS NOT NULL AND r.value IS NOT NULL
GROUP BY ticker, statement_type, line_item, period
HAVING count(DISTINCT r.value) = 1
