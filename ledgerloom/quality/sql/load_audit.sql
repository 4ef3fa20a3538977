WITH offered AS (
    SELECT statement_type, count(*) AS n_read, count(*) FILTER (is_missing) AS n_dropped
    FROM $coerced_rows GROUP BY ALL
),
loaded AS (
    SELECT statement_type, count(*) AS n_loaded, sum(n_rows - 1)::BIGINT AS n_repeated
    FROM $sound_facts GROUP BY ALL
)
SELECT statement_type, coalesce(n_read, 0) AS rows_read, coalesce(n_dropped, 0) AS rows_dropped,
       coalesce(n_loaded, 0) AS rows_loaded, coalesce(n_repeated, 0) AS rows_repeated,
       rows_read - rows_dropped - rows_loaded - rows_repeated AS rows_rejected
FROM $statement_types
LEFT JOIN offered USING (statement_type)
LEFT JOIN loaded USING (statement_type)
