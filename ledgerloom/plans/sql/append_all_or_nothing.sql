WITH offered AS (
    SELECT statement_type,
           coalesce(length(ticker) BETWEEN 1 AND 10 AND length(line_item) BETWEEN 1 AND 150
                    AND period IS NOT NULL AND value IS NOT NULL, false) AS well_formed,
           count(*) OVER (PARTITION BY statement_type, ticker, line_item, period, value IS NULL)
               AS n_with_key
    FROM $coerced_rows WHERE NOT is_missing
)
SELECT statement_type, count(well_formed) AS rows_offered,
       count(*) FILTER (NOT well_formed) AS rows_malformed,
       count(*) FILTER (well_formed AND n_with_key > 1) AS rows_clashing,
       rows_malformed = 0 AND rows_clashing = 0 AS accepted,
       if(accepted, rows_offered, 0) AS rows_stored
FROM $statement_types LEFT JOIN offered USING (statement_type)
GROUP BY statement_type
