WITH winners AS (
    SELECT * FROM $newest_updates
    WHERE ticker IN (SELECT ticker FROM companies) AND statement_type IN $statement_types
      AND length(line_item) BETWEEN 1 AND 150
)
SELECT ticker, statement_type, line_item, period, coalesce(w.value, f.value) AS value,
       CASE WHEN f.id IS NULL THEN 'inserted'
            WHEN w.value IS NOT NULL AND w.value IS DISTINCT FROM f.value THEN 'updated'
            ELSE 'unchanged' END AS action
FROM financial_statements f FULL JOIN winners w USING (ticker, statement_type, line_item, period)
