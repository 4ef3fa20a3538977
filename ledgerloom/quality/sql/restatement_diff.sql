WITH delivered AS (
    SELECT ticker, statement_type, line_item, period, count(DISTINCT value) AS n_values,
           if(n_values = 1, min(value), NULL) AS new_value
    FROM $coerced_rows
    WHERE ticker <> '' AND line_item <> '' AND period IS NOT NULL AND value IS NOT NULL
    GROUP BY ticker, statement_type, line_item, period
),
stored AS (SELECT *, value AS old_value FROM financial_statements WHERE value IS NOT NULL),
compared AS (
    SELECT ticker, statement_type, line_item, period,
           CASE WHEN n_values > 1 THEN 'conflict' WHEN old_value IS NULL THEN 'added'
                WHEN n_values IS NULL THEN 'removed' WHEN old_value <> new_value THEN 'changed'
           END AS change,
           old_value, new_value
    FROM delivered FULL JOIN stored USING (ticker, statement_type, line_item, period)
)
SELECT * FROM compared
SEMI JOIN delivered USING (ticker, statement_type, period)
SEMI JOIN stored USING (ticker, statement_type, period)
WHERE change IS NOT NULL
