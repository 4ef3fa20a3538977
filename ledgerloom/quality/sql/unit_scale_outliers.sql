WITH series AS (
    SELECT ticker, statement_type, line_item, period, value,
           lag(value) OVER in_time AS previous_value, lead(value) OVER in_time AS next_value
    FROM financial_statements WHERE value <> 0
    WINDOW in_time AS (PARTITION BY ticker, statement_type, line_item ORDER BY period)
)
SELECT *,
       CASE WHEN abs(value) >= 100 * greatest(abs(previous_value), abs(next_value)) THEN 'high'
            WHEN 100 * abs(value) <= least(abs(previous_value), abs(next_value)) THEN 'low'
       END AS direction
FROM series
WHERE previous_value IS NOT NULL AND next_value IS NOT NULL AND direction IS NOT NULL
