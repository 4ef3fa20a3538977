SELECT statement_type, ticker, line_item, period_text, value_text, period, value,
       CASE WHEN period IS NULL OR (value IS NULL AND NOT is_missing) THEN 'malformed'
            WHEN is_missing THEN 'missing'
            ELSE 'ok' END AS status
FROM $coerced_rows
