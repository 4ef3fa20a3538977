SELECT r.statement_type, r.line_item, period_text AS period, value_text AS value, r.ticker,
       r.company_name,
       CASE WHEN coalesce(length(r.line_item), 0) NOT BETWEEN 1 AND 150 THEN 'bad_line_item'
            WHEN r.period IS NULL THEN 'bad_period'
            WHEN r.value IS NULL THEN 'bad_value'
            WHEN c.ticker IS NULL THEN 'unknown_company'
            WHEN f.ticker IS NULL THEN 'conflicting_values' END AS verdict
FROM $coerced_rows r
LEFT JOIN $sound_companies c USING (ticker)
LEFT JOIN $agreed_figures f USING (ticker, statement_type, line_item, period)
WHERE NOT is_missing AND verdict IS NOT NULL
