SELECT update_id,
       CASE WHEN value IS NULL THEN 'missing_value'
            WHEN ticker IS NULL OR statement_type IS NULL OR line_item IS NULL OR period IS NULL
                THEN 'null_key'
            WHEN statement_type NOT IN ('income', 'balance', 'cashflow') THEN 'unknown_type'
            WHEN length(line_item) NOT BETWEEN 1 AND 150 THEN 'bad_length'
            WHEN company_name IS NULL THEN 'unknown_company'
            ELSE 'accepted' END AS verdict,
       if(verdict = 'accepted', c.sector, NULL) AS sector,
       if(verdict = 'accepted', metric_category IS NOT NULL, NULL) AS is_core_metric
FROM (SELECT DISTINCT * FROM fact_updates)
LEFT JOIN companies c USING (ticker)
LEFT JOIN core_metrics USING (line_item)
