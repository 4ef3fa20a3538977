SELECT statement_type, line_item, metric_category, coalesce(i.n_companies, 0) AS n_companies,
       coalesce(i.n_companies / len(all_tickers), 0) AS coverage,
       CASE WHEN statement_type IS NULL THEN 'absent'
            WHEN is_universal AND metric_category IS NOT NULL THEN 'confirmed'
            WHEN is_universal THEN 'candidate'
            ELSE 'partial' END AS verdict
FROM $item_coverage i FULL JOIN core_metrics USING (line_item)
WHERE is_universal OR metric_category IS NOT NULL
