SELECT 'companies' AS check_name, NULL::VARCHAR AS group_value, count(*) AS n_rows FROM companies
UNION ALL SELECT 'core_metrics', NULL, count(*) FROM core_metrics
UNION ALL SELECT 'facts_by_type', statement_type, count(*) FROM financial_statements GROUP BY 2
UNION ALL SELECT 'view_by_core_flag', is_core_metric::VARCHAR, count(*) FROM $financials GROUP BY 2
