WITH figures AS (
    FROM financial_statements SEMI JOIN $statement_types USING (statement_type)
    WHERE value IS NOT NULL
), expected AS (
    FROM (SELECT ticker, unnest(generate_series(min(year(period)), max(year(period)))) AS year
          FROM figures GROUP BY ticker), $statement_types
), findings AS (
    SELECT ticker, 1 AS figure FROM figures
    UNION ALL BY NAME SELECT ticker, 1 AS missing FROM expected
        ANTI JOIN (SELECT *, year(period) AS year FROM figures) USING (ticker, statement_type, year)
    UNION ALL BY NAME SELECT ticker, 1 AS moved FROM $fiscal_year_end_changes
    UNION ALL BY NAME SELECT ticker, 1 AS doubled FROM $double_counted_metrics
    UNION ALL BY NAME SELECT ticker, 1 AS lacking
        FROM (SELECT DISTINCT ticker, period FROM figures WHERE statement_type = 'balance')
        ANTI JOIN (FROM $balance_identity_check WHERE difference IS NOT NULL) USING (ticker, period)
    UNION ALL BY NAME SELECT ticker, nullif(difference, 0) AS gap FROM $balance_identity_check
    UNION ALL BY NAME SELECT ticker, 1 AS outlier FROM $unit_scale_outliers
)
SELECT ticker, company_name, sector, count(figure) AS n_figures,
       count(missing) AS n_missing_statements, count(moved) AS n_year_end_changes,
       count(doubled) AS n_double_counts, count(lacking) AS n_incomplete, count(gap) AS n_unbalanced,
       count(outlier) AS n_unit_outliers,
       count(figure) > 0 AND count(coalesce(missing, moved, doubled, lacking, gap, outlier)) = 0
           AS is_clean
FROM companies LEFT JOIN findings USING (ticker)
GROUP BY ticker, company_name, sector
