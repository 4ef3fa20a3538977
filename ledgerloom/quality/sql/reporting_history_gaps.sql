WITH reported AS (
    SELECT ticker, statement_type, list(DISTINCT year(period)::INT) AS years
    FROM financial_statements WHERE value IS NOT NULL GROUP BY ALL
)
SELECT ticker, statement_type, list_min(years) AS first_year, list_max(years) AS last_year,
       coalesce(len(years), 0)::INT AS n_years,
       coalesce([y::INT FOR y IN range(first_year, last_year) IF NOT list_contains(years, y)], [])
           AS missing_years
FROM (SELECT ticker, statement_type FROM companies, $statement_types)
LEFT JOIN reported USING (ticker, statement_type)
