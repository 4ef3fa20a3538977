SELECT CASE WHEN company_name IS NULL OR ticker IN (SELECT ticker FROM company_registry)
            THEN 'live' ELSE 'archive' END AS location,
       ticker, company_name, sector, count(id) AS n_facts, max(period) AS last_period,
       sum(value) AS value_sum
FROM companies FULL JOIN financial_statements USING (ticker)
GROUP BY ALL
