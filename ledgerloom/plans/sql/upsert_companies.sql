WITH registry AS (
    SELECT * FROM company_registry WHERE length(ticker) <= 10 AND length(company_name) <= 100
),
sectors AS (SELECT * FROM sector_map WHERE length(sector) <= 50)
SELECT ticker, coalesce(r.company_name, c.company_name) AS company_name,
       coalesce(s.sector, c.sector) AS sector,
       CASE WHEN c.ticker IS NULL THEN 'inserted'
            WHEN r.company_name <> c.company_name
              OR coalesce(s.sector, c.sector) IS DISTINCT FROM c.sector THEN 'updated'
            ELSE 'unchanged' END AS action
FROM companies c FULL JOIN registry r USING (ticker) LEFT JOIN sectors s USING (ticker)
