WITH known AS (SELECT ticker FROM companies UNION SELECT ticker FROM company_registry)
SELECT ticker, 'never_loaded' AS finding FROM company_registry ANTI JOIN companies USING (ticker)
UNION ALL
SELECT ticker, 'no_longer_registered' FROM companies ANTI JOIN company_registry USING (ticker)
UNION ALL
SELECT ticker, 'name_differs'
FROM companies c JOIN company_registry r USING (ticker)
WHERE c.company_name <> r.company_name
UNION ALL
SELECT ticker, 'no_sector'
FROM known ANTI JOIN sector_map USING (ticker)
WHERE ticker NOT IN (SELECT ticker FROM companies WHERE sector IS NOT NULL)
UNION ALL
SELECT ticker, 'sector_differs'
FROM companies c JOIN sector_map m USING (ticker)
WHERE c.sector IS DISTINCT FROM m.sector
UNION ALL
SELECT ticker, 'stale_sector_label' FROM sector_map ANTI JOIN known USING (ticker)
UNION ALL
SELECT ticker, 'stale_alias' FROM ticker_aliases ANTI JOIN known USING (ticker)
UNION ALL
SELECT ticker, 'shared_alias' FROM ticker_aliases QUALIFY count(*) OVER (PARTITION BY alias) > 1
