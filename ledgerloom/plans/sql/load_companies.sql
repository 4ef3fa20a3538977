SELECT ticker, company_name, CASE WHEN length(m.sector) <= 50 THEN m.sector END AS sector
FROM $sound_companies LEFT JOIN sector_map m USING (ticker)
