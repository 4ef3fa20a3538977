WITH listings AS (
    SELECT DISTINCT sector, statement_type, line_item, ticker
    FROM $financials WHERE sector IS NOT NULL
),
sized AS (
    SELECT *, count(DISTINCT ticker) OVER (PARTITION BY sector, statement_type) AS in_sector,
           count(*) OVER (PARTITION BY statement_type, line_item) AS with_item
    FROM listings
)
SELECT sector, statement_type, line_item, count(*) AS n_companies,
       count(*) / in_sector AS sector_coverage, count(*) / with_item AS sector_share,
       count(*) = in_sector AS is_sector_universal, count(*) = with_item AS is_exclusive
FROM sized
GROUP BY sector, statement_type, line_item, in_sector, with_item
