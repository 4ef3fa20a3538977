WITH items AS $item_coverage,
searches AS (SELECT DISTINCT statement_type, term FROM items, $search_terms),
hits AS (
    SELECT s.statement_type, term, line_item,
           [ticker FOR ticker IN all_tickers IF NOT list_contains(tickers, ticker)] AS missing
    FROM searches s
    LEFT JOIN items i ON i.statement_type = s.statement_type AND contains(lower(line_item), term)
)
SELECT statement_type, term, line_item, len(missing) AS n_missing,
       CASE WHEN line_item IS NULL THEN 'NOT FOUND under this name in any company'
            WHEN len(missing) = 0 THEN 'ALL companies'
            ELSE 'MISSING for [''' || array_to_string(missing, ''', ''') || ''']' END AS status
FROM hits
