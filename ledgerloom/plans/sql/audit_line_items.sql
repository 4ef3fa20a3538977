WITH items AS $item_coverage,
sizes AS (SELECT statement_type, count(*) AS n_rows FROM $raw_rows GROUP BY ALL)
SELECT s.statement_type, n_rows, coalesce(max(len(all_tickers)), 0) AS n_companies,
       count(*) FILTER (is_universal) AS n_universal,
       count(*) FILTER (NOT is_universal) AS n_partial,
       coalesce(list(line_item ORDER BY i.n_companies, line_item) FILTER (NOT is_universal),
                [])[:15]
           AS rarest_items,
       (SELECT coalesce(list(term ORDER BY term_no), []) FROM $search_terms
        WHERE NOT EXISTS (SELECT 1 FROM items x WHERE x.statement_type = s.statement_type
                          AND contains(lower(x.line_item), term))) AS terms_not_found
FROM sizes s LEFT JOIN items i USING (statement_type)
GROUP BY s.statement_type, n_rows
