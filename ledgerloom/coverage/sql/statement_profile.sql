SELECT statement_type, n_rows, coalesce(max(len(all_tickers)), 0) AS n_companies,
       count(*) FILTER (is_universal) AS n_universal,
       count(*) FILTER (NOT is_universal) AS n_partial
FROM (SELECT statement_type, count(*) AS n_rows FROM $raw_rows GROUP BY ALL)
LEFT JOIN $item_coverage USING (statement_type)
GROUP BY statement_type, n_rows
