SELECT statement_type, line_item, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_empty,
       n_empty / n_rows AS empty_share, count(DISTINCT ticker) AS n_companies,
       n_companies - count(DISTINCT ticker) FILTER (NOT is_missing) AS n_never_reported
FROM $coerced_rows
WHERE ticker <> '' AND line_item <> ''
GROUP BY statement_type, line_item
