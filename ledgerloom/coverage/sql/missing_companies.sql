SELECT statement_type, line_item,
       unnest([company FOR company IN all_tickers IF NOT list_contains(tickers, company)]) AS ticker
FROM $item_coverage
WHERE EXISTS (SELECT 1 FROM $search_terms WHERE contains(lower(line_item), term))
