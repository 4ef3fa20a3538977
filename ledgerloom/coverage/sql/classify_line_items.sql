SELECT statement_type, line_item, n_companies, len(all_tickers) AS n_total, is_universal
FROM $item_coverage
