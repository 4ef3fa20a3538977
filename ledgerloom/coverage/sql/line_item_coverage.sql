SELECT statement_type, line_item, n_companies, tickers, is_universal FROM $item_coverage
