SELECT statement_type, line_item,
       unnest([company FOR company IN all_tickers IF NOT list_contains(tickers, company)])
           AS ticker,
       metric_category
FROM $item_coverage JOIN core_metrics USING (line_item)
