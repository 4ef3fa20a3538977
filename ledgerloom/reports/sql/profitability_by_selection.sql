SELECT selection_id, p.*
FROM (SELECT DISTINCT selection_id, unnest(tickers) AS ticker FROM dashboard_selections)
JOIN $profitability p USING (ticker)
