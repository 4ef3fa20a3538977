-- Each raw line item with its companies, and with all companies of its statement.
WITH listings AS $listings,
rosters AS (
    SELECT statement_type, list(DISTINCT ticker ORDER BY ticker) AS all_tickers
    FROM listings GROUP BY ALL
)
SELECT statement_type, line_item, all_tickers, count(*) AS n_companies,
       list(ticker ORDER BY ticker) AS tickers, count(*) = len(all_tickers) AS is_universal
FROM listings JOIN rosters USING (statement_type)
GROUP BY statement_type, line_item, all_tickers
