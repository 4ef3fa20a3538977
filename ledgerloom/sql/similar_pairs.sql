-- Similar companies, found by comparing every two that share an item.
WITH listings AS (
    SELECT ticker, statement_type, line_item, count(*) OVER (PARTITION BY ticker) AS n_items
    FROM (SELECT DISTINCT ticker, statement_type, line_item FROM financial_statements)
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_common,
       count(*) / (a.n_items + b.n_items - count(*)) AS similarity
FROM listings a JOIN listings b USING (statement_type, line_item)
WHERE a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.n_items, b.n_items
HAVING 10 * count(*) >= 9 * (a.n_items + b.n_items - count(*))
