WITH figures AS (
    SELECT * FROM financial_statements WHERE value <> 0
    QUALIFY count(DISTINCT ticker) OVER (PARTITION BY statement_type, line_item) >= 2
)
SELECT statement_type, a.line_item AS item_a, b.line_item AS item_b, count(*) AS n_shared,
       count(*) FILTER (a.value = b.value) AS n_equal,
       count(DISTINCT ticker) FILTER (a.value = b.value) AS n_companies
FROM figures a JOIN figures b USING (ticker, statement_type, period)
WHERE a.line_item < b.line_item
GROUP BY 1, 2, 3
HAVING n_companies >= 2 AND 10 * n_equal >= 9 * n_shared
