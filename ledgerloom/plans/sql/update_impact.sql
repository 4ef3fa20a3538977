WITH winners AS (
    SELECT * FROM $newest_updates
    WHERE ticker IN (SELECT ticker FROM companies) AND statement_type IN $statement_types
),
merged AS (
    SELECT ticker, year(period)::INT AS year,
           sum(coalesce(w.value, f.value)) FILTER (line_item = 'Total Revenue') AS new_revenue,
           sum(coalesce(w.value, f.value)) FILTER (line_item = 'Net Income') AS new_net_income
    FROM financial_statements f
    FULL JOIN winners w USING (ticker, statement_type, line_item, period)
    GROUP BY 1, 2
)
SELECT ticker, year, revenue AS old_revenue, net_income AS old_net_income,
       net_margin AS old_net_margin, new_revenue, new_net_income,
       new_net_income::DOUBLE / nullif(new_revenue, 0)::DOUBLE AS new_net_margin
FROM merged LEFT JOIN $yearly_results USING (ticker, year)
WHERE revenue IS DISTINCT FROM new_revenue OR net_income IS DISTINCT FROM new_net_income
