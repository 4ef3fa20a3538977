WITH asked AS (
    SELECT DISTINCT selection_id, selected_at, unnest(tickers) AS ticker FROM dashboard_selections
),
known AS (
    SELECT selection_id, ticker, period,
           last(value ORDER BY fetched_at, update_id) FILTER (line_item = 'Total Revenue')
               AS revenue,
           last(value ORDER BY fetched_at, update_id) FILTER (line_item = 'Net Income')
               AS net_income
    FROM asked JOIN fact_updates USING (ticker)
    WHERE statement_type = 'income' AND line_item IN ('Total Revenue', 'Net Income')
      AND period IS NOT NULL AND value IS NOT NULL AND received_at <= selected_at
    GROUP BY selection_id, ticker, period
    HAVING count(DISTINCT line_item) = 2
    QUALIFY period = max(period) OVER (PARTITION BY selection_id, ticker)
)
SELECT selection_id, ticker, period, revenue, net_income,
       net_income / nullif(revenue, 0) AS net_margin
FROM asked LEFT JOIN known USING (selection_id, ticker)
WHERE ticker IS NOT NULL
