WITH income AS (
    SELECT ticker, period, max(value) FILTER (line_item = 'Total Revenue') AS revenue,
           max(value) FILTER (line_item = 'Net Income') AS net_income,
           max(value) FILTER (line_item = 'Operating Expense') AS expense
    FROM financial_statements WHERE statement_type = 'income'
    GROUP BY ticker, period HAVING coalesce(revenue, net_income, expense) IS NOT NULL
)
SELECT ticker, period, net_income / nullif(revenue, 0) AS net_margin,
       expense / nullif(revenue, 0) AS expense_ratio, revenue / nullif(assets, 0) AS asset_turnover,
       net_income / nullif(assets, 0) AS return_on_assets,
       net_income / nullif(equity, 0) AS return_on_equity,
       liabilities / nullif(assets, 0) AS debt_to_assets,
       liabilities / nullif(equity, 0) AS debt_to_equity
FROM income FULL JOIN $balance_sheets USING (ticker, period)
