SELECT ticker, year(period)::INT AS year, company_name, sector,
       sum(value) FILTER (metric_category = 'revenue') AS revenue,
       sum(value) FILTER (metric_category = 'net_income') AS net_income,
       sum(value) FILTER (metric_category = 'operating_expense') AS operating_expense,
       sum(value) FILTER (metric_category = 'total_assets') AS total_assets,
       sum(value) FILTER (metric_category = 'total_liabilities') AS total_liabilities,
       sum(value) FILTER (metric_category = 'total_equity') AS total_equity,
       list_count([revenue, net_income, operating_expense, total_assets, total_liabilities,
                   total_equity])::INT AS n_metrics
FROM $financials
WHERE is_core_metric AND value IS NOT NULL
GROUP BY 1, 2, 3, 4
