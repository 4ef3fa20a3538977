SELECT d.ticker, as_of, period, (as_of - period)::INT AS age_days, assets AS total_assets,
       liabilities AS total_liabilities, equity AS total_equity
FROM (SELECT ticker, make_date(unnest(range(2022, 2026)), 12, 31) AS as_of FROM companies) d
LEFT JOIN $balance_sheets b ON b.ticker = d.ticker AND period <= as_of AND assets IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.ticker, as_of ORDER BY period DESC) = 1
