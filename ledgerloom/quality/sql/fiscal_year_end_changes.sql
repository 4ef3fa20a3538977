WITH periods AS (SELECT DISTINCT ticker, period FROM financial_statements)
SELECT p.ticker, p.period, e.period AS previous_period, (p.period - e.period)::INT AS days_between,
       round(days_between - round(days_between / 365.25) * 365.25)::INT AS shift_days
FROM periods p ASOF JOIN periods e ON p.ticker = e.ticker AND p.period > e.period
WHERE abs(shift_days) > 14
