WITH results AS $yearly_results,
losses AS (
    SELECT *, if(revenue > 0, net_margin, NULL) AS margin,
           year - row_number() OVER (PARTITION BY ticker ORDER BY year) AS streak
    FROM results WHERE net_income < 0
),
streaks AS (
    SELECT ticker, min(year) AS first_year, max(year) AS last_year, count(*)::INT AS n_years,
           sum(net_income) AS total_loss, min(margin) AS worst_margin,
           last(margin ORDER BY year) AS last_margin
    FROM losses GROUP BY ticker, streak
)
SELECT s.*, coalesce(r.net_income >= 0, false) AS recovered
FROM streaks s LEFT JOIN results r ON r.ticker = s.ticker AND r.year = s.last_year + 1
