WITH spans AS (
    SELECT ticker, list(revenue ORDER BY year) AS r, min(net_margin) AS min_margin
    FROM $yearly_results
    WHERE year BETWEEN 2022 AND 2025 AND revenue > 0 AND net_income > 0
    GROUP BY ticker
)
SELECT ticker, r[1] AS first_revenue, r[4] AS last_revenue, cbrt(r[4] / r[1]) - 1 AS annual_growth,
       min_margin
FROM spans
WHERE r[1] < r[2] AND r[2] < r[3] AND r[3] < r[4]
