WITH ranked AS (
    SELECT sector, year, ticker, revenue,
           rank() OVER (PARTITION BY sector, year ORDER BY revenue DESC) AS revenue_rank,
           revenue / sum(revenue) OVER (PARTITION BY sector, year) AS revenue_share
    FROM $yearly_results JOIN companies USING (ticker)
    WHERE sector IS NOT NULL AND revenue > 0
)
SELECT r.*, p.revenue_rank AS prior_rank
FROM ranked r LEFT JOIN ranked p ON p.ticker = r.ticker AND p.year = r.year - 1
WHERE r.revenue_rank <= 5
