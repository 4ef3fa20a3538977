WITH margins AS (
    SELECT *, (net_income * 1000000)::HUGEINT AS above, (revenue * 1000000)::HUGEINT AS below
    FROM $yearly_results JOIN companies USING (ticker)
    WHERE sector IS NOT NULL AND revenue > 0 AND net_income IS NOT NULL
)
SELECT ticker, year, sector, net_margin, count(*) OVER peers AS n_peers,
       median(net_margin) OVER peers AS peer_median,
       percent_rank() OVER (peers ORDER BY (above // gcd(above, below)) / (below // gcd(above, below)))
           AS percentile
FROM margins
WINDOW peers AS (PARTITION BY sector, year)
