WITH yearly AS (
    SELECT sector, year(period)::INT AS year, ticker, sum(value) AS assets
    FROM $financials WHERE line_item = 'Total Assets' GROUP BY ALL HAVING sum(value) > 0
),
shares AS (
    SELECT *, assets / sum(assets) OVER (PARTITION BY sector, year) AS share,
           sum(assets) OVER (PARTITION BY year) AS market,
           count(*) OVER (PARTITION BY year) AS n_market
    FROM yearly
)
SELECT sector, year, count(*) AS n_companies, sum(assets) AS total_assets,
       total_assets / market AS market_share,
       avg(assets) / ((market - total_assets) / nullif(n_market - count(*), 0)) AS size_multiple,
       sum(share * share) AS concentration
FROM shares
GROUP BY sector, year, market, n_market
