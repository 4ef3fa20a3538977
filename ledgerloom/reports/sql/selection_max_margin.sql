WITH points AS (SELECT DISTINCT selection_id, unnest(points) AS point FROM dashboard_selections),
margins AS (
    SELECT selection_id, net_margin
    FROM points JOIN $profitability p ON p.ticker = point.ticker AND year(period_year) = point.year
)
SELECT selection_id, count(net_margin) AS n_points,
       coalesce(max(net_margin), 3.42489319047367) AS axis_end
FROM dashboard_selections LEFT JOIN margins USING (selection_id)
GROUP BY selection_id
