SELECT ticker, line_item, year(period)::INT AS year, count(*) AS n_facts,
       count(DISTINCT statement_type) AS n_types, count(DISTINCT period) AS n_periods,
       sum(value) AS reported_value, last(value ORDER BY period, statement_type) AS latest_value,
       reported_value - latest_value AS excess
FROM financial_statements SEMI JOIN core_metrics USING (line_item)
WHERE value IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
