SELECT sector, statement_type, line_item, year(period)::INT AS year, count(*) AS n_facts,
       count(DISTINCT ticker) AS n_companies, sum(value) AS value_sum
FROM $financials
WHERE NOT is_core_metric
GROUP BY ALL
