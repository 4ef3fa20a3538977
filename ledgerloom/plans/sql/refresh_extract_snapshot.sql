SELECT sector, statement_type, metric_category, count(*) AS n_rows, sum(value) AS value_sum,
       (sum(count(*)) OVER ())::BIGINT AS rows_recorded
FROM $financials
GROUP BY sector, statement_type, metric_category
