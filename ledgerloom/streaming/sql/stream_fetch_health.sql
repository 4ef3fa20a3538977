SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_responses,
       count(error) AS n_errors,
       count(*) FILTER (error IS NULL AND coalesce(len(matrix) * len(periods), 0) = 0) AS n_empty,
       n_errors / n_responses AS error_rate
FROM (SELECT DISTINCT ON (response_id) * FROM wide_statements)
GROUP BY 1
