SELECT ticker, statement_type, count(*) AS n_facts, count(*) AS n_ids, sum(value) AS value_sum
FROM $sound_facts
GROUP BY ALL
