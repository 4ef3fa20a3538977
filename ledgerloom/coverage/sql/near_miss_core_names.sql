-- levenshtein() counts bytes. The core names are ASCII, so any other character can become one byte.
SELECT n.line_item, m.line_item AS core_item,
       levenshtein(regexp_replace(lower(n.line_item), '[^\x00-\x7F]', '?', 'g'),
                   lower(m.line_item))::INT AS distance,
       n_facts, n_companies
FROM (
    SELECT line_item, count(*) AS n_facts, count(DISTINCT ticker) AS n_companies
    FROM financial_statements ANTI JOIN core_metrics USING (line_item) GROUP BY line_item
) n, core_metrics m
WHERE distance <= 2
