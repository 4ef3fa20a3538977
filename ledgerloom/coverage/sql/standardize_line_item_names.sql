WITH spellings AS (
    SELECT line_item, count(DISTINCT ticker) AS n_companies, false AS in_core
    FROM financial_statements GROUP BY line_item
    UNION ALL SELECT line_item, 0, true FROM core_metrics
)
SELECT line_item, n_companies, first(line_item) OVER alike AS standard_name,
       first(in_core) OVER alike AS is_core
FROM spellings
WINDOW alike AS (
    PARTITION BY regexp_replace(lower(line_item), '[\s\pZ\x0B\x85]', '', 'g')
    ORDER BY in_core DESC, n_companies DESC, line_item
)
QUALIFY NOT in_core
