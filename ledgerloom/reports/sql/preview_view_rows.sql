SELECT preview,
       (row_number() OVER (
           PARTITION BY preview ORDER BY ticker, statement_type, line_item, period
       ))::INT AS position,
       f.*
FROM $financials f, (VALUES ('all', 20), ('core', 10)) previews(preview, n_rows)
WHERE preview = 'all' OR is_core_metric
QUALIFY position <= n_rows
