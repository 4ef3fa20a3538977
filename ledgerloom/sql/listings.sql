-- Which company lists which item in which raw statement.
SELECT DISTINCT statement_type, line_item, ticker
FROM $raw_rows
WHERE ticker <> '' AND line_item <> ''
