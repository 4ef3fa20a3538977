WITH lines AS (
    SELECT * EXCLUDE (matrix), unnest(matrix) AS line, generate_subscripts(matrix, 1) AS line_no
    FROM (SELECT DISTINCT ON (response_id) * FROM wide_statements)
    JOIN company_registry USING (ticker)
    WHERE error IS NULL AND statement_type IN $statement_types
),
cells AS (SELECT *, generate_subscripts(periods, 1) AS n FROM lines)
SELECT response_id, line_no::INT AS line_no, n::INT AS period_no, ticker, company_name,
       statement_type, line.line_item, periods[n] AS period,
       nullif(line.cells[n], 'NaN'::DOUBLE) AS value
FROM cells
