-- The cells of the newest responses, for the companies without an error.
WITH responses AS $latest_responses,
lines AS (
    SELECT statement_type, ticker, company_name, periods, unnest(matrix) AS line
    FROM responses
    WHERE ticker NOT IN (SELECT ticker FROM responses WHERE error IS NOT NULL)
),
cells AS (SELECT *, generate_subscripts(periods, 1) AS n FROM lines)
SELECT statement_type, line.line_item, periods[n] AS period,
       nullif(line.cells[n], 'NaN'::DOUBLE) AS value, ticker, company_name
FROM cells
