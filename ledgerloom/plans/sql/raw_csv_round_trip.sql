SELECT statement_type, nullif(line_item, '') AS line_item, nullif(period, '') AS period,
       nullif(value, '') AS value, nullif(ticker, '') AS ticker,
       nullif(company_name, '') AS company_name
FROM $raw_rows
