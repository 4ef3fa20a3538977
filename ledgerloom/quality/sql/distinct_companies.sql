SELECT DISTINCT nullif(ticker, '') AS ticker, nullif(company_name, '') AS company_name
FROM $raw_rows
