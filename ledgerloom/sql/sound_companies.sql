-- The raw tickers that can become a company.
SELECT ticker, min(company_name) AS company_name
FROM $raw_rows r
WHERE length(ticker) BETWEEN 1 AND 10 AND r.company_name <> ''
GROUP BY ticker
HAVING count(DISTINCT r.company_name) = 1 AND max(length(r.company_name)) <= 100
