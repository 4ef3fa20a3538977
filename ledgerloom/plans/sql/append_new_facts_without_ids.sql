SELECT ticker, statement_type, line_item, period, value
FROM $agreed_figures
ANTI JOIN financial_statements USING (ticker, statement_type, line_item, period)
WHERE ticker IN (SELECT ticker FROM companies UNION SELECT ticker FROM $sound_companies)
  AND ticker <> ''
