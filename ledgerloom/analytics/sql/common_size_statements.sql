SELECT f.ticker, f.statement_type, f.line_item, f.period, f.value, b.value AS base_value,
       f.value / nullif(b.value, 0) AS share
FROM financial_statements f
LEFT JOIN financial_statements b
  ON b.ticker = f.ticker AND b.period = f.period
 AND b.statement_type = if(f.statement_type = 'balance', 'balance', 'income')
 AND b.line_item = if(f.statement_type = 'balance', 'Total Assets', 'Total Revenue')
WHERE f.statement_type IN $statement_types
