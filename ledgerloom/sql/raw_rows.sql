-- The three raw statements as one table.
SELECT 'income' AS statement_type, * FROM raw_income
UNION ALL BY NAME SELECT 'balance' AS statement_type, * FROM raw_balance
UNION ALL BY NAME SELECT 'cashflow' AS statement_type, * FROM raw_cashflow
