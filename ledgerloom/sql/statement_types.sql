-- The known statement types.
SELECT unnest(['income', 'balance', 'cashflow']) AS statement_type
