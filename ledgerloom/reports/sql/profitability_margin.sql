SELECT * FROM $profitability
