SELECT * FROM $financials
