SELECT * FROM $extracted_rows
