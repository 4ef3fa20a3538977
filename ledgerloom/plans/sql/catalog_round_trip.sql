SELECT * FROM $database_round_trip
