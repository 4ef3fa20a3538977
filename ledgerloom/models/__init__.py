"""Statistical models of the stored facts, all fitted with Spark on the full table."""
