SELECT * FROM $similar_pairs
