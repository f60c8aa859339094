"""Generic DataFrame operators: dedup, upsert, history, reports, sequences."""
