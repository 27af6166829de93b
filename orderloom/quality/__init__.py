"""Data quality: validation and quarantine, duplicates, catalog mismatches and price anomalies."""
