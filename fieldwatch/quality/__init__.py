"""Data quality audits for fetches, raw tables and keyword rules."""
