"""Data ingestion and source table validation."""
