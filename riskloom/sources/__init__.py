"""Readers and writers: source tables, CSV and zip deliveries, feature tables and predictions."""
