"""Applicant-level features built from the applications and the six history tables."""
