"""Ingest raw responses into snapshot rows: parsing, flattening, retry tracking and run validation."""
