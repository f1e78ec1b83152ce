"""Data quality checks for snapshots and logs: constraint violations, missing days and spurious changes."""
