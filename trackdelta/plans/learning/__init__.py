"""Models built from the change logs. Each is trained on historical data only, saved, and evaluated on later days."""
