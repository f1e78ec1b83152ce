"""Selection of daily snapshots and their comparison baselines from the capture log."""
