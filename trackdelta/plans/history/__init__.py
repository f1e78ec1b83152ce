"""Song and playlist history: versions, membership periods, outages and point-in-time state."""
