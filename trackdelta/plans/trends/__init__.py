"""Service-wide metrics: rankings, rollups, spike detection and approximate aggregates."""
