"""Diff snapshots against their baselines and repair the resulting change logs."""
