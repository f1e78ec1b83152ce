"""Cumulative catalogs of all observed items, per account and service-wide."""
