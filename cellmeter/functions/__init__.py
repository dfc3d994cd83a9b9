"""Reusable column expressions for traffic data."""
