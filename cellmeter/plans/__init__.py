"""Batch jobs that publish reports or update stored tables."""
