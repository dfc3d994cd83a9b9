"""Readers for log files, landing areas, generated reports and archive tables."""
