"""Subscriber, site, network and data quality analytics."""
