"""Queries that load CSV deliveries into staging and history tables."""
