"""Readers and writers for Parquet tables, CSV deliveries, databases and the notification outbox."""
