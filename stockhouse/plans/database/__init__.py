"""Queries that read and write tables in a relational database."""
