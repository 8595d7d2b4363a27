"""Queries for low-stock alerts and their effectiveness."""
