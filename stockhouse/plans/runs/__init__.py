"""Notifications and reports about scheduled runs."""
