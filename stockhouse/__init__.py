"""Spark jobs that load, version, monitor and reconcile a retailer's inventory data warehouse."""
