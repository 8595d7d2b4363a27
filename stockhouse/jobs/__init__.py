"""Restartable batch jobs that update the warehouse tables."""
