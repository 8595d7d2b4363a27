"""Text-based product search."""
