"""Product catalogue search."""
