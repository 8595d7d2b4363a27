"""Models trained on the product catalogue and the change log."""
