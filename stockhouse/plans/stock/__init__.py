"""Stock levels, valuation, movements and replenishment."""
