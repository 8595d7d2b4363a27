"""Member profiles, tiers and accounts."""
