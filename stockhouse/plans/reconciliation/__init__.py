"""Stock reconciliation across staging, the CDC log and the fact table."""
