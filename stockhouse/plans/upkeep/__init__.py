"""Table maintenance: repair, rebuild and compaction."""
