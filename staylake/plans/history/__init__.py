"""Plans over the snapshot history: merged tables and changes between consecutive snapshots."""
