"""Table maintenance: stored tables, replacement, upserts and history."""
