"""Native Spark column expressions used by the jobs (no Python per row)."""
