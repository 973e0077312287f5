"""Models trained on coin snapshots with Spark, using per-coin window features."""
