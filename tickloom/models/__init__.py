"""Models fitted to deduplicated, valid trades. Each trains on data pre-aggregated in Spark."""
