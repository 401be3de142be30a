"""Writers for CSV and Parquet outputs and incrementally updated tables."""
