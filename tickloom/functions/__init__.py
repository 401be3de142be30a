"""Column expressions for times and measures. Nothing here triggers a Spark job."""
