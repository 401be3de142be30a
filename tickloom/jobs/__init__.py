"""Batch jobs that write their results. All of them are safe to rerun after a failure."""
