"""Structured Streaming jobs for the incoming feeds.

Each ``start_*`` function takes streaming DataFrames and a dedicated folder for its checkpoint and
outputs. Given a trigger interval (``every``), it runs indefinitely; otherwise it processes the
available data and stops. Restarting with the same folder resumes from the checkpoint.

Trades can arrive days late, so no job drops rows by watermark. Results are stored in tables
partitioned by date, and each micro-batch rewrites only the affected partitions. Results are
independent of arrival order, batch boundaries and restarts.
"""
