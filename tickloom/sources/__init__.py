"""Readers for tick files, stored tables and streaming feeds."""
