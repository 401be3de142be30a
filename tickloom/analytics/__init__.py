"""Tick and quote analytics. Each analysis takes DataFrames and returns a DataFrame.

Analyses that deduplicate, order trades or iterate trigger Spark jobs eagerly, to detect skewed
groups or to materialize an intermediate result.
"""
