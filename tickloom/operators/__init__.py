"""Shared DataFrame operators for the analyses, designed to handle skewed keys."""
