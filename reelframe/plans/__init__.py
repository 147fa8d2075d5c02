"""Reusable query plan patterns that are robust to data skew."""
