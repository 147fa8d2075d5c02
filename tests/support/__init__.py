"""Test data, comparison helpers, and row-by-row reference implementations of the jobs."""
