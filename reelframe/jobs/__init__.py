"""Batch jobs: each runs operators against a storage location and commits the result."""
