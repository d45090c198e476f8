"""Batch jobs that take inputs and storage locations and write their results."""
