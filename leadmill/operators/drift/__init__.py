"""Drift detection by comparing each column's distribution with a baseline.

The tests operate on value counts instead of raw rows and handle any number of batches in one job.
The baseline is not replicated per batch, so cost scales with the number of distinct values in the
baseline plus those in the batches.
"""
