"""Fitting, saving, scoring and explaining conversion models."""
