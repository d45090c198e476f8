"""Data profiling statistics. Null, NaN and infinite values are all treated as missing."""
