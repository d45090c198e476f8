"""Readers and writers for tables, CSV deliveries and the jobs' persistent stores."""
