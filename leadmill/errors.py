"""Exceptions that callers can handle."""


class LeadmillError(Exception):
    """Base class for all errors explicitly raised by the library."""


class SourceError(LeadmillError):
    """Raised when an input is missing or unreadable."""


class SchemaError(LeadmillError):
    """Raised when an input is missing a required column or has duplicate column names."""


class OutputError(LeadmillError):
    """Raised when an output location cannot be written to safely."""
