"""Exceptions raised by the library."""


class LedgerError(Exception):
    """Base class for the library's exceptions."""


class MissingTableError(LedgerError):
    """Raised when a required table is missing from a directory."""


class SchemaError(LedgerError):
    """Raised when an input has a missing or duplicate ledger column."""


class DirtyDataError(LedgerError):
    """Raised when a strict job encounters an invalid file or value."""


class ConcurrentWriteError(LedgerError):
    """Raised when another writer has committed to the same directory first."""


class FetchError(LedgerError):
    """Raised when an endpoint's paginated responses do not form a complete ledger."""
