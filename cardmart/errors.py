"""Exceptions that callers can handle."""


class LoadError(Exception):
    """A load was rejected. Nothing was published, and the previous tables are still current."""


class NoStatementsError(LoadError, FileNotFoundError):
    """The source directory contains no statement files."""


class ConcurrentWriteError(LoadError):
    """Another job published to the same store first."""
