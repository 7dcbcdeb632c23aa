"""Custom exceptions raised by stagelift jobs."""


class StageliftError(Exception):
    """Base class for this library's exceptions."""


class SchemaMismatchError(StageliftError):
    """The data lacks the required columns or types. Raised before anything is written."""


class ConcurrentModificationError(StageliftError):
    """A concurrent write to a table would cause this job to lose or duplicate rows."""


class UnsupportedRewriteError(StageliftError):
    """This table type cannot be rewritten safely."""


class CountMismatchError(StageliftError):
    """A job's output counts do not reconcile with its input counts."""
