"""Exceptions that abort a job before it commits."""


class ConstraintError(ValueError):
    """Raised when rows violate a declared constraint."""


class LoadOrderError(ValueError):
    """Raised when a load is dated earlier than an already committed load."""


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer committed first. No changes were applied; retry the job."""
