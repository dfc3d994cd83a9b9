"""Custom exceptions raised by jobs."""


class RejectedInputError(ValueError):
    """Raised in strict mode for a line or file that would otherwise be quarantined."""


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input. Nothing is published."""
