"""Errors that callers may want to handle."""


class InsufficientDataError(ValueError):
    """A model cannot be fitted because the data has fewer than two distinct vectors or labels."""


class ConvergenceError(RuntimeError):
    """An iterative fit reached its iteration limit before converging to the required tolerance."""


class SchemaMismatchError(ValueError):
    """A required column is missing from a stored table or has an unexpected type."""
