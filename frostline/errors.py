"""Exceptions raised when a job's preconditions are not met."""


class EmptyStoreError(ValueError):
    """The observation store has no rows yet."""


class MissingModelError(FileNotFoundError):
    """Neither a primary nor a fallback model has been saved."""


class NotEnoughDataError(ValueError):
    """A model cannot be fitted or evaluated because a split has no rows."""
