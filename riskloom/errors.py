"""Exceptions raised when job input fails validation."""


class DataError(ValueError):
    """The input violates a constraint that the job relies on, such as key uniqueness."""


class SizeError(ValueError):
    """A bounded structure, such as a vocabulary, exceeds its size limit."""


class StaleOutputError(ValueError):
    """The output directory has results from different input or settings; use a new directory."""
