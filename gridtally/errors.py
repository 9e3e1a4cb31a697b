"""Exceptions raised for invalid data, as opposed to invalid arguments."""


class InvalidInputError(RuntimeError):
    """Raised when the input data cannot produce a reliable result, so the job fails before writing."""
