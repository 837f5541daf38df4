"""Exceptions that callers can handle."""


class InputError(ValueError):
    """Raised for unusable input: a missing column, an invalid file or a malformed value."""
