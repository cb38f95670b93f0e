"""Errors that a user can fix."""


class InputError(ValueError):
    """An input is missing, incomplete or incompatible with the requested job."""
