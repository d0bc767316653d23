"""Exceptions raised by roughselect jobs."""


class SettingsError(ValueError):
    """The settings are invalid or request a run that is not allowed."""


class InputError(ValueError):
    """The input data is invalid, e.g. it is empty or lacks a column of the required type."""


class ConflictError(RuntimeError):
    """A concurrent writer committed the same version first."""
