"""Exceptions that fail a job with a user-facing message."""


class FlowWardenError(Exception):
    """Base class for FlowWarden exceptions."""


class MissingInputError(FlowWardenError, FileNotFoundError):
    """Raised when a required file, folder or saved model does not exist."""


class InvalidInputError(FlowWardenError, ValueError):
    """Raised when input data or a configuration value is invalid."""
