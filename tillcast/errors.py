"""Exceptions for user-actionable job failures."""


class TillcastError(Exception):
    """Base class for errors that the CLI prints without a stack trace."""


class MissingInputError(TillcastError):
    """A required table, directory, column or saved model is missing."""


class InsufficientDataError(TillcastError):
    """The inputs produce no rows for model evaluation."""


class TrainingFailedError(TillcastError):
    """No usable model could be fitted."""
