"""Exceptions that jobs raise or handle."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions raised by a failed read or write. Jobs whose outputs fail independently catch exactly these.
IO_ERRORS = (PySparkException, Py4JJavaError, OSError)


class DataQualityError(Exception):
    """Data quality checks failed. Raised only after the results have been saved."""


class UnknownTrackError(LookupError):
    """The catalogue has no valid track with the requested id."""


def format_error(error: BaseException) -> str:
    """Return the first line of the error message, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
