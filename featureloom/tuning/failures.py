"""Classify fit failures as data or parameter errors versus infrastructure errors.

Data and parameter errors are deterministic, so a search can score them. Infrastructure errors say nothing about the
candidate. Only known error types count as data errors: an unknown error aborts the search rather than skew its result.
"""

from __future__ import annotations

import builtins
import re

import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException, PySparkException, PythonException

PYTHON_ERRORS = (ValueError, ArithmeticError, IndexError)
OTHER_PYTHON_ERRORS = ("LinAlgError", "TooLargeError")
JAVA_ERRORS = (
    "java.lang.IllegalArgumentException",
    "java.lang.ArithmeticException",
    "java.lang.NumberFormatException",
)
# SQLSTATE class 22 covers data exceptions; P0001 is an error raised explicitly by an expression.
SQL_STATES = ("22", "P0001")


def is_data_error(error: BaseException) -> bool:
    """Return whether the data or parameters caused ``error``, raised on the driver, in a Python worker or in a JVM."""
    if isinstance(error, PythonException):
        return _is_worker_data_error(str(error))
    if isinstance(error, Py4JJavaError):
        return _is_java_data_error(error.java_exception)
    if isinstance(error, PySparkException) and not isinstance(error, PYTHON_ERRORS):
        return isinstance(error, IllegalArgumentException) or (
            error.getSqlState() or ""
        ).startswith(SQL_STATES)
    # Arrow reports a truncated file or stream as a ValueError.
    return isinstance(error, PYTHON_ERRORS) and not isinstance(
        error, pa.ArrowException | OSError
    )


def _is_worker_data_error(message: str) -> bool:
    """Classify a worker error, which arrives as text, by the exception name following the last traceback's frames."""
    class_names = re.findall(
        r"^Traceback .*\n(?: .*\n)+([\w.]+)", message, re.MULTILINE
    )
    class_name = class_names[-1].rpartition(".")[2] if class_names else ""
    return class_name in OTHER_PYTHON_ERRORS or issubclass(
        getattr(builtins, class_name, object), PYTHON_ERRORS
    )


def _is_java_data_error(error: JavaObject) -> bool:
    while (cause := error.getCause()) is not None:
        error = cause
    class_name = error.getClass().getName()
    message = error.getMessage() or ""
    if class_name.endswith("PythonException"):
        return _is_worker_data_error(message)
    return class_name in JAVA_ERRORS or any(
        f"SQLSTATE: {state}" in message for state in SQL_STATES
    )
