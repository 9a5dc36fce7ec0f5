"""Exceptions that jobs raise to report data or source failures."""

from __future__ import annotations


class JobFailed(RuntimeError):
    """A job ran and saved its results, but marked the run as failed. Not retryable.

    `count` is the metric behind the failure, if any, such as the number of failed checks.
    """

    def __init__(self, message: str, count: int | None = None):
        super().__init__(message)
        self.count = count


class SourceUnavailable(ConnectionError):
    """No feed of a live source could be read. Unlike `JobFailed`, this may be transient."""
