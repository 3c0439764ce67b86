"""Exceptions raised by jobs. The underlying Spark error, if any, is chained as the cause."""


class JobError(Exception):
    """Base class for all errors this library raises explicitly."""


class SettingsError(JobError):
    """A job's settings are incomplete or inconsistent."""


class SourceError(JobError):
    """An input is missing, empty or unreadable."""


class SinkError(JobError):
    """An output could not be written."""


class SchemaMismatch(JobError):
    """The data's columns or types do not match the declared schema."""


class CatalogError(JobError):
    """A table could not be registered, or its catalog entry does not match its data."""


class ErrorRateExceeded(JobError):
    """The fraction of invalid rows in an input exceeds the job's threshold."""


class HistoryError(JobError):
    """A write would corrupt an SCD Type 2 history."""


class CommitConflict(JobError):
    """A concurrent writer committed to the table first."""


class StreamError(JobError):
    """A streaming query stopped on a failed micro-batch. Restarting it resumes from that batch."""
