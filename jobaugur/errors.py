"""Exceptions that abort a job when continuing would produce a misleading result."""


class JobError(ValueError):
    """Base class for exceptions raised explicitly by this package."""


class SettingsError(JobError):
    """A rule, date range or argument is invalid."""


class SchemaError(JobError):
    """An input is missing a declared column or has a column type mismatch."""


class LeakageError(JobError):
    """A column that reveals a job's outcome leaked into a feature table or model."""


class CoverageError(JobError):
    """Predictions do not cover the required ids exactly."""


class IncompleteOutputError(JobError):
    """A stored table or model is missing, partially written, or does not match what was written."""
