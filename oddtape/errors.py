"""Exceptions raised by pipeline jobs."""


class PipelineError(Exception):
    """Base class for errors that abort a job before it publishes a result."""


class EmptyTableError(PipelineError, ValueError):
    """A table that must not be empty would be overwritten with an empty result."""


class SchemaDriftError(PipelineError, ValueError):
    """The two feeds no longer have the same columns."""


class MissingTableError(PipelineError, LookupError):
    """A required table has not been committed by an upstream job."""


class MismatchError(PipelineError, ValueError):
    """Stored tables are inconsistent with each other or with the requested window size."""
