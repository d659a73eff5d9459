"""Custom exceptions raised by jobs."""


class DataQualityError(RuntimeError):
    """A data quality check failed, and the job stopped before running any dependent steps."""


class MissingStateError(RuntimeError):
    """A table, checkpoint or stored log position required by the job does not exist."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table after this job read it."""
