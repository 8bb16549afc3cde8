"""Exceptions raised when a job's required inputs are missing."""


class MeterlensError(Exception):
    """A job cannot run on the input it was given."""


class NoClosingRowsError(MeterlensError):
    """No workbook contains a dated closing reading."""


class NoTrainingRows(MeterlensError):
    """The training period does not have enough rows to fit a model."""


class MissingCheckpointError(MeterlensError):
    """A stream has existing output but no checkpoint recording which input it has processed."""


class ModelNotFoundError(MeterlensError):
    """The registry, the requested version or its model file is missing."""
