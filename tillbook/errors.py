"""Exceptions for job failures caused by the data rather than the code or the cluster."""


class DataError(RuntimeError):
    """A job aborted because of a data problem and left the published tables unchanged."""


class SchemaDriftError(DataError):
    """A table's column names or types do not match its declared schema."""


class DataTestError(DataError):
    """Data tests failed in strict mode. Their results and violations have been written."""


class BackdatedRunError(DataError):
    """A build's run time precedes the previous build's, so versions would end before they start."""
