"""Error types raised by the library."""


class InvalidMetricError(ValueError):
    """A report names a metric that does not exist."""


class RawStageError(ValueError):
    """A processed-stage read was asked for a raw landing stage."""


class EmptyStageError(ValueError):
    """A stage has never been written, so it has no rows and no schema."""
