"""Job exceptions. None of them leaves a table partially written."""


class JobError(RuntimeError):
    """Base class for the errors that this package raises explicitly."""


class EmptyBatchError(JobError):
    """An ingest had no rows to append, which indicates a broken source or request."""


class SchemaMismatchError(JobError):
    """A DataFrame's columns or types do not match the target table's schema."""


class ConcurrentChangeError(JobError):
    """Another job committed to the same table first. It is safe to retry the job."""


class VerificationError(JobError):
    """A rewritten table does not contain the same rows as its source."""


class MissingVersionError(JobError):
    """The requested lake version was never committed, or has expired and its files may have been deleted."""


class MissingTableError(JobError):
    """The table does not exist in the lake, for example because setup was never run."""


class TableInUseError(JobError):
    """An import requires a new table, but the target is already in use."""


class SchemaInUseError(JobError):
    """The catalog schema belongs to another lake, or the lake is already registered under other names."""


class RecoveryDrillError(JobError):
    """A job completed without triggering the injected failure, so its recovery was not tested."""


class FailedPullsError(JobError):
    """Some pulls failed and produced no records, although the others were ingested."""


class DriftError(JobError):
    """The stored station counts differ from a full recompute."""


class LostCheckpointError(JobError):
    """A stream's table exists without its checkpoint. Continuing would skip or reprocess files."""
