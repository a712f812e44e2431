"""Inject a failure between a job's write and its commit to test recovery on real data."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from rainledger.errors import RecoveryDrillError
from rainledger.sources.lake import Lake, Table


class _InjectedFailure(Exception):
    """Raised to abort the job under test."""


class _FaultInjectingLake(Lake):
    def __init__(self, lake: Lake, table: str, writes: int):
        super().__init__(lake.spark, lake.root, lake.target_file_bytes, lake.clock)
        self._table = table
        self._writes_left = writes

    def write_folders(self, name: str, table: Table, df: DataFrame) -> list[str]:
        folders = super().write_folders(name, table, df)
        if name == self._table:
            self._writes_left -= 1
            if not self._writes_left:
                raise _InjectedFailure(f"stopped after writing to {name}")
        return folders


@contextmanager
def stopping_after_write(lake: Lake, table: str, writes: int = 1) -> Iterator[Lake]:
    """Yield a view of the lake that aborts the ``with`` block after the given number of writes to a table.

    The last write's rows are in storage at that point, but no later step has run. Raises
    ``RecoveryDrillError`` if the block completes with fewer writes, since no failure was injected.
    """
    try:
        yield _FaultInjectingLake(lake, table, writes)
    except _InjectedFailure:
        return
    raise RecoveryDrillError(
        f"the job was never stopped, because it wrote to {table} fewer than {writes} times"
    )
