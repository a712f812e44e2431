"""Versioned JSON manifests that list the Parquet folders of each table."""

import json
import math
import re
import time
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from rainledger.errors import MissingTableError
from rainledger.sources.storage import Folder

# The subset of manifest fields that Spark reads.
HISTORY_SCHEMA = "number long, operation string, committed_ms long, tables map<string, struct<folders array<string>>>"

# Within this TTL, versions newer than the cached one are guaranteed not to have been deleted.
_CACHE_TTL_SECONDS = 60


@dataclass(frozen=True)
class Table:
    """Table metadata: column types by name, partition column and data folders.

    If compaction rewrote only a folder's small files, the remaining files are listed instead of the folder.
    """

    columns: dict[str, str]
    partition_by: str | None
    folders: list[str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True)
class Version:
    """A snapshot of all tables after a commit. Version 0 has no tables and no manifest.

    ``stream_batches`` holds the last committed batch ID of each stream. Versions before
    ``oldest_kept`` have expired.
    """

    number: int = 0
    operation: str = ""
    committed_ms: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    stream_batches: dict[str, int] = field(default_factory=dict)
    oldest_kept: int = 1

    def table(self, name: str) -> Table:
        """Return the named table, raising ``MissingTableError`` if it does not exist."""
        if name not in self.tables:
            raise MissingTableError(
                f"there is no table {name} among {sorted(self.tables)}"
            )
        return self.tables[name]


class ManifestStore:
    """A folder with one manifest per version. Manifests of expired versions may be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._newest_seen = Version()
        self._checked_at = -math.inf

    def latest(self) -> Version:
        """Return the latest version. While the cache is fresh, exponential search avoids a folder listing."""
        latest_version = self._newest_seen
        start_time = time.monotonic()
        number, step = latest_version.number, 1
        if (
            start_time - self._checked_at > _CACHE_TTL_SECONDS
            or not self._folder.exists(_file_name(number))
        ):
            number = max(
                filter(None, map(version_number, self._folder.names())), default=0
            )
        while step:
            if self._folder.exists(_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > latest_version.number:
            latest_version = self._newest_seen = self.load(number)
        self._checked_at = start_time
        return latest_version

    def load(self, number: int) -> Version:
        """Load a version from its manifest, even if it has expired."""
        manifest = json.loads(self._folder.read_text(_file_name(number)))
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return Version(**{**manifest, "tables": tables})

    def add(self, version: Version) -> bool:
        """Write a version's manifest. Return False if another job already committed that version number."""
        created = self._folder.create_text(
            _file_name(version.number), json.dumps(asdict(version))
        )
        if created:
            self._newest_seen = version
        return created

    def kept_paths(self) -> list[str]:
        """Return the manifest paths of all retained versions."""
        latest = self.latest()
        return [
            f"{self._folder.path}/{_file_name(number)}"
            for number in range(latest.oldest_kept, latest.number + 1)
        ]


def version_number(file_name: str) -> int | None:
    """Parse the version number from a manifest file name. Return None for other files, such as temp files."""
    return (
        int(file_name.removesuffix(".json"))
        if re.fullmatch(r"[0-9]+\.json", file_name)
        else None
    )


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
