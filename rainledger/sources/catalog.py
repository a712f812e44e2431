"""Expose a lake's published tables as Spark catalog views, so any session can query them by name.

Views reference only the latest version's directories, so they never return replaced or unpublished rows.
The registration is persisted in the lake, and every job that publishes to it refreshes the views.
"""

import hashlib
import json
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from rainledger.errors import SchemaInUseError
from rainledger.sources.manifest import Table, Version
from rainledger.sources.storage import Folder

_REGISTRATION_FILE = "_catalog.json"
# Serialize refreshes within an application, so an older version never overwrites a newer one.
_REFRESH_LOCK = threading.Lock()


class CatalogRegistration:
    """Manages the optional registration of a lake's tables under a catalog schema."""

    def __init__(
        self, spark: SparkSession, root: str, get_latest_version: Callable[[], Version]
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._latest = get_latest_version

    def create(self, schema: str, table_groups: Sequence[Sequence[str]]) -> None:
        """Register tables under a schema. Tables in the same group always switch versions atomically."""
        registration = json.dumps({"schema": schema, "groups": table_groups})
        self._claim(schema)
        if (
            not self._folder.create_text(_REGISTRATION_FILE, registration)
            and self._folder.read_text(_REGISTRATION_FILE) != registration
        ):
            raise SchemaInUseError(
                f"{self._folder.path} is already registered as {self._folder.read_text(_REGISTRATION_FILE)}"
            )
        self.refresh()

    def refresh(self) -> None:
        """Create missing views and update stale ones. No-op if the lake is not registered."""
        if not self._folder.exists(_REGISTRATION_FILE):
            return
        registration = json.loads(self._folder.read_text(_REGISTRATION_FILE))
        with _REFRESH_LOCK:
            self._claim(registration["schema"])
            version = self._latest()
            for table_names in registration["groups"]:
                self._show(
                    _quote_identifier(registration["schema"]),
                    {name: version.table(name) for name in table_names},
                )

    def _claim(self, schema: str) -> None:
        # Dropping a schema deletes its location, so give it a dedicated empty directory.
        owner_comment = f"Published tables of {self._folder.path}"
        location = _quote_literal(f"{self._folder.path}/_catalog")
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} COMMENT {_quote_literal(owner_comment)} LOCATION {location}"
        )
        if (
            self._spark.catalog.getDatabase(_quote_identifier(schema)).description
            != owner_comment
        ):
            raise SchemaInUseError(f"the catalog has another schema named {schema}")

    def _show(self, schema: str, tables: dict[str, Table]) -> None:
        queries = {name: self._select(name, table) for name, table in tables.items()}
        if len(tables) > 1:
            # Union the group into one view with a struct column per table. Spark scans only the queried branch.
            union_view = f"{schema}.{_quote_identifier('_and_'.join(tables))}"
            branches = []
            for name, query in queries.items():
                columns = ", ".join(
                    f"{'struct(*)' if other == name else 'NULL'} AS `{other}`"
                    for other in tables
                )
                branches.append(
                    f"SELECT {_quote_literal(name)} AS _table, {columns} FROM ({query})"
                )
            self._define(union_view, " UNION ALL ".join(branches))
            queries = {
                name: f"SELECT `{name}`.* FROM {union_view} WHERE _table = {_quote_literal(name)}"
                for name in tables
            }
        for name, query in queries.items():
            self._define(f"{schema}.{_quote_identifier(name)}", query)

    def _select(self, name: str, table: Table) -> str:
        if not table.folders:
            return f"SELECT inline(CAST(array() AS array<struct<{table.ddl}>>))"
        base_path = f"{self._folder.path}/{name}"
        columns = ", ".join(
            f"CAST(`{column}` AS {data_type}) AS `{column}`"
            for column, data_type in table.columns.items()
        )
        path_glob = _quote_identifier(f"{base_path}/{{{','.join(table.folders)}}}")
        return f"SELECT {columns} FROM parquet.{path_glob} WITH (basePath = {_quote_literal(base_path)})"

    def _define(self, view: str, query: str) -> None:
        # Use ALTER VIEW, since CREATE OR REPLACE briefly drops the view.
        digest = hashlib.sha256(query.encode()).hexdigest()
        if not self._spark.catalog.tableExists(view):
            self._spark.sql(
                f"CREATE VIEW {view} TBLPROPERTIES (digest = '{digest}') AS {query}"
            )
        elif (
            self._spark.sql(f"SHOW TBLPROPERTIES {view} (digest)").first()["value"]
            != digest
        ):
            self._spark.sql(f"ALTER VIEW {view} AS {query}")
            self._spark.sql(
                f"ALTER VIEW {view} SET TBLPROPERTIES (digest = '{digest}')"
            )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
