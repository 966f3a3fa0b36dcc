"""Atomic publishing of Parquet tables, so readers never see a partial write.

Every write goes to a new folder `<root>/<layer>/<table>/<version>`. Once Spark finishes, a commit
marker is written and the catalog entry is pointed at the folder. As a result, a failed or rejected
write changes nothing, a job can overwrite a table it is reading, and a new session can discover
committed tables from storage alone. Concurrent writes to the same table are not supported.
"""

import json
import logging
import re
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlake.storage import catalog
from rentlake.storage.folders import Folder
from rentlake.storage.schema_rules import SchemaRule, conform_to_schema
from rentlake.storage.scratch import application_folder, new_folder

LAYERS = ("bronze", "silver", "gold")
ROOT_SETTING = "spark.rentlake.root"

_PUBLISH_MARKER_FILE = "_published.json"
_VERSION_FOLDER_PATTERN = re.compile(r"[0-9]{10}-[0-9a-f]{8}")
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A table's identifier and schema evolution rule. `partition_by` names an integer or date column."""

    layer: str
    name: str
    schema_rule: SchemaRule = SchemaRule.REPLACE
    partition_by: str | None = None


@dataclass(frozen=True)
class Version:
    """A committed table version: its folder, schema, partition folders and commit metadata (`notes`)."""

    folder: str
    schema_json: dict[str, Any]
    partition_by: str | None
    partitions: dict[str, str]
    notes: dict[str, Any]

    @property
    def schema(self) -> StructType:
        """The Spark schema of this version."""
        return StructType.fromJson(self.schema_json)

    def can_follow(self, previous: "Version | None") -> bool:
        """Return whether the catalog entry for `previous` can be reused by only setting new locations."""
        return (
            previous is not None
            and previous.schema.simpleString() == self.schema.simpleString()
            and previous.partition_by == self.partition_by
            and previous.partitions.keys() <= self.partitions.keys()
        )


class Lakehouse:
    """Versioned tables under one storage root, registered as `<prefix><layer>.<name>`."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self._root_folder = Folder(spark, root)
        self.root = self._root_folder.location
        self.prefix = prefix

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Lakehouse":
        """Return the lakehouse at `spark.rentlake.root`, defaulting to one in the application's scratch folder."""
        return cls(
            spark,
            spark.conf.get(ROOT_SETTING, None) or f"{application_folder(spark)}/lake",
        )

    @classmethod
    def new(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the scratch folder, with a unique schema prefix."""
        return cls(
            spark, new_folder(spark, "lake"), prefix=f"lake_{uuid.uuid4().hex[:8]}_"
        )

    def name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.prefix}{table.layer}.{table.name}"

    def location(self, table: Table, version: Version | None = None) -> str:
        """Return the path of the table, or of the given version."""
        table_path = f"{self.root}/{table.layer}/{table.name}"
        return f"{table_path}/{version.folder}" if version else table_path

    def create_schemas(self, *layers: str) -> None:
        """Create any missing catalog schemas for the given layers (default: bronze, silver and gold)."""
        for layer in layers or LAYERS:
            catalog.create_schema(
                self.spark, self.prefix + layer, f"{self.root}/{layer}"
            )

    def tables(self) -> list[Table]:
        """List the tables under the root that have a committed version. Only layer and name are populated."""
        root = self._root_folder
        candidates = (
            Table(layer, name)
            for layer in root.names()
            for name in (root / layer).names()
        )
        return list(filter(self.current, candidates))

    def current(self, table: Table) -> Version | None:
        """Return the table's latest committed version, if any."""
        for folder in reversed(self._version_folders(table)):
            if version := self._version(table, folder):
                return version
        return None

    def notes(self, table: Table) -> dict[str, Any]:
        """Return the current version's commit metadata, or an empty dict if the table doesn't exist."""
        version = self.current(table)
        return version.notes if version else {}

    def read(self, table: Table) -> DataFrame:
        """Read the table's current version.

        If the catalog entry belongs to this root, read by name and repair the entry if it is stale.
        Otherwise read by path, so that a read never overwrites another root's catalog entry.
        """
        version = self._published(table)
        catalog_path = catalog.get_table_location(self.spark, self.name(table))
        path_variants = (
            [
                Folder(self.spark, path).location
                for path in {catalog_path, unquote(catalog_path)}
            ]
            if catalog_path
            else []
        )
        if any(
            f"{location}/".startswith(f"{self.location(table)}/")
            for location in path_variants
        ):
            return self._show(table, version)
        return self._read_by_path(
            replace(table, partition_by=version.partition_by), version
        )

    def register(self, table: Table) -> DataFrame:
        """Point the catalog entry at the current version under this root, as a write does, and return the table."""
        return self._show(table, self._published(table))

    def create(self, table: Table, schema: StructType, **metadata: Any) -> Version:
        """Commit a new, empty version of the table. A stream can append to its folder."""
        version = Version(
            self._next_folder(table),
            schema.jsonValue(),
            table.partition_by,
            {},
            metadata,
        )
        self._finish(table, version)
        return version

    def publish(self, table: Table, rows: DataFrame, **metadata: Any) -> DataFrame:
        """Overwrite the table, enforcing its schema rule, and return the published table.

        `metadata` is committed atomically with the data, so it can be used to track progress.
        """
        if current_version := self.current(table):
            rows = conform_to_schema(
                rows, current_version.schema, table.schema_rule, self.name(table)
            )
        return self._write(table, rows, {}, metadata)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        emptying: Collection[object] = (),
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite or add the partitions present in `rows`, leaving other partitions' files untouched.

        Partitions in `emptying` are truncated even if `rows` has no data for them. New columns require the
        MERGE rule and are null in the untouched partitions.
        """
        if table.partition_by is None:
            raise ValueError(f"{self.name(table)} is not partitioned")
        current_version = self.current(table)
        if current_version is None:
            return self._write(table, rows, {}, metadata)
        if current_version.partition_by != table.partition_by:
            raise ValueError(
                f"{self.name(table)} was published by another job, not by {table.partition_by}"
            )
        rule = (
            SchemaRule.MERGE
            if table.schema_rule is SchemaRule.MERGE
            else SchemaRule.STRICT
        )
        truncated = set(map(str, emptying))
        retained = {
            value: folder
            for value, folder in current_version.partitions.items()
            if value not in truncated
        }
        return self._write(
            table,
            conform_to_schema(rows, current_version.schema, rule, self.name(table)),
            retained,
            current_version.notes | metadata,
        )

    def superseded(self, table: Table) -> list[str]:
        """List older folders the current version doesn't reference, for a retention job to delete once readers finish."""
        version = self.current(table)
        if version is None:
            return []
        older_folders = {
            name for name in self._version_folders(table) if name < version.folder
        }
        return [
            f"{self.location(table)}/{name}"
            for name in sorted(older_folders - set(version.partitions.values()))
        ]

    def _published(self, table: Table) -> Version:
        version = self.current(table)
        if version is None:
            raise LookupError(
                f"{self.name(table)} has not been published below {self.root}"
            )
        return version

    def _read_by_path(self, table: Table, version: Version) -> DataFrame:
        locations = self._partition_locations(table, version)

        def read_folder(folder: str) -> DataFrame:
            reader = self.spark.read.schema(version.schema)
            base_path = f"{self.location(table)}/{folder}"
            paths = [
                locations[value]
                for value, version_folder in version.partitions.items()
                if version_folder == folder
            ]
            return (
                reader.option("basePath", base_path).parquet(*paths)
                if paths
                else reader.parquet(base_path)
            )

        return reduce(
            DataFrame.union,
            map(
                read_folder, sorted({*version.partitions.values()} or {version.folder})
            ),
        )

    def _folder(self, table: Table) -> Folder:
        return self._root_folder / table.layer / table.name

    def _version_folders(self, table: Table) -> list[str]:
        return [
            name
            for name in self._folder(table).names()
            if _VERSION_FOLDER_PATTERN.fullmatch(name)
        ]

    def _version(self, table: Table, folder: str) -> Version | None:
        marker = self._folder(table).read_text(f"{folder}/{_PUBLISH_MARKER_FILE}")
        return Version(**json.loads(marker)) if marker else None

    def _next_folder(self, table: Table) -> str:
        """Return a folder name that sorts last. The random suffix isolates it from an aborted run's zombie tasks."""
        version_numbers = [
            int(name.partition("-")[0]) for name in self._version_folders(table)
        ]
        return f"{max(version_numbers, default=0) + 1:010d}-{uuid.uuid4().hex[:8]}"

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        retained_partitions: dict[str, str],
        metadata: dict[str, Any],
    ) -> DataFrame:
        folder = self._next_folder(table)
        partition_col = table.partition_by
        target = self._folder(table) / folder
        if partition_col is None:
            rows.write.parquet(target.location)
            written_partitions = {}
        else:
            non_null_value = F.coalesce(
                F.col(partition_col),
                F.raise_error(f"Partition column {partition_col} is null"),
            )
            rows.withColumn(partition_col, non_null_value).write.parquet(
                target.location, partitionBy=partition_col
            )
            written_partitions = {
                entry.partition("=")[2]: folder
                for entry in target.names()
                if entry.startswith(f"{partition_col}=")
            }
        return self._finish(
            table,
            Version(
                folder,
                rows.schema.jsonValue(),
                partition_col,
                retained_partitions | written_partitions,
                metadata,
            ),
        )

    def _finish(self, table: Table, version: Version) -> DataFrame:
        (self._folder(table) / version.folder).write_text(
            _PUBLISH_MARKER_FILE, json.dumps(asdict(version))
        )
        _log.info("Published %s at %s", self.name(table), self.location(table, version))
        return self._show(table, version)

    def _show(self, table: Table, version: Version) -> DataFrame:
        """Point the catalog entry at `version`, unless it already does, and read the table by name."""
        name = self.name(table)
        table = replace(table, partition_by=version.partition_by)
        registered_folder = (
            catalog.get_table_location(self.spark, name) or ""
        ).rpartition("/")[2]
        if registered_folder == version.folder:
            self.spark.catalog.refreshTable(name)
        elif table.partition_by:
            self._switch_partitions(
                table, self._version(table, registered_folder), version
            )
        elif version.can_follow(self._version(table, registered_folder)):
            catalog.point_table(self.spark, name, self.location(table, version))
        else:
            self._register_anew(table, version.schema, self.location(table, version))
        return self.spark.table(name)

    def _switch_partitions(
        self, table: Table, registered_version: Version | None, version: Version
    ) -> None:
        """Update partition locations. The entry points at no version until done, so it is recreated if interrupted."""
        name, old_locations = self.name(table), {}
        if version.can_follow(registered_version):
            old_locations = self._partition_locations(table, registered_version)
            catalog.point_table(self.spark, name, self.location(table))
        else:
            self._register_anew(table, version.schema, self.location(table))
        new_locations = self._partition_locations(table, version)
        catalog.point_partitions(
            self.spark, name, table.partition_by, new_locations, old_locations
        )
        catalog.point_table(self.spark, name, self.location(table, version))

    def _register_anew(self, table: Table, schema: StructType, location: str) -> None:
        self.create_schemas(table.layer)
        catalog.unregister(self.spark, self.name(table))
        catalog.register(
            self.spark, self.name(table), schema, location, table.partition_by
        )

    def _partition_locations(self, table: Table, version: Version) -> dict[str, str]:
        return {
            value: f"{self.location(table)}/{folder}/{table.partition_by}={value}"
            for value, folder in version.partitions.items()
        }
