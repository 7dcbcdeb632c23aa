"""Versioned Parquet tables with atomic commits.

Spark writes rows to a new directory. The write is then committed by creating a numbered manifest
that lists the table's directories::

    <table>/data/<id>/part-*.parquet
    <table>/_versions/0000000007.json

Readers never see a partial write, even after a failure. This enables resumable promotions,
exactly-once streaming writes, and truncating staging while new leads are still arriving.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stagelift.errors import ConcurrentModificationError, UnsupportedRewriteError
from stagelift.sources.files import Location
from stagelift.sources.tables import Snapshot, Table

_DATA_DIR = "data"
_VERSIONS_DIR = "_versions"
_SOURCE = "source files"


def _is_owned_dir(folder: str) -> bool:
    """Return whether the directory was written by the table rather than being a clone source."""
    return folder.startswith(f"{_DATA_DIR}/")


def _hash_input_files(rows: DataFrame) -> str:
    return hashlib.sha256("\n".join(sorted(rows.inputFiles())).encode()).hexdigest()


def _parse_partition(folder: str) -> str | None:
    """Return ``name=value`` for a table-owned partition directory, otherwise None."""
    name = folder.rpartition("/")[2]
    return name if _is_owned_dir(folder) and "=" in name else None


@dataclass(frozen=True)
class Version:
    """The manifest of a committed table version."""

    identity: str
    number: int
    schema: dict
    folders: list[str]
    notes: dict[str, Any]

    def partition_folders(self, partitions: Collection[str]) -> list[str]:
        """Return the directories of the given ``name=value`` partitions."""
        return [
            folder for folder in self.folders if _parse_partition(folder) in partitions
        ]


@dataclass(frozen=True)
class ProgressMarker:
    """A writer's progress, committed atomically with its rows.

    The commit fails unless the stored value still equals ``previous`` (compare-and-swap), so two
    instances of a job cannot commit the same work.
    """

    writer: str
    value: Any
    previous: Any = None


class VersionedTable(Table):
    """A path-based versioned table, initialized by :meth:`create` or :meth:`clone`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.location = Location(spark, path)
        self._seen: Version | None = None

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, schema: StructType
    ) -> VersionedTable:
        """Create an empty table."""
        return cls(spark, path)._start(schema, [], {})

    @classmethod
    def clone(cls, spark: SparkSession, path: str, source_path: str) -> VersionedTable:
        """Create a writable shallow clone of plain Parquet data.

        The clone reads the source files until a rewrite supersedes them, and never modifies them.
        Rewrites are rejected if the source's file listing changes in the meantime.
        """
        source_df = spark.read.parquet(source_path)
        folders = [Location(spark, source_path).absolute()]
        return cls(spark, path)._start(
            source_df.schema, folders, {_SOURCE: _hash_input_files(source_df)}
        )

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, path: str, schema: StructType
    ) -> VersionedTable:
        table = cls(spark, path)
        return table if table.exists() else cls.create(spark, path, schema)

    def exists(self) -> bool:
        return self._version_file(0).exists()

    @property
    def schema(self) -> StructType:
        return StructType.fromJson((self._seen or self.version()).schema)

    @property
    def identity(self) -> str:
        """The table's unique ID, independent of how its path is written."""
        return (self._seen or self.version()).identity

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version, or the latest by default."""
        if version_number is None:
            self._seen = latest_version = self.version(self._newest_number())
            return latest_version
        cached_version = self._seen
        if cached_version and cached_version.number == version_number:
            return cached_version
        return Version(**json.loads(self._version_file(version_number).read_text()))

    def note(self, writer: str) -> Any:
        """Return the last progress value committed by ``writer``, or None."""
        return self.version().notes.get(writer)

    def snapshot(self, version_number: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, or of the latest by default."""
        version = self.version(version_number)
        return Snapshot(self.read_folders(version.folders), version.number)

    def count(self) -> int:
        folders = self.version().folders
        return self.read_folders(folders).count() if folders else 0

    def append(self, rows: DataFrame, note: ProgressMarker | None = None) -> None:
        self.publish(add=[self.write_folder(rows)], note=note)

    def replace(
        self, snapshot: Snapshot, rows: DataFrame, note: ProgressMarker | None = None
    ) -> None:
        old_folders = self.version(snapshot.version).folders
        self.publish(add=[self.write_folder(rows)], retire=old_folders, note=note)

    def truncate(
        self, snapshot: Snapshot | None = None, note: ProgressMarker | None = None
    ) -> None:
        version = self.version(snapshot.version if snapshot else None)
        self.publish(retire=version.folders, note=note)

    def require_rewritable(self) -> None:
        version = self.version()
        source_paths = [
            folder for folder in version.folders if not _is_owned_dir(folder)
        ]
        expected_hash = version.notes.get(_SOURCE)
        if (
            source_paths
            and expected_hash
            and expected_hash != _hash_input_files(self.read_folders(source_paths))
        ):
            raise ConcurrentModificationError(
                f"Files came or went in {source_paths[0]}. Clone it anew for {self.name}"
            )

    def write_folder(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new directory that is invisible to readers until committed."""
        folder = self._new_folder()
        self._fitted(rows).write.parquet(str(self.location / folder))
        return folder

    def write_partitions(
        self, rows: DataFrame, partition_column: str, partition_expr: Column
    ) -> list[str]:
        """Write one uncommitted ``name=value`` directory per partition value.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        parent = self._new_folder()
        partitioned_df = (
            self._fitted(rows)
            .withColumn(partition_column, partition_expr)
            .hint("rebalance", partition_column)
        )
        partitioned_df.write.partitionBy(partition_column).parquet(
            str(self.location / parent)
        )
        children = (self.location / parent).children()
        return [
            f"{parent}/{child}"
            for child in children
            if child.startswith(f"{partition_column}=")
        ]

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        owned_paths = [
            str(self.location / folder) for folder in folders if _is_owned_dir(folder)
        ]
        source_paths = [folder for folder in folders if not _is_owned_dir(folder)]
        if owned_paths and source_paths:
            # A clone source may be partitioned, so it cannot share a scan with flat directories.
            return reader.parquet(*owned_paths).unionByName(
                reader.parquet(*source_paths)
            )
        return reader.parquet(*owned_paths, *source_paths)

    def publish(
        self,
        add: Sequence[str] = (),
        retire: Sequence[str] = (),
        note: ProgressMarker | None = None,
        only_after: Version | None = None,
    ) -> None:
        """Atomically commit directory additions and removals, preserving concurrent appends."""
        removed_folders = set(retire)
        if not all(map(_is_owned_dir, removed_folders)):
            self.require_rewritable()
        while True:
            current = self.version()
            if not removed_folders.issubset(current.folders) or only_after not in (
                None,
                current,
            ):
                raise ConcurrentModificationError(
                    f"{self.name} was rewritten since it was read"
                )
            if note and current.notes.get(note.writer) != note.previous:
                raise ConcurrentModificationError(
                    f"Another run of '{note.writer}' has written to {self.name}"
                )
            folders = [
                *(
                    folder
                    for folder in current.folders
                    if folder not in removed_folders
                ),
                *add,
            ]
            if (
                len(
                    {
                        _parse_partition(folder) is None
                        for folder in (*current.folders, *add)
                    }
                )
                > 1
            ):
                raise UnsupportedRewriteError(
                    f"{self.name} must be written by partition always or never"
                )
            notes = (
                {**current.notes, note.writer: note.value} if note else current.notes
            )
            next_version = replace(
                current, number=current.number + 1, folders=folders, notes=notes
            )
            if self._store(next_version):
                return

    def publish_partitions(self, base_version: Version, folders: Sequence[str]) -> None:
        """Overwrite the matching partitions with ``folders``. ``base_version`` must be current."""
        old_folders = base_version.partition_folders(
            {_parse_partition(folder) for folder in folders}
        )
        self.publish(folders, old_folders, only_after=base_version)

    def unused_folders(self) -> list[str]:
        """List directories not in the latest version. Delete them only when no job is running."""
        active_folders = set(self.version().folders)
        data_dir = self.location / _DATA_DIR
        parents = {
            folder.rpartition("/")[0]
            for folder in active_folders
            if _parse_partition(folder)
        }
        all_folders = (
            {f"{_DATA_DIR}/{name}" for name in data_dir.children()}
            if data_dir.exists()
            else set()
        )
        for parent in parents:
            all_folders |= {
                f"{parent}/{name}"
                for name in (self.location / parent).children()
                if "=" in name
            }
        return [
            str(self.location / folder)
            for folder in sorted(all_folders - active_folders - parents)
        ]

    def _newest_number(self) -> int:
        """Find the latest version number. Numbers are contiguous, so binary search avoids a listing."""
        low = self._seen.number if self._seen else 0
        stride = 1
        while self._version_file(low + stride).exists():
            low, stride = low + stride, stride * 2
        while stride := stride // 2:
            if self._version_file(low + stride).exists():
                low += stride
        return low

    def _start(
        self, schema: StructType, folders: list[str], notes: dict
    ) -> VersionedTable:
        if self.location.exists() and set(self.location.children()) - {
            _DATA_DIR,
            _VERSIONS_DIR,
        }:
            raise FileExistsError(
                f"{self.name} holds other files, which a table there would hide"
            )
        initial_version = Version(
            uuid.uuid4().hex, 0, schema.toNullable().jsonValue(), folders, notes
        )
        if not self._store(initial_version):
            raise FileExistsError(f"There is already a table at {self.name}")
        return self

    def _store(self, version: Version) -> bool:
        committed = self._version_file(version.number).create_once(
            json.dumps(asdict(version))
        )
        if committed:
            self._seen = version
        return committed

    def _version_file(self, version_number: int) -> Location:
        return self.location / f"{_VERSIONS_DIR}/{version_number:010d}.json"

    @staticmethod
    def _new_folder() -> str:
        return f"{_DATA_DIR}/{uuid.uuid4().hex}"
