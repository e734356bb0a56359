"""Versioned output tables with atomic commits, so a failed job never exposes a partial write.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, each write
goes to a new folder, and a small version manifest, committed last, lists the folders to read::

    <table>/data/<id>/[<column>=<value>/]part-*.parquet
    <table>/versions/0000000007.json

Readers use only the latest manifest. Files are immutable, so a job can read the table that it
overwrites. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from carestrata.session import run_concurrently
from carestrata.settings import DEFAULT_TABLE_FORMAT, TABLE_FORMAT
from carestrata.sources.files import Folder
from carestrata.sources.workspace import new_work_path

log = logging.getLogger(__name__)

# Spark's folder name for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REPLACE = "replace"
_APPEND = "append"
_REWRITE = "rewrite"

# Data folders created by this run. Cleanup never deletes any others.
_created_folders: set[str] = set()

Partitions = Collection[str | None]
CommitMarkers = Mapping[str, int]


def quoted(name: str) -> str:
    """Backtick-quote a column name so that special characters are safe to select."""
    return "`" + name.replace("`", "``") + "`"


def _parse_partition(folder: str) -> str | None:
    """Parse a folder's partition value. An unpartitioned table counts as one null partition."""
    key, _, value = folder.rpartition("=")
    return None if not key or value == NULL_PARTITION else unquote(value)


def _new_folder() -> str:
    write_dir = f"data/{uuid4()}"
    _created_folders.add(write_dir)
    return write_dir


@dataclass(frozen=True)
class Version:
    """A snapshot of a table's metadata.

    ``marks`` holds each writer's latest commit marker. ``replaced_at`` is the version of the last
    full overwrite, and ``changed_at`` maps each partition folder to the version that last changed it.
    """

    number: int = 0
    file_format: str | None = None
    partition_by: str | None = None
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    last_write: list[str] = field(default_factory=list)
    replaced_at: int = 0
    changed_at: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned table at a path, optionally partitioned by one column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = partition_by
        self._folder = Folder(spark, self.path)
        self._newest = Version()

    @classmethod
    def scratch(
        cls, spark: SparkSession, name: str, partition_by: str | None = None
    ) -> "Table":
        """Return a new table in the shared work folder."""
        return cls(spark, new_work_path(spark, name), partition_by)

    @property
    def partition_by(self) -> str | None:
        return self._partition_by or self.version().partition_by

    @property
    def partition_name(self) -> Column:
        """A row's partition value, in the string form used by ``partitions`` arguments."""
        return (col(self.partition_by) if self.partition_by else lit(None)).cast(
            "string"
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.version().schema)

    def version(self) -> Version:
        """Return the latest version. Version 0 means that nothing has been committed yet."""
        number, step = self._newest.number, 1
        # Version numbers are contiguous, so an exponential search avoids listing them all.
        while step:
            exists = self._folder.exists(self._version_file(number + step))
            number, step = (number + step, 2 * step) if exists else (number, step // 2)
        if number > self._newest.number:
            self._newest = Version(
                **json.loads(self._folder.read_text(self._version_file(number)))
            )
        return self._newest

    def has_reached(self, marks: CommitMarkers) -> bool:
        """Return whether the table has reached or passed all of these commit markers."""
        committed = self.version().marks
        return bool(marks) and all(
            name in committed and committed[name] >= marks[name] for name in marks
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def is_empty(self) -> bool:
        return not self.version().folders

    def create(self, schema: StructType) -> None:
        """Create an empty, readable table if it does not already exist."""
        if not self.exists():
            self._publish(
                Version(1, self._file_format(), self.partition_by, schema.jsonValue())
            )

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later writes don't affect the result."""
        current = self.version()
        if not current.number:
            raise FileNotFoundError(f"no finished table at {self.path}")
        folders = [
            f
            for f in current.folders
            if partitions is None or _parse_partition(f) in partitions
        ]
        return self._load(
            folders, StructType.fromJson(current.schema), current.file_format
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows of the last ``append`` or ``replace``, even after compaction."""
        current = self.version()
        return self._load(current.last_write, self.schema, current.file_format)

    def partitions_of(self, rows: DataFrame) -> set[str | None]:
        """Return the distinct partition values in ``rows``."""
        return {
            name for (name,) in rows.select(self.partition_name).distinct().collect()
        }

    def partitions_changed_since(self, version: int) -> set[str | None]:
        """Return the partitions modified after the given version."""
        changed_at = self.version().changed_at
        return {
            _parse_partition(name)
            for name, number in changed_at.items()
            if number > version
        }

    def replace(self, rows: DataFrame, **options) -> int:
        """Overwrite all rows and the schema."""
        return self._commit(rows, [], _REPLACE, **options)

    def append(self, rows: DataFrame, **options) -> int:
        """Append rows, merging schemas. Columns missing from either side read as null."""
        return self._commit(rows, self.version().folders, _APPEND, **options)

    def replace_partitions(
        self, rows: DataFrame, partitions: Partitions, **options
    ) -> int:
        """Atomically truncate ``partitions`` and append ``rows``, which may be in any partition."""
        retained = [
            f for f in self.version().folders if _parse_partition(f) not in partitions
        ]
        return self._commit(rows, retained, _REWRITE, **options)

    def rewrite_partitions(
        self,
        get_rows: Callable[[str | None], DataFrame],
        partitions: Partitions,
        verify: Callable[[DataFrame], None],
    ) -> None:
        """Atomically rewrite existing partitions, with one file per task of ``get_rows``.

        Each partition is written directly to its folder, which avoids the per-task sort of a
        partitioned write. ``verify`` can reject the new files by raising.
        """
        current = self.version()
        column = self.partition_by
        write_dir = _new_folder()
        dir_names = {
            _parse_partition(folder): folder.rpartition("/")[2]
            for folder in current.folders
        }

        def write_partition(partition: str | None) -> str:
            rows, folder = get_rows(partition), write_dir
            if column:
                rows = rows.drop(column)
                folder = f"{write_dir}/{dir_names[partition]}"
            rows.write.save(f"{self.path}/{folder}", format=current.file_format)
            return folder

        parallelism = self.spark.sparkContext.defaultParallelism
        added = run_concurrently(
            self.spark, write_partition, partitions, at_once=parallelism
        )
        verify(self._load(added, self.schema, current.file_format))
        retained = [f for f in current.folders if _parse_partition(f) not in partitions]
        self._publish(
            self._successor(current, self.schema, retained, added, _REWRITE, {})
        )

    def discard_superseded(self, everything: bool = False) -> list[str]:
        """Delete the folders written by this run that the table no longer references.

        Returns the unreferenced folders from other runs, which are left to the storage administrator.
        """
        active = set() if everything else set(self.version().folders)
        skipped = []
        for write_dir in (f"data/{name}" for name in self._folder.names("data")):
            subdirs = {
                f"{write_dir}/{name}"
                for name in self._folder.names(write_dir)
                if "=" in name
            }
            for folder in sorted(
                subdirs - active if subdirs & active else {write_dir} - active
            ):
                if write_dir in _created_folders:
                    self._folder.remove(folder)
                else:
                    skipped.append(f"{self.path}/{folder}")
        return skipped

    def _commit(
        self,
        rows: DataFrame,
        retained: list[str],
        mode: str,
        marks: CommitMarkers | None = None,
        arranged: bool = False,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Commit ``rows`` with the ``retained`` folders and return the number of rows written.

        A write whose ``marks`` are already committed is a retry and is skipped. Unless ``arranged``
        is set, rows are rebalanced so that each partition gets few files and a large one is still
        written by many tasks. ``verify`` receives the data read back from the new files and can
        abort the commit by raising.
        """
        current = self.version()
        marks = marks or {}
        column = self.partition_by
        if self.has_reached(marks):
            return 0
        file_format = self._file_format()
        schema = (
            _merge_schema(current, rows.schema, column) if retained else rows.schema
        )
        if column and not arranged:
            rows = rows.hint("rebalance", column)

        write_dir, metrics = _new_folder(), Observation()
        observed_df = rows.observe(metrics, count("*").alias("rows"))
        observed_df.write.save(
            f"{self.path}/{write_dir}", format=file_format, partitionBy=column
        )
        row_count = metrics.get["rows"]
        if column:
            added = [f"{write_dir}/{name}" for name in self._folder.names(write_dir)]
        else:
            added = [write_dir] if row_count else []
        if verify:
            verify(self._load(added, schema, file_format))

        new_version = self._successor(current, schema, retained, added, mode, marks)
        self._publish(new_version)
        log.info(
            "wrote %d rows to %s (version %d)", row_count, self.path, new_version.number
        )
        return row_count

    def _successor(
        self,
        current: Version,
        schema: StructType,
        retained: list[str],
        added: list[str],
        mode: str,
        marks: CommitMarkers,
    ) -> Version:
        column = self.partition_by
        number = current.number + 1
        changed_folders = set(current.folders) ^ set(retained + added)
        changed_names = (
            folder.rpartition("/")[2] if column else "" for folder in changed_folders
        )
        return Version(
            number=number,
            file_format=self._file_format(),
            partition_by=column,
            schema=schema.jsonValue(),
            folders=retained + added,
            marks={**current.marks, **marks},
            last_write=current.last_write if mode == _REWRITE else added,
            replaced_at=number if mode == _REPLACE else current.replaced_at,
            changed_at=current.changed_at | dict.fromkeys(changed_names, number),
        )

    def _publish(self, version: Version) -> None:
        self._folder.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self._newest = version

    def _file_format(self) -> str:
        return self.version().file_format or self.spark.conf.get(
            TABLE_FORMAT, DEFAULT_TABLE_FORMAT
        )

    def _load(
        self, folders: list[str], schema: StructType, file_format: str
    ) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{self.path}/{folder}" for folder in folders]
        # These options enable partition discovery across multiple write folders.
        options = {
            "basePath": f"{self.path}/data",
            "ignoreInvalidPartitionPaths": "true",
        }
        df = self.spark.read.load(paths, file_format, schema, **options)
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    @staticmethod
    def _version_file(number: int) -> str:
        return f"versions/{number:010d}.json"


def _merge_schema(
    current: Version, incoming: StructType, partition_by: str | None
) -> StructType:
    """Append new columns to the stored schema. Raise if a type or the partitioning differs."""
    if partition_by != current.partition_by:
        raise ValueError(
            f"the table is partitioned by {current.partition_by}, not by {partition_by}"
        )
    fields = {
        existing.name.lower(): existing
        for existing in StructType.fromJson(current.schema)
    }
    for new_field in incoming:
        stored_type = fields.setdefault(
            new_field.name.lower(), new_field
        ).dataType.simpleString()
        if stored_type != new_field.dataType.simpleString():
            raise ValueError(f"column {new_field.name} is stored as {stored_type}")
    return StructType(list(fields.values()))


def stored(rows: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write rows to a new table in the work folder and read them back."""
    table = Table.scratch(rows.sparkSession, name, partition_by)
    table.replace(rows)
    return table.read()
