"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old files before the new ones are committed. Instead, each
write goes to a new directory under ``data/``, and a numbered manifest under ``versions/`` then lists
the directories that make up the table. Readers see the previous version until that manifest exists.
Data is never deleted, so running queries and retried tasks keep their input; ``unused_folders`` lists
what a retention job can safely expire. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.functions.keys import quoted
from wardflow.sources.scratch import SMALL_SPLIT_OPTIONS, default_options
from wardflow.sources.storage import Location

ROWS_PER_FILE = 2_000_000
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark config defaults for partitioned writes. Values set on the session take precedence.
_WIDE_WRITE_OPTIONS = {
    **SMALL_SPLIT_OPTIONS,
    # Lets a task that writes to only a few partitions skip sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # The JVM does not JIT-compile generated methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table.

    Each entry in ``folders`` is a write directory or one of its partition directories, relative to
    ``data/``, or the URL of external data registered with ``Table.adopt``.
    """

    number: int
    schema: StructType
    partition_by: tuple[str, ...]
    folders: tuple[str, ...]


class Table:
    """A versioned table stored at a path. Writes do not repartition their input; see ``rebalance_by_partition``."""

    file_format = "parquet"
    write_options = {
        "compression": "zstd",
        "maxRecordsPerFile": ROWS_PER_FILE,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)

    def version(self, number: int | None = None) -> TableVersion | None:
        """Return the given version (the current one by default), or None if the table was never written."""
        file_name = (
            self._versions.last_match("*.json")
            if number is None
            else _version_file_name(number)
        )
        if file_name is None:
            return None
        manifest = json.loads(self._versions.child(file_name).read_text())
        schema = StructType.fromJson(manifest["schema"])
        return TableVersion(
            manifest["number"],
            schema,
            tuple(manifest["partition_by"]),
            tuple(manifest["folders"]),
        )

    def exists(self) -> bool:
        return self._versions.last_match("*.json") is not None

    def read(
        self,
        version: TableVersion | None = None,
        folders: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a version (the current one by default), optionally restricted to ``folders``."""
        version = version or self.version()
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        reader = self.spark.read.format(self.file_format).schema(version.schema)
        urls = [
            self.folder_url(folder)
            for folder in (version.folders if folders is None else folders)
        ]
        if not (urls and version.partition_by):
            return reader.load(urls)
        return (
            reader.option("basePath", self._data.url)
            .load(urls)
            .selectExpr(*map(quoted, version.schema.names))
        )

    def overwrite(self, df: DataFrame) -> None:
        """Create the table, or replace its data and schema."""
        self.publish(self._successor(self.version(), df.schema, [self._write(df)]))

    def append(self, df: DataFrame) -> None:
        """Append rows with schema evolution. Existing files are not rewritten and read new columns as null."""
        base = self.version()
        self.rewrite(base, base.folders if base else (), df)

    def rewrite(
        self, base: TableVersion | None, retained_dirs: Sequence[str], df: DataFrame
    ) -> None:
        """Replace all data in ``base`` except ``retained_dirs`` with ``df``. Raises if ``base`` is stale."""
        if base and base.partition_by != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {base.partition_by}; overwrite it to change that"
            )
        schema = _merge_schemas(base.schema, df.schema) if base else df.schema
        self.publish(self._successor(base, schema, [*retained_dirs, self._write(df)]))

    def adopt(self, parquet_path: str, schema_ddl: str) -> None:
        """Register existing Parquet data as a new unpartitioned table without copying or modifying it."""
        if self.partition_by or self.exists():
            raise ValueError(
                f"only a new, unpartitioned table can adopt data: {self.path}"
            )
        self.publish(
            self._successor(
                None,
                StructType.fromDDL(schema_ddl),
                [Location(self.spark, parquet_path).url],
            )
        )

    def publish(self, version: TableVersion) -> None:
        """Commit a version by writing its manifest. This is the final step of every write."""
        manifest = vars(version) | {"schema": version.schema.jsonValue()}
        self._versions.add_file(
            _version_file_name(version.number), json.dumps(manifest)
        )

    def split(
        self, version: TableVersion, target_dirs: Collection[str]
    ) -> tuple[list[str], list[str]]:
        """Split a version's directories into those in ``target_dirs`` (``relative_data_dir`` values) and the rest."""
        matched_dirs, unmatched_dirs = [], []
        write_dirs = {target_dir.partition("/")[0] for target_dir in target_dirs}
        for folder in version.folders:
            candidate_dirs = (
                self.partition_folders(folder) if folder in write_dirs else [folder]
            )
            matches = [
                path
                for path in candidate_dirs
                if (path if _is_managed_dir(path) else "") in target_dirs
            ]
            matched_dirs += [folder] if matches == candidate_dirs else matches
            unmatched_dirs += [path for path in candidate_dirs if path not in matches]
        return matched_dirs, unmatched_dirs

    def partition_folders(self, folder: str) -> list[str]:
        """Expand ``folder`` into the leaf directories that contain its data files."""
        is_write_root = _is_managed_dir(folder) and "/" not in folder
        return (
            self._data.matches(folder + "/*=*" * len(self.partition_by))
            if is_write_root
            else [folder]
        )

    def folder_url(self, folder: str) -> str:
        return f"{self._data.url}/{folder}" if _is_managed_dir(folder) else folder

    def unused_folders(self) -> list[str]:
        """Return the URLs of directories that hold superseded data or uncommitted writes."""
        version = self.version()
        active_dirs = set(version.folders) if version else set()
        all_dirs = self.partition_folders("write=*")
        return [
            self.folder_url(path)
            for path in all_dirs
            if active_dirs.isdisjoint({path, path.partition("/")[0]})
        ]

    def _write(self, df: DataFrame) -> str:
        write_dir = new_write_dir_name()
        writer = (
            df.write.format(self.file_format)
            .options(**self.write_options)
            .partitionBy(*self.partition_by)
        )
        with (
            default_options(df.sparkSession, _WIDE_WRITE_OPTIONS)
            if self.partition_by
            else nullcontext()
        ):
            writer.save(self.folder_url(write_dir))
        return write_dir

    def _successor(
        self, base: TableVersion | None, schema: StructType, folders: Sequence[str]
    ) -> TableVersion:
        return TableVersion(
            base.number + 1 if base else 0, schema, self.partition_by, tuple(folders)
        )

    @cached_property
    def _data(self) -> Location:
        return Location(self.spark, f"{self.path}/data")

    @cached_property
    def _versions(self) -> Location:
        return Location(self.spark, f"{self.path}/versions")


def new_write_dir_name() -> str:
    """Generate a unique directory name for a write."""
    return f"write={uuid.uuid4()}"


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns, splitting large partitions, to avoid writing many small files."""
    return df.hint("rebalance", *partition_by)


def source_file_path() -> Column:
    """Return the source file path of each row loaded by ``Table.read``."""
    return F.col("_metadata.file_path")


def relative_data_dir(path_column: str) -> Column:
    """Extract a data file's directory relative to ``data/``, or an empty string for an external file."""
    encoded_dir = F.regexp_extract(
        path_column, r"/data/(write=[^/]+(?:/[^/]+=[^/]*)*)/[^/]+\z", 1
    )
    return F.url_decode(F.replace(encoded_dir, F.lit("+"), F.lit("%2B")))


def _is_managed_dir(folder: str) -> bool:
    return folder.startswith("write=")


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    dtypes = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        if dtypes.get(field.name) not in (None, field.dataType.simpleString()):
            raise TypeError(
                f"{field.name} is stored as {dtypes[field.name]}, not {field.dataType.simpleString()}"
            )
    return StructType(
        existing.fields + [field for field in incoming if field.name not in dtypes]
    )
