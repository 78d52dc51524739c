"""Landing zone for CSV files awaiting ingestion."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardflow.functions.keys import text_literal
from wardflow.sources.csv_files import CsvFiles, with_line_numbers, scan_rows
from wardflow.sources.scratch import pin
from wardflow.sources.storage import Location

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_METADATA_EXPRS = (
    "file.file_name AS stored_name",
    "file.file_size AS file_size",
    "unix_millis(file.file_modification_time) AS modified",
)
_PARSER_ERROR_PATTERN = re.compile(
    r"FAILED_READ_FILE[^\n]*/([^/\s]+)\. .*TextParsingException", re.DOTALL
)

# Up to this many files, an IN filter on file names is cheaper than listing the directory again.
_FEW_FILES = 1000


class UnparsableFileError(RuntimeError):
    """Raised when a CSV file cannot be parsed. The message is the file's stored name."""


@dataclass(frozen=True)
class LandingFolder:
    """A flat directory of CSV files, which are immutable once loaded.

    A listing has one row per file: ``stored_name``, ``file_size`` and ``modified`` from the file system,
    plus the ``file_name`` and ``arrived_at`` used for ingestion.

    manifest: ``file_name`` and ``arrived_at`` keyed by ``stored_name``, overriding the file system's name
        and modification time. Zero-byte files can only be discovered through a manifest.
    widths: column counts to scan with, in order. Files whose header fills one width are rescanned at
        the next. A file whose header fills the last width is unreadable.
    """

    spark: SparkSession
    path: str
    manifest: DataFrame | None = None
    widths: tuple[int, ...] = (48, 256, 2048)

    def listing(self, batch_rows: DataFrame | None = None) -> DataFrame:
        """List all files without opening them, or only the source files of ``batch_rows`` if given."""
        if batch_rows is not None:
            return self._named(
                batch_rows.select("stored_name", "file_size", "modified").distinct(),
                "inner",
            )
        return self._named(self._stored_files(), "right")

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Stream rows from landed files. Each file is processed once, regardless of its age on arrival."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return self._scan(reader, self.widths[0])

    def open(self, listing: DataFrame, batch_rows: DataFrame | None = None) -> CsvFiles:
        """Read only the listed files, reusing ``batch_rows`` already materialised by ``taken_in`` if given.

        Each file is assigned an ``arrival_rank``, ordered by arrival time and then file name.
        """
        sorted_files = listing.orderBy("arrived_at", "file_name")
        listing = pin(
            sorted_files.withColumn("arrival_rank", F.monotonically_increasing_id())
        )
        width = self.widths[0]
        csv_files = (
            self._read(listing, width)
            if batch_rows is None
            else CsvFiles.of(listing, batch_rows, width)
        )
        for width in self.widths[1:]:
            too_wide = csv_files.too_wide().select(listing.columns)
            if too_wide.isEmpty():
                break
            csv_files = csv_files.with_reopened(self._read(too_wide, width))
        return csv_files

    def _read(self, listing: DataFrame, width: int) -> CsvFiles:
        """Read the listed files, retrying without any that fail to parse. Spark prunes by file name at planning time."""
        scanned = self._scan(self.spark.read, width).filter(self._is_listed(listing))
        unparsable = []
        while True:
            try:
                rows = taken_in(scanned.filter(~_stored_name_in(unparsable)))
            except UnparsableFileError as error:
                if str(error) in unparsable:
                    raise
                unparsable.append(str(error))
            else:
                return CsvFiles.of(listing, rows, width, unparsable)

    def _is_listed(self, listing: DataFrame) -> Column:
        """Build a predicate matching the listed files, for a scan that has already completed file discovery.

        The predicate is serialised to every task, so it uses an include or exclude list, whichever is shorter.
        """
        listed_count = listing.count()
        if listed_count > _FEW_FILES:
            unlisted_files = pin(
                self._stored_files().join(listing, "stored_name", "left_anti")
            )
            if unlisted_files.count() < listed_count:
                return ~_stored_name_in(_collect_stored_names(unlisted_files))
        return _stored_name_in(_collect_stored_names(listing))

    def _stored_files(self) -> DataFrame:
        files = (
            self.spark.read.format("binaryFile").schema(_FILE_SCHEMA).load(self.path)
        )
        return files.selectExpr("_metadata AS file").selectExpr(*_FILE_METADATA_EXPRS)

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, width: int
    ) -> DataFrame:
        return scan_rows(reader, self.path, width).selectExpr(
            *_FILE_METADATA_EXPRS, "text", "`values`"
        )

    def _named(self, files: DataFrame, how: str) -> DataFrame:
        if self.manifest is not None:
            return files.join(self.manifest, "stored_name", how)
        return files.selectExpr(
            "*",
            "url_decode(replace(stored_name, '+', '%2B')) AS file_name",
            "timestampadd(MILLISECOND, modified, TIMESTAMP_NTZ '1970-01-01') AS arrived_at",
        )


def taken_in(scanned: DataFrame) -> DataFrame:
    """Materialise a scan or an ``arrivals`` micro-batch with line numbers.

    Raises ``UnparsableFileError`` if a file cannot be parsed.
    """
    try:
        return with_line_numbers(scanned)
    except Py4JJavaError as error:
        if error_match := _PARSER_ERROR_PATTERN.search(str(error)):
            raise UnparsableFileError(error_match[1]) from error
        raise


def unpack(archive: DataFrame, path: str) -> LandingFolder:
    """Extract the files in an archive table (``file_name``, ``arrived_at``, ``content``) to a landing folder.

    Executors write the files in parallel. Each is stored under a hash of its name, which is valid on any
    file system, and is written atomically, so task retries are idempotent.
    """
    folder = Location(archive.sparkSession, path)
    folder.file_system.mkdirs(folder.hadoop_path)
    url = folder.hadoop_path.toUri().toASCIIString().replace("s3a://", "s3://", 1)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(url)
        temp_path = f"{root}/.{TaskContext.get().taskAttemptId()}.draft"
        for batch in batches:
            for name, content in zip(
                batch["stored_name"], batch["content"], strict=True
            ):
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.drop_columns("content")

    stored_name = F.concat(F.sha2("file_name", 256), F.lit(".csv"))
    files = archive.select(
        stored_name.alias("stored_name"), "file_name", "arrived_at", "content"
    )
    manifest = files.mapInArrow(write_files, files.drop("content").schema)
    return LandingFolder(archive.sparkSession, path, pin(manifest))


def _collect_stored_names(files: DataFrame) -> list[str]:
    return files.select("stored_name").toArrow()[0].to_pylist()


def _stored_name_in(names: Sequence[str]) -> Column:
    return F.expr(
        f"stored_name IN ({', '.join(map(text_literal, names))})" if names else "false"
    )
