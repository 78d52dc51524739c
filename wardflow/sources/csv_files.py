"""Read CSV files with per-file headers, keeping all values as strings.

Spark's CSV source applies one header to all files in a scan. This module disables header handling and
reads all files in a single scan into positional string columns. Each file's first row is then used to
map column names to positions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardflow.functions.keys import quoted
from wardflow.functions.names import to_name_array, strict_name, clean_column_names
from wardflow.operators.joins import join_lookup
from wardflow.sources.scratch import pin

# The parser preallocates this many fields per row. A file with a wider row is unreadable.
MAX_FIELDS = 100_000

_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Zero-based index of a name in the header, or -1 (which reads as null) if the name is missing.
_FIELD_INDEX_EXPR = "int(array_position(names, name)) - 1"

# Join key between a file and its rows. Includes the width because files with wide headers are rescanned.
_FILE_KEY = ["stored_name", "width"]
_TOO_WIDE_PREDICATE = "unreadable AND names IS NOT NULL"


def scan_rows(
    reader: DataFrameReader | DataStreamReader, path: str, width: int
) -> DataFrame:
    """Scan a directory, returning each non-empty row's ``file``, raw ``text`` and first ``width`` ``values``.

    By default, the CSV source detects one line ending per file and normalises it even inside quoted
    fields. To avoid this, rows are split on LF and any CR preceding it is stripped here.
    """
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "columnNameOfCorruptRecord": "text",
        "maxColumns": MAX_FIELDS,
    }
    rows = (
        reader.schema(f"{_string_schema(width)}, text string")
        .options(**_QUOTING, **options)
        .csv(path)
    )
    cases = [
        f"WHEN {name} IS NOT NULL THEN {index}"
        for index, name in enumerate(_positional_column_names(width))
    ]
    values = F.expr(f"array({', '.join(_positional_column_names(width))})")
    last_index = F.expr(f"CASE {' '.join(reversed(cases))} END")
    # The corrupt record column holds the raw text, minus the line ending, of rows without exactly ``width`` fields.
    text = F.coalesce("text", F.array_join(values, ",", ""))
    rows = rows.select(
        F.col("_metadata").alias("file"),
        text.alias("text"),
        values.alias("values"),
        last_index.alias("last"),
    )

    has_trailing_cr = _count_carriage_returns(
        F.array_join("values", "")
    ) > _count_carriage_returns(F.col("text"))
    stripped_last = F.nullif(
        F.regexp_replace(F.get("values", F.col("last")), r"\r\z", ""), F.lit("")
    )
    cleaned = F.when(
        has_trailing_cr, F.array_append(F.slice("values", 1, "last"), stripped_last)
    ).otherwise(F.col("values"))
    return rows.filter(~F.col("text").isin("", _BYTE_ORDER_MARK)).select(
        "file", "text", cleaned.alias("values")
    )


def with_line_numbers(scanned: DataFrame) -> DataFrame:
    """Add ``line`` numbers and materialise the scan. One task reads each file, so its numbers are consecutive."""
    return pin(scanned.withColumn("line", F.monotonically_increasing_id()))


def with_field_count(rows: DataFrame, width: int, output_column: str) -> DataFrame:
    """Add the field count of each row's ``text``, or ``width`` if it has more fields or an unclosed quote.

    Empty and missing fields both parse as null, so a sentinel is appended and its position gives the count.
    """
    with_sentinel = F.concat(F.translate("text", "#\uffff", "__"), F.lit(",#"))
    options = _QUOTING | {"maxColumns": str(MAX_FIELDS + 1)}
    parsed = rows.withColumn(
        "_parsed", F.from_csv(with_sentinel, _string_schema(width), options)
    )
    field_count = F.expr(
        f"int(coalesce(nullifzero(array_position(array(_parsed.*), '#')) - 1, {width}))"
    )
    return parsed.withColumn(output_column, field_count).drop("_parsed")


@dataclass(frozen=True)
class CsvFiles:
    """Scanned CSV rows and their per-file metadata.

    ``files`` has one row per file: its listing columns, its header's ``raw_names`` and cleaned ``names``
    (null if there is no header), whether the cleaned names contain duplicates (``clash``), its
    ``record_count``, and whether it is ``unreadable`` at this ``width``.
    """

    files: DataFrame
    rows: DataFrame
    width: int

    @classmethod
    def of(
        cls,
        listing: DataFrame,
        rows: DataFrame,
        width: int,
        unreadable: Sequence[str] = (),
    ) -> "CsvFiles":
        """Build from a file listing and the output of ``with_line_numbers``. Both must have a ``stored_name``."""
        agg_exprs = F.min("line").alias("line"), (F.count("*") - 1).alias(
            "record_count"
        )
        file_stats = rows.groupBy("stored_name").agg(*agg_exprs).drop("stored_name")
        headers = with_field_count(
            join_lookup(rows, file_stats, ["line"], "inner"), width, "fields"
        ).select(
            "stored_name",
            F.col("line").alias("header_line"),
            "record_count",
            "fields",
            F.expr(
                "transform(slice(`values`, 1, fields), name -> coalesce(name, '')) AS raw_names"
            ),
        )
        files = listing.join(headers, "stored_name", "left").withColumn(
            "names", F.transform("raw_names", strict_name)
        )
        metadata_columns = {
            "width": F.lit(width),
            "record_count": F.zeroifnull("record_count"),
            "clash": F.expr("(names <> array_distinct(names)) IS TRUE"),
            "unreadable": F.col("fields").eqNullSafe(width)
            | F.col("stored_name").isin(*unreadable),
        }
        return cls(
            pin(files.withColumns(metadata_columns).drop("fields")),
            rows.withColumn("width", F.lit(width)),
            width,
        )

    def too_wide(self) -> DataFrame:
        return self.files.filter(_TOO_WIDE_PREDICATE)

    def with_reopened(self, rescanned: "CsvFiles") -> "CsvFiles":
        """Return a copy with the ``too_wide`` files replaced by the results of a wider scan."""
        files = self.files.filter(f"NOT ({_TOO_WIDE_PREDICATE})").union(rescanned.files)
        return CsvFiles(files, self.rows.union(rescanned.rows), rescanned.width)

    def records(self, files: DataFrame, *carry: Column | str) -> DataFrame:
        """Return the records in ``files``: 1-based ``position``, ``text``, ``values`` and the ``carry`` file columns."""
        rows = self.rows.select(*_FILE_KEY, "line", "text", "values")
        records = join_lookup(
            rows, files.select(*_FILE_KEY, "header_line", *carry), _FILE_KEY, "inner"
        )
        data_rows = records.withColumn(
            "position", F.col("line") - F.col("header_line")
        ).filter("position > 0")
        return data_rows.drop(*_FILE_KEY, "line", "header_line")

    def read(
        self,
        files: DataFrame,
        columns: Mapping[str, str],
        rescued_column: str,
        carry: Sequence[str],
    ) -> DataFrame:
        """Read the records in ``files``, selecting fields by name. ``columns`` maps header names to output columns.

        Non-empty unmapped fields are kept as a JSON object in ``rescued_column``.
        ``carry`` lists the columns of ``files`` to propagate to each record.
        """
        records = self.records(
            files.withColumn("wanted", to_name_array(list(columns))),
            *carry,
            F.expr(f"transform(wanted, name -> {_FIELD_INDEX_EXPR}) AS slots"),
            F.expr(
                f"transform(array_except(names, wanted), name -> (name, {_FIELD_INDEX_EXPR} AS slot)) AS other"
            ),
        )
        unmapped_fields = "map_from_entries(transform(other, entry -> (entry.name, get(`values`, entry.slot))))"
        rescued_json = f"nullif(to_json(map_filter({unmapped_fields}, (name, value) -> value IS NOT NULL)), '{{}}')"
        return records.selectExpr(
            *[
                f"get(`values`, get(slots, {i})) AS {quoted(column)}"
                for i, column in enumerate(columns.values())
            ],
            f"CASE WHEN size(other) > 0 THEN {rescued_json} END AS {quoted(rescued_column)}",
            f"struct(position, {', '.join(carry)}) AS _origin",
        )


def read_uniform_csv(
    spark: SparkSession, path: str, strict_names: bool = True
) -> DataFrame:
    """Read CSV files that share the same header into string columns with cleaned names."""
    return clean_column_names(
        spark.read.csv(path, header=True, multiLine=True, **_QUOTING), strict_names
    )


def _positional_column_names(width: int) -> list[str]:
    return [f"c{index}" for index in range(width)]


def _string_schema(width: int) -> str:
    return ", ".join(f"{name} string" for name in _positional_column_names(width))


def _count_carriage_returns(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\r")))
