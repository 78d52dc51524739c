"""Control tables for pipeline run metadata."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType

from wardflow.sources.table import Table, new_write_dir_name


class Ledger(Table):
    """A control table with one row per tracked table or per run, stored as JSON Lines.

    Spark reads and writes it like any other table. The driver can also access it directly, so recording
    a run's status launches no tasks and still works after executors are lost.
    """

    file_format = "json"
    write_options = Table.write_options | {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "compression": "none",
    }

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str) -> None:
        super().__init__(spark, path)
        self.layout = schema_ddl

    def records(self) -> list[dict[str, Any]]:
        """Return the rows as dicts, or an empty list if the table does not exist. Null fields may be omitted."""
        version = self.version()
        if version is None:
            return []
        timestamp_columns = {
            field.name
            for field in version.schema
            if isinstance(field.dataType, TimestampNTZType)
        }
        files = [
            name
            for folder in version.folders
            for name in self._data.matches(f"{folder}/*.json")
        ]
        rows = [
            json.loads(line)
            for name in files
            for line in self._data.child(name).read_text().split("\n")
            if line
        ]
        return [
            row
            | {
                name: datetime.fromisoformat(row[name])
                for name in timestamp_columns
                if row.get(name)
            }
            for row in rows
        ]

    def all_states(self) -> DataFrame:
        """Read the rows of the current version and all previous versions."""
        return self.read(folders=self.partition_folders("write=*"))

    def unused_folders(self) -> list[str]:
        """Return an empty list, since previous versions are retained as the ledger's history."""
        return []

    def put_records(self, records: Sequence[Mapping[str, Any]]) -> None:
        """Create or overwrite the table with ``records``."""
        folder = new_write_dir_name()
        text = "".join(
            json.dumps(row, default=datetime.isoformat) + "\n" for row in records
        )
        self._data.child(folder).add_file("rows.json", text)
        self.publish(
            self._successor(self.version(), StructType.fromDDL(self.layout), [folder])
        )
