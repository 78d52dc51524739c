"""Run NumPy and Arrow code on batches of rows inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.llm.frames import column, unused_column_name, flatten_struct
from wardflow.sources.scratch import new_folder
from wardflow.sources.storage import Location

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to Python workers and set a small Arrow batch size unless one is configured."""
    _distribute_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_text_batches(
    docs: DataFrame,
    text_column: str,
    schema_ddl: str,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Apply ``batch_fn`` to batches of whole texts and add the columns in ``schema_ddl``, without a shuffle.

    Null texts are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    Output columns overwrite existing columns of the same name.
    """
    prepare_workers(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    result_column = unused_column_name(docs, "results")

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.StructArray.from_arrays(
                batch_fn(texts.cast(pa.string())), names=schema.names
            )
            # Workers are reused across tasks, and NumPy cannot use memory retained by Arrow's pool.
            pa.default_memory_pool().release_unused()

    text = F.make_valid_utf8(F.coalesce(column(text_column).cast("string"), F.lit("")))
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its output.
    return flatten_struct(
        docs.withColumn(result_column, process_batches.asNondeterministic()(text)),
        result_column,
    )


@cache
def _distribute_package(spark: SparkSession) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Location(spark, new_folder(spark, package_dir.name) + ".zip")
    stream = target.file_system.create(target.hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(target.url)
