"""Read and write binary token id files that training jobs can memory-map.

A directory contains ``.tokens`` files and a Parquet ``manifest`` that lists them in document order.
Each file has the following little-endian layout:

1. the concatenated token ids of its documents, as uint16, or uint32 for a large vocabulary;
2. the document boundaries within that array, Elias-Fano encoded;
3. the non-null document ids as offsets from the first one, Elias-Fano encoded;
4. a footer with the section sizes.

Each task attempt writes uniquely named files, and the manifest lists only those from the successful
attempt. Partial output from a lost executor is therefore never visible to readers.
"""

import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardflow.llm.elias_fano import EliasFano
from wardflow.llm.frames import column, with_prefix_sum
from wardflow.llm.tokenizer_files import parse_tokenizer, with_word_cache
from wardflow.llm.words import TOKEN_IDS_TYPE
from wardflow.llm.workers import prepare_workers
from wardflow.sources.scratch import pin
from wardflow.sources.storage import Location

_FOOTER = struct.Struct("<BQQqQ8s")
_MAGIC = b"TOKENS01"
_FILE_SCHEMA_DDL = "task long, number long, file string, documents long, tokens long, first_id long, last_id long"
_FILE_FIELDS = [field.split() for field in _FILE_SCHEMA_DDL.split(", ")]
_FILE_SCHEMA = pa.schema(
    [
        (name, pa.int64() if type_name == "long" else pa.string())
        for name, type_name in _FILE_FIELDS
    ]
)
_ENCODE_BATCH_SIZE = 1024
_TOKENS_PER_READ = 2**20


class _Footer(NamedTuple):
    id_bytes: int
    array_bytes: int
    boundary_bytes: int
    first_id: int
    without_id: int
    magic: bytes = _MAGIC


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_per_file: int = 2**26,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write to a new directory in ascending document id order.

    A null or empty text produces only ``end_id``. Rows with null ids come first. Rows with duplicate ids
    are all written, ordered by the CRC-32 of the text and then by text, which spreads a skewed id across
    tasks. Other columns are ignored. Empty input produces an empty manifest. The writer rolls over to a
    new file after the batch that reaches ``tokens_per_file``.
    """
    spark = docs.sparkSession
    target = Location(docs.sparkSession, output_dir)
    if target.child("manifest").exists():
        raise FileExistsError(f"{target.url} holds token files already")
    prepare_workers(spark)
    broadcast_encoder = spark.sparkContext.broadcast(
        _LibraryEncoder(Path(tokenizer_file).read_text("utf-8"), end_id)
    )
    url = target.url

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_encoder.value
        writer = None
        entries = []
        for batch in batches:
            writer = writer or _FileWriter(
                url, TaskContext.get().partitionId(), len(entries), encoder.id_type
            )
            writer.add(
                batch["id"], *encoder.with_end_ids(batch["text"].cast(pa.string()))
            )
            if writer.tokens >= tokens_per_file:
                entries.append(writer.close())
                writer = None
        yield pa.RecordBatch.from_pylist(
            [*entries, writer.close()] if writer else entries, _FILE_SCHEMA
        )

    text = F.make_valid_utf8(F.coalesce(column(text_column).cast("string"), F.lit("")))
    texts_df = docs.select(
        column(id_column).cast("long").alias("id"), text.alias("text")
    )
    partitioned_df = texts_df.withColumn(
        "checksum", F.crc32(F.col("text").cast("binary"))
    ).repartitionByRange("id", "checksum")
    files_df = pin(
        partitioned_df.sortWithinPartitions("id", "checksum", "text").mapInArrow(
            write_partition, _FILE_SCHEMA_DDL
        )
    )
    manifest_df = with_prefix_sum(
        files_df, [], [F.col("task"), F.col("number")], "tokens", "start"
    )
    manifest_df.drop("task", "number").write.parquet(f"{url}/manifest")


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    id_range: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    id_range: inclusive range of document ids. Only the matching files and parts of files are read.
    packed: return the token ids as binary (little-endian 32-bit integers) instead of an array.
    """
    prepare_workers(spark)
    url = Location(spark, input_dir).url
    manifest_df = spark.read.parquet(f"{url}/manifest")
    if id_range:
        manifest_df = manifest_df.filter(
            (F.col("last_id") >= id_range[0]) & (F.col("first_id") <= id_range[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(url)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as stream:
                token_file = TokenFile(stream)
                yield from token_file.batches(
                    token_file.numbers_of(id_range), entry["start"], packed
                )

    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        manifest_df.select("file", "start")
        .repartitionByRange(num_partitions, "start")
        .mapInArrow(read_partition, schema)
    )


class TokenFile:
    """Random-access reader for an open token file. Documents are indexed from 0."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        footer_offset = stream.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer_bytes := stream.read_at(_FOOTER.size, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("not a complete token file")
        footer = self._footer = _Footer(*_FOOTER.unpack(footer_bytes))
        encoded_index = stream.read_at(
            footer_offset - footer.array_bytes, footer.array_bytes
        )
        self.boundaries = EliasFano.from_bytes(encoded_index[: footer.boundary_bytes])
        self._id_offsets = EliasFano.from_bytes(encoded_index[footer.boundary_bytes :])

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        has_id = indices >= self._footer.without_id
        offsets = np.zeros(len(indices), np.uint64)
        offsets[has_id] = self._id_offsets.at(indices[has_id] - self._footer.without_id)
        return pa.array(offsets.view(np.int64) + self._footer.first_id, mask=~has_id)

    def numbers_of(self, id_range: tuple[int, int] | None) -> range:
        """Return the indices of the documents in the inclusive ``id_range``, or all indices if it is None."""
        indices = range(self.boundaries.count - 1)
        if id_range is None:
            return indices

        def get_doc_id(number: int) -> int:
            return self.doc_ids(np.array([number]))[0].as_py()

        non_null = indices[self._footer.without_id :]
        return non_null[
            bisect_left(non_null, id_range[0], key=get_doc_id) : bisect_right(
                non_null, id_range[1], key=get_doc_id
            )
        ]

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        item_size = self._footer.id_bytes
        return np.frombuffer(
            self._stream.read_at((stop - start) * item_size, start * item_size),
            f"<u{item_size}",
        )

    def batches(
        self, indices: range, file_start: int, packed: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield consecutive documents in batches of about a million tokens."""
        bounds = self.boundaries.at(indices.start + np.arange(len(indices) + 1)).astype(
            np.int64
        )
        start = 0
        while start < len(indices):
            stop = min(
                len(indices), int(bounds.searchsorted(bounds[start] + _TOKENS_PER_READ))
            )
            batch_bounds = bounds[start : stop + 1]
            token_ids = self.ids_between(batch_bounds[0], batch_bounds[-1]).astype(
                "<i4"
            )
            offsets = (batch_bounds - batch_bounds[0]).astype(np.int32)
            token_lists = (
                _to_binary_array(offsets, token_ids)
                if packed
                else pa.ListArray.from_arrays(offsets, token_ids)
            )
            columns = [
                self.doc_ids(np.array(indices[start:stop])),
                file_start + batch_bounds[:-1],
                np.diff(batch_bounds),
                token_lists,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "n_tokens", "token_ids"]
            )
            start = stop


class _FileWriter:
    """Streams token ids to a new file, keeping only document boundaries and document ids in memory."""

    def __init__(
        self, directory_url: str, task: int, number: int, id_type: np.dtype
    ) -> None:
        self._entry = {
            "task": task,
            "number": number,
            "file": f"{task:06d}-{number:04d}-{uuid.uuid4().hex}.tokens",
        }
        fs, path = _resolve_file_system(directory_url)
        fs.create_dir(path)
        self._stream = fs.open_output_stream(f"{path}/{self._entry['file']}")
        self._id_type = id_type
        self._doc_ids = []
        self._boundaries = [np.zeros(1, np.int64)]
        self.tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, end_offsets: np.ndarray
    ) -> None:
        self._stream.write(token_ids)
        # Copy the ids, because a view of the column would keep the batch's texts in memory.
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._boundaries.append(self.tokens + end_offsets)
        self.tokens += len(token_ids)

    def close(self) -> dict:
        """Finalize the file and return its manifest entry."""
        boundaries = np.concatenate(self._boundaries)
        doc_ids = np.concatenate(self._doc_ids)
        first_id, last_id = (
            (int(doc_ids[0]), int(doc_ids[-1])) if len(doc_ids) else (None, None)
        )
        encoded_boundaries = EliasFano.of(boundaries).to_bytes()
        item_size = self._id_type.itemsize
        num_docs = len(boundaries) - 1
        footer = _Footer(
            item_size,
            self.tokens * item_size,
            len(encoded_boundaries),
            first_id or 0,
            num_docs - len(doc_ids),
        )
        with self._stream as stream:
            stream.write(encoded_boundaries)
            stream.write(
                EliasFano.of((doc_ids - footer.first_id).view(np.uint64)).to_bytes()
            )
            stream.write(_FOOTER.pack(*footer))
        return self._entry | {
            "documents": num_docs,
            "tokens": self.tokens,
            "first_id": first_id,
            "last_id": last_id,
        }


class _LibraryEncoder:
    """Encodes text with the ``tokenizers`` library. The tokenizer is built lazily, once per worker."""

    def __init__(self, definition: str, end_id: int) -> None:
        if not 0 <= end_id < 2**31:
            raise ValueError(f"end_id must be a token id, not {end_id}")
        self._definition = definition
        self._end_id = end_id

    def with_end_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and each text's end offset."""
        token_lists = self._encode(texts)
        end_offsets = token_lists.offsets.to_numpy()[1:].astype(np.int64)
        token_ids = np.insert(
            token_lists.values.to_numpy().astype(self.id_type),
            end_offsets,
            self._end_id,
        )
        return token_ids, end_offsets + np.arange(1, len(end_offsets) + 1)

    @cached_property
    def id_type(self) -> np.dtype:
        return np.dtype(
            "<u2"
            if max(self._end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return parse_tokenizer(self._definition)

    @cached_property
    def _encode(self) -> Callable[[pa.Array], pa.ListArray]:
        return with_word_cache(self._tokenizer, self._encode_each)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text independently by passing the texts as pretokenized input.

        The library encodes the items one by one on the calling thread, and ``word_ids`` maps each token to its item.
        """
        chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            ).astype(np.int32)
            chunks.append(
                pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))
            )
        return pa.concat_arrays(chunks)


def _to_binary_array(offsets: np.ndarray, token_ids: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets * token_ids.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _resolve_file_system(url: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URL to an Arrow file system and path."""
    scheme, _, rest = url.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
