"""Convert vector columns to matrices and run k-means on a bounded sample."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.sampling import bounded_sample

_MAX_BLOCK_ELEMENTS = 2**20


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value.cast("double")) < float("inf")),
        F.lit(False),
    )


def quantise(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, clamped to the long range. Return null for non-finite vectors."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda value: F.floor(value.cast("double") * scale)),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def get_count_and_width(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``vector`` length (at least 1)."""
    return tuple(df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first())


def sample_matrix(
    df: DataFrame, width: int, max_elements: int, seed: int
) -> np.ndarray:
    """Sample distinct ``vector`` values, in random order, into a matrix of at most ``max_elements`` elements."""
    sample_df = bounded_sample(df.select("vector"), max(1, max_elements // width), seed)
    shuffled_table = (
        sample_df.withColumn("order", F.xxhash64("vector")).toArrow().sort_by("order")
    )
    return (
        as_matrix(shuffled_table["vector"], width).astype(float)
        if len(shuffled_table)
        else np.ones((1, width))
    )


def iter_row_blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices that split a matrix into blocks of about a million elements."""
    block_rows = max(1, _MAX_BLOCK_ELEMENTS // max(1, num_columns))
    return (
        slice(start, start + block_rows) for start in range(0, num_rows, block_rows)
    )


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of the ``k`` nearest centres for each point, in no guaranteed order."""
    half_squared_norms = np.square(centres).sum(axis=1) / 2
    nearest = np.empty((len(points), k), np.int32)
    for block in iter_row_blocks(len(points), len(centres)):
        scores = points[block] @ centres.T - half_squared_norms
        for rank in range(k):
            nearest[block, rank] = best_indices = scores.argmax(axis=1)
            scores[np.arange(len(best_indices)), best_indices] = -np.inf
    return nearest


def k_means(
    sample: np.ndarray, k: int, spherical: bool, iterations: int = 6
) -> np.ndarray:
    """Fit up to ``k`` centres with Lloyd's algorithm, initialized from the first rows of the sample.

    If ``spherical`` is set, centres are normalized to unit length.
    """
    centres = sample[: max(1, k)].copy()
    for _ in range(iterations):
        assignments = find_nearest_centres(sample, centres)[:, 0]
        sums = np.column_stack(
            [np.bincount(assignments, values, len(centres)) for values in sample.T]
        )
        divisors = (
            np.linalg.norm(sums, axis=1)
            if spherical
            else np.bincount(assignments, minlength=len(centres))
        )
        centres[divisors > 0] = sums[divisors > 0] / divisors[divisors > 0, None]
    return centres
