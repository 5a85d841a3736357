"""Matrix helpers for embeddings. Only vectors of equal length are compared, so they are grouped by length."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, lit, pmod

from variantlake.llm.batches import get_list_sizes

MAX_CELLS_PER_BATCH = 1 << 20


def is_finite_nonzero(vector_col: str) -> Column:
    """Check that all components are finite and at least one is nonzero."""
    return forall(vector_col, lambda value: F.abs(value) < math.inf) & exists(
        vector_col, lambda value: value != 0
    )


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two to avoid overflow while preserving cosine similarity."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows stay zero."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-30)


def group_by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (length, rows) for each distinct length of the `vector` column."""
    sizes = get_list_sizes(batch["vector"])
    lengths = np.unique(sizes).tolist()
    return (
        (length, batch.filter(sizes == length) if len(lengths) > 1 else batch)
        for length in lengths
    )


def iter_row_slices[Rows: (pa.RecordBatch, np.ndarray)](
    rows: Rows, cells_per_row: int
) -> Iterator[Rows]:
    """Yield consecutive slices, sized so that a matrix with `cells_per_row` columns fits `MAX_CELLS_PER_BATCH`."""
    step = max(1, MAX_CELLS_PER_BATCH // cells_per_row)
    return (rows[start : start + step] for start in range(0, len(rows), step))


def draw_sample(
    df: DataFrame, row_hash: Column, sample_size: int, n_rows: int
) -> dict[int, pa.RecordBatch]:
    """Collect up to `sample_size` distinct rows out of `n_rows`, lowest `row_hash` first, grouped by vector length."""
    row_hash = pmod(row_hash, lit(1 << 52))
    sample = (
        df.where(row_hash < (2 * sample_size + 50) / max(n_rows, 1) * (1 << 52))
        .distinct()
        .orderBy(row_hash)
        .limit(sample_size)
    )
    return {
        length: group
        for batch in sample.toArrow().combine_chunks().to_batches()
        for length, group in group_by_length(batch)
    }
