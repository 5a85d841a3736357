"""Shared classifier utilities: the held-out fold, the bounded training sample, and the optimiser."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, xxhash64
from pyspark.sql.types import DoubleType

from variantlake.functions.text import ColumnOrName
from variantlake.llm.batches import iter_text_slices, sanitize_text

_SLICE_BYTES = 1 << 20


class Fold(NamedTuple):
    """A hash-based fold: the documents where the CRC-32 of the id as a string, modulo `modulus`, is `remainder`."""

    modulus: int
    remainder: int

    def holds(self, id_col: str = "doc_id") -> Column:
        checksum = crc32(col(id_col).cast("string").cast("binary"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return doc_id, text and `label` (0 or 1) for up to `max_rows` labelled ids, sampled by hash.

    `labels` has doc_id and label. Rows with a null in either are dropped, and conflicting labels resolve to 1.
    Duplicate ids in `docs` are preserved.
    """
    valid_labels = labels.select(
        "doc_id", (col("label").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", sanitize_text())
    )


def score_column(
    score_fn: Callable[[pa.Array], np.ndarray], text: ColumnOrName
) -> Column:
    """Apply `score_fn` to a text column as an Arrow UDF, about a megabyte at a time."""

    @arrow_udf(DoubleType())
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [np.empty(0), *map(score_fn, iter_text_slices(texts, _SLICE_BYTES))]
            )
        )

    # Mark the UDF nondeterministic so Catalyst doesn't inline it into every filter and column that uses its result.
    return score_udf.asNondeterministic()(sanitize_text(text))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the named weight arrays in place."""

    def __init__(self, weights: Mapping[str, np.ndarray]):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**self.steps)) + 1e-8
            self.weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self.steps) / scale
            )
