"""A byte-level convolutional network that scores the quality of whole documents.

Each document is split into overlapping chunks. Every byte has three input features: its value, its
character class, and whether the 8-byte sequence starting there occurred earlier in the chunk, which
lets narrow filters detect repetition. Filter responses are max-pooled per chunk, and their mean and
maximum across chunks feed a single logistic unit. Filters can only lower the score: they learn to
detect defects, so a text isn't rejected for being short or in a language missing from the training sample.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length

from variantlake.functions.text import ColumnOrName
from variantlake.llm.batches import (
    get_offsets_and_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from variantlake.llm.training import Adam, sample_labelled_docs, score_column, sigmoid
from variantlake.sources.scratch import stage

CHUNK, STRIDE = 256, 224
FILTERS, WIDTH = 16, 5

# Symbols 0-255 are plain bytes, 256-511 are bytes that start a repeated sequence, and 512 pads short chunks.
_PADDING = 512
_CHUNKS_PER_BATCH = 32
# Minimum magnitude of an output weight. A filter with zero output weight would receive no gradient.
_MIN_EFFECT = 0.01
# Bytes in the same class share weights. Lowercase letters and non-ASCII bytes are the baseline and have no class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    string.punctuation,
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in class_chars for class_chars in _BYTE_CLASSES]
        for byte in range(256)
    ],
    float,
)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. The model is trained on at most `max_rows` labelled documents, without truncation.

    The driver holds about `fetch_bytes` of text at a time, or a single minibatch if that is larger.
    """

    max_rows: int = 8000
    fetch_bytes: int = 64 << 20
    steps: int = 400
    batch_rows: int = 48
    rate: float = 0.03
    decay: float = 0.2
    seed: int = 0


class QualityModel:
    """The quality classifier and its weights. An untrained model detects no defects and scores every text 0.88."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "byte_filters": np.zeros((WIDTH, 256, FILTERS)),
            "class_filters": rng.normal(0, 0.1, (WIDTH, len(_BYTE_CLASSES), FILTERS)),
            "repeat_filters": rng.normal(0, 0.1, (WIDTH, 1, FILTERS)),
            "filter_bias": np.zeros(FILTERS),
            "output": np.zeros(2 * FILTERS),
            "output_bias": np.full(1, 2.0),
        }

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is high quality. Texts are not truncated, and null is treated as empty."""
        return score_column(self.probabilities, text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        offsets, data = get_offsets_and_bytes(texts)
        chunk_counts, starts, sizes = _compute_chunk_layout(offsets)
        data, tables = _pad_bytes(data), self._tables()
        pooled = [
            _convolve(tables, _encode_chunks(data, starts[batch], sizes[batch])).max(
                axis=0
            )
            for batch in _parts(starts)
        ]
        return self._output(np.concatenate(pooled), chunk_counts)[-1]

    def gradients(
        self, symbols: np.ndarray, chunk_counts: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss. `chunk_counts` is the number of chunks per document."""
        tables = self._tables()
        shape = (len(symbols), FILTERS)
        pooled = np.empty(shape, np.float32)
        max_positions = np.empty(shape, np.intp)
        for batch in _parts(symbols):
            responses = _convolve(tables, symbols[batch])
            pooled[batch] = responses.max(axis=0)
            max_positions[batch] = (responses == pooled[batch]).argmax(axis=0)
        activations, features, probabilities = self._output(pooled, chunk_counts)
        logit_grad = (probabilities - labels) / len(labels)

        doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        is_max = activations == features[doc_idx, FILTERS:]
        w_mean, w_max = np.split(self.weights["output"], 2)
        n_ties = np.add.reduceat(
            is_max.astype(int), sizes_to_offsets(chunk_counts)[:-1]
        )[doc_idx]
        pooled_grad = (
            logit_grad[doc_idx, None]
            * (w_mean / chunk_counts[doc_idx, None] + w_max * is_max / n_ties)
            * (activations > 0)
        )

        # Max-pooling backpropagates only to the bytes in the window at each filter's argmax position.
        chunk_idx = np.arange(len(symbols))[:, None]
        tap_symbols = (
            symbols[chunk_idx, max_positions + tap].astype(int) for tap in range(WIDTH)
        )
        flat_indices = [
            (symbol * FILTERS + np.arange(FILTERS)).ravel() for symbol in tap_symbols
        ]
        symbol_grad = np.stack(
            [
                np.bincount(idx, pooled_grad.ravel(), (_PADDING + 1) * FILTERS)
                for idx in flat_indices
            ]
        )
        plain_grad, repeat_grad, _ = np.split(
            symbol_grad.reshape(WIDTH, -1, FILTERS), [256, _PADDING], axis=1
        )
        return {
            "byte_filters": plain_grad + repeat_grad,
            "class_filters": _BYTE_CLASS_MATRIX.T @ (plain_grad + repeat_grad),
            "repeat_filters": repeat_grad.sum(axis=1, keepdims=True),
            "filter_bias": pooled_grad.sum(axis=0),
            "output": logit_grad @ features,
            "output_bias": logit_grad.sum(keepdims=True),
        }

    def _tables(self) -> np.ndarray:
        """Build lookup tables of convolution weights, indexed by tap, symbol and filter."""
        byte_weights = (
            self.weights["byte_filters"]
            + _BYTE_CLASS_MATRIX @ self.weights["class_filters"]
        )
        repeat_weights = self.weights["repeat_filters"]
        return np.concatenate(
            [
                byte_weights,
                byte_weights + repeat_weights,
                np.zeros_like(repeat_weights),
            ],
            axis=1,
        ).astype(np.float32)

    def _output(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the chunk activations, document features and document probabilities."""
        activations = np.maximum(pooled + self.weights["filter_bias"], 0)
        starts = sizes_to_offsets(chunk_counts)[:-1]
        features = np.hstack(
            [
                np.add.reduceat(activations, starts) / chunk_counts[:, None],
                np.maximum.reduceat(activations, starts),
            ]
        )
        return (
            activations,
            features,
            sigmoid(
                (features * self.weights["output"]).sum(axis=1)
                + self.weights["output_bias"]
            ),
        )


def _compute_chunk_layout(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk count per text, each chunk's start offset, and the bytes remaining in its text from there."""
    counts = 1 + np.maximum(0, -((CHUNK - np.diff(offsets)) // STRIDE))
    starts = np.repeat(offsets[:-1], counts) + STRIDE * concat_ranges(
        np.zeros_like(counts), counts
    )
    return counts, starts, np.repeat(offsets[1:], counts) - starts


def _parts(chunks: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNKS_PER_BATCH)
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
    )


def _pad_bytes(data: np.ndarray) -> np.ndarray:
    return np.concatenate([data, np.zeros(CHUNK + 8, np.uint8)])


def _encode_chunks(
    data: np.ndarray, starts: np.ndarray, remaining_bytes: np.ndarray
) -> np.ndarray:
    """Encode each chunk as a row of symbols. `remaining_bytes` counts from the chunk's start to the end of its text."""
    positions = np.arange(CHUNK, dtype=np.uint32)
    ngrams = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = (
        sliding_window_view(ngrams, CHUNK)[starts] * np.uint64(0x9E3779B97F4A7C15) >> 40
    ).astype(np.uint32)
    sorted_keys = np.sort(hashes * CHUNK + positions, axis=1)
    rows, ranks = np.nonzero(sorted_keys[:, 1:] ^ sorted_keys[:, :-1] < CHUNK)
    repeat_positions = sorted_keys[rows, ranks + 1] % CHUNK
    in_bounds = repeat_positions + 8 <= remaining_bytes[rows]
    symbols = sliding_window_view(data, CHUNK)[starts].astype(np.uint16)
    symbols[rows[in_bounds], repeat_positions[in_bounds]] += 256
    symbols[positions >= remaining_bytes[:, None]] = _PADDING
    return symbols


def _convolve(tables: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Compute the filter responses, indexed by position, chunk and filter."""
    symbols_by_position = symbols.T.astype(np.intp, order="C")
    n_positions = CHUNK - WIDTH + 1
    responses = tables[0].take(symbols_by_position[:n_positions], axis=0)
    for tap in range(1, WIDTH):
        responses += tables[tap].take(
            symbols_by_position[tap : tap + n_positions], axis=0
        )
    return responses


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train the model on `docs` (doc_id, text) and `labels` (doc_id, label), where 1 is good and 0 is bad.

    Training is deterministic and uses only the text as input. Null text is treated as empty, rows with a
    null id or label are skipped, ids are deduplicated, and other columns are ignored. For a duplicate id,
    conflicting labels resolve to good, and the first text in UTF-8 sort order is used. With no labelled
    documents, the model accepts every text.
    """
    sample = sample_labelled_docs(docs, labels, config.max_rows).groupBy(
        "doc_id", "label"
    )
    sample = stage(
        sample.agg(F.min("text").alias("text")).withColumn("size", octet_length("text"))
    )
    model = QualityModel(config.seed)
    optimiser = Adam(model.weights)
    for step, (texts, targets) in enumerate(_iter_minibatches(sample, config)):
        offsets, data = get_offsets_and_bytes(texts)
        (chunk_counts, starts, sizes), data = _compute_chunk_layout(
            offsets
        ), _pad_bytes(data)
        symbols = [
            _encode_chunks(data, starts[batch], sizes[batch])
            for batch in _parts(starts)
        ]
        gradients = model.gradients(np.concatenate(symbols), chunk_counts, targets)
        learning_rate = config.rate * (1 - step / config.steps)
        optimiser.step(gradients, learning_rate)
        # Weight decay keeps filters from overfitting to the spelling of individual documents.
        model.weights["byte_filters"] *= 1 - config.decay * learning_rate
        np.minimum(model.weights["output"], -_MIN_EFFECT, out=model.weights["output"])
    return model


def _iter_minibatches(
    sample: DataFrame, config: QualityTrainingConfig
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the full texts and labels for each step, prefetching as many minibatches as fit in `fetch_bytes`."""
    metadata = sample.select("doc_id", "label", "size").toArrow().sort_by("doc_id")
    (ids, labels, sizes), rng = (
        column.to_numpy() for column in metadata.columns
    ), np.random.default_rng(config.seed)
    batches = [
        rng.choice(len(ids), min(config.batch_rows, len(ids)), replace=False)
        for _ in range(config.steps)
    ]
    while batches and len(ids):
        fetch_idx, n_batches = np.sort(batches[0]), 1
        while (
            n_batches < len(batches)
            and sizes[merged_idx := np.union1d(fetch_idx, batches[n_batches])].sum()
            <= config.fetch_bytes
        ):
            fetch_idx, n_batches = merged_idx, n_batches + 1
        fetch_ids_df = broadcast(
            sample.sparkSession.createDataFrame(pa.table({"doc_id": ids[fetch_idx]}))
        )
        texts = (
            sample.join(fetch_ids_df, "doc_id")
            .toArrow()
            .sort_by("doc_id")["text"]
            .cast(pa.large_binary())
        )
        texts = texts.combine_chunks()
        yield from (
            (texts.take(fetch_idx.searchsorted(rows)), labels[rows])
            for rows in batches[:n_batches]
        )
        batches = batches[n_batches:]
