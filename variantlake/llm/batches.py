"""Helpers for tasks that process Arrow batches with NumPy in bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from variantlake.functions.text import ColumnOrName
from variantlake.operators.frames import repartition_by_key


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Make text safe to decode in Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def spans(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive (start, stop) spans, each smaller than `target_size` excluding its last item."""
    span_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise([*np.flatnonzero(mark_run_starts(span_ids)).tolist(), len(sizes)])


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive array slices of about `target_bytes` bytes, without splitting any string."""
    return (
        texts[start:stop]
        for start, stop in spans(pc.binary_length(texts).to_numpy(), target_bytes)
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_sizes(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return make_list_array(
        sizes_to_offsets(get_list_sizes(lists))[offsets], lists.flatten()
    )


def make_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array backed by the buffer of `data`, with values delimited by the given byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data bytes of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def pack_token_ids(token_ids: pa.ListArray) -> pa.Array:
    """Serialize each list of token IDs as little-endian unsigned 32-bit integers."""
    return make_binary_array(
        4 * sizes_to_offsets(get_list_sizes(token_ids)),
        token_ids.flatten().to_numpy().astype("<u4"),
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split on ASCII whitespace, returning per-text word offsets and a dictionary-encoded array of all words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = sizes_to_offsets(get_list_sizes(word_lists))
    if not is_non_empty.all():
        offsets = sizes_to_offsets(is_non_empty)[offsets]
        words = words.filter(is_non_empty)
    return offsets, words.dictionary_encode()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever the integer key changes, yielding (key, slice) pairs."""
    for batch in batches:
        key_arrays = [batch[name].to_numpy() for name in key_columns]
        starts = np.flatnonzero(
            np.any([mark_run_starts(key_array) for key_array in key_arrays], axis=0)
        )
        for start, stop in pairwise([*starts.tolist(), batch.num_rows]):
            yield tuple(key_array[start] for key_array in key_arrays), batch[start:stop]


def map_groups(
    df: DataFrame,
    key_columns: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group by integer key columns and apply `func` to each group. The caller must ensure group sizes are bounded.

    Unlike `applyInArrow`, this transfers many small groups in a single batch.
    """

    def iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keyed_slices in groupby(
            split_batches_by_key(batches, key_columns), itemgetter(0)
        ):
            yield pa.concat_batches([batch_slice for _, batch_slice in keyed_slices])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, row_count = [], 0
        for result in map(func, iter_groups(batches)):
            if result.num_rows:
                results.append(result)
                row_count += result.num_rows
            if row_count >= 4096:
                yield pa.concat_batches(results)
                results, row_count = [], 0
        if results:
            yield pa.concat_batches(results)

    return (
        repartition_by_key(df, *key_columns)
        .sortWithinPartitions(*key_columns)
        .mapInArrow(process_partition, schema)
    )
