"""Range-partition documents into shards of nearly equal byte size, using splitters from a size-weighted sample.

The sort key is (text hash, document id), which gives a pseudorandom order with duplicates adjacent.
Splitters divide the key space into many more ranges than there are shards. Range sizes are computed
exactly, oversized ranges are resampled and split again, and each shard is assigned consecutive ranges.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegerType

from variantlake.llm.batches import sizes_to_offsets
from variantlake.operators.frames import get_parallelism, stage_lookup
from variantlake.sources.filesystem import write_parquet
from variantlake.sources.scratch import stage_with_metrics

# Bytes added to each record's text size to account for its id.
RECORD_OVERHEAD = 8

_RANGES_PER_LIMIT, _SAMPLES_PER_RANGE = 4, 8
# A single task numbers all rows in a range, so range size is capped regardless of shard size.
_MAX_RANGE_BYTES = 4 << 30
_TASK_BYTES = 2 << 30


def assign_shards(docs: DataFrame, n_shards: int, tolerance: float = 0.02) -> DataFrame:
    """Add `size` (UTF-8 bytes of the text plus 8), `shard` and `slot` (consecutive from 0) to documents (doc_id, text).

    A shard deviates from the mean shard size by at most `tolerance` times that size or by one document,
    whichever is larger. Duplicate texts share a shard unless their combined size exceeds that tolerance.
    The result doesn't depend on how the input is partitioned.

    Null text counts as zero bytes, and a null id is treated as 0. Every row gets its own slot; rows with
    the same id and text are kept together as if they were one large document. Shards can be empty if
    documents are few or very large. Existing `size`, `shard` and `slot` columns are replaced, and other
    columns pass through. Empty input returns an empty DataFrame.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("n_shards and tolerance must be positive")
    keyed_df = docs.drop("size", "shard", "slot").select(
        struct("*").alias("doc"),
        xxhash64(coalesce("text", lit(""))).alias("group"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("member"),
        (coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD).alias(
            "size"
        ),
    )
    keys_df, metrics = stage_with_metrics(keyed_df.drop("doc"), bytes=F.sum("size"))
    target_bytes = max(metrics["bytes"] or 0, 1) / n_shards
    splitters, sizes, counts = _compute_range_bounds(
        keys_df, min(tolerance * target_bytes, _MAX_RANGE_BYTES)
    )

    shards = np.minimum(
        (np.cumsum(sizes) - sizes / 2) // target_bytes, n_shards - 1
    ).astype(np.int32)
    row_offsets = sizes_to_offsets(counts)[:-1]
    plan = {
        "range": np.arange(len(sizes)),
        "shard": shards,
        "first_slot": row_offsets - row_offsets[shards.searchsorted(shards)],
    }
    # Assign consecutive ranges to tasks in order, so one shuffle serves both row numbering and `write_shards`.
    n_tasks = max(
        get_parallelism(docs.sparkSession),
        math.ceil(target_bytes * n_shards / _TASK_BYTES),
    )
    plan["task"] = (
        sizes_to_offsets(sizes)[:-1] / (target_bytes * n_shards + 1) * n_tasks
    ).astype(np.int32)
    plan = stage_lookup(docs.sparkSession.createDataFrame(pa.table(plan)), row_bytes=40)
    assigned_df = keyed_df.withColumn("range", _range_index(splitters)).join(
        plan, "range", "left"
    )
    range_window = Window.partitionBy("task", "range").orderBy("group", "member")
    assigned_df = assigned_df.repartitionById(n_tasks, "task").withColumn(
        "rank", row_number().over(range_window)
    )
    return assigned_df.select(
        "doc.*", "size", "shard", (col("first_slot") + col("rank") - 1).alias("slot")
    )


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard, without another shuffle.

    Reading a shard's files in name order gives rows in slot order, unless the data was shuffled after assignment.
    """
    write_parquet(
        assigned_df.sortWithinPartitions("shard", "slot"),
        output_dir,
        {"compression": "zstd"},
        partition_by="shard",
    )


def _encode_sort_keys(text_hashes: pa.Array, doc_ids: pa.Array) -> np.ndarray:
    """Encode pairs of signed integers as order-preserving byte strings."""
    pairs = np.column_stack([text_hashes.to_numpy(), doc_ids.to_numpy()]).view(
        np.uint64
    ) ^ np.uint64(1 << 63)
    return pairs.astype(">u8").view("S16").ravel()


def _range_index(splitters: np.ndarray) -> Column:
    """Return each row's range index: the number of splitters less than or equal to its key."""

    @arrow_udf(IntegerType())
    def find_range(text_hashes: pa.Array, doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            splitters.searchsorted(_encode_sort_keys(text_hashes, doc_ids), "right"),
            pa.int32(),
        )

    return find_range.asNondeterministic()("group", "member")


def _compute_range_bounds(
    keys_df: DataFrame, max_bytes: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return splitters, byte sizes and row counts for ranges that each hold at most `max_bytes` or a single key."""
    splitters = np.empty(0, "S16")
    to_split_df = keys_df
    for attempt in count():
        splitters = np.union1d(
            splitters,
            _sample_splitters(to_split_df, max_bytes / _RANGES_PER_LIMIT, attempt),
        )
        ranged_df = keys_df.withColumn("range", _range_index(splitters))
        key_hash = xxhash64("group", "member")
        range_stats = (
            ranged_df.groupBy("range")
            .agg(F.sum("size"), F.count("*"), F.min(key_hash) != F.max(key_hash))
            .toArrow()
        )
        sizes, counts, is_splittable = stats_matrix = np.zeros(
            (3, len(splitters) + 1), np.int64
        )
        stats_matrix[:, range_stats["range"].to_numpy()] = [
            column.to_numpy() for column in range_stats.columns[1:]
        ]
        oversized_ranges = np.flatnonzero((sizes > max_bytes) & (is_splittable > 0))
        if not len(oversized_ranges):
            return splitters, sizes, counts
        to_split_df = _sum_sizes_by_key(
            ranged_df.where(col("range").isin(oversized_ranges.tolist()))
        )


def _sum_sizes_by_key(keys_df: DataFrame) -> DataFrame:
    return keys_df.groupBy("group", "member").agg(F.sum("size").alias("size"))


def _sample_splitters(
    keys_df: DataFrame, step_bytes: float, attempt: int
) -> np.ndarray:
    """Select splitters about `step_bytes` apart, sampling keys with probability proportional to size.

    The first attempt never splits a group of duplicate texts.
    """
    bytes_per_sample = step_bytes / _SAMPLES_PER_RANGE
    uniform = pmod(xxhash64("member", "group", lit(attempt)), lit(1 << 52)) / (1 << 52)
    sample = _sum_sizes_by_key(
        keys_df.where(col("size") > uniform * bytes_per_sample)
    ).toArrow()
    sample = sample.sort_by([("group", "ascending"), ("member", "ascending")])
    weights = np.maximum(sample["size"].to_numpy(), bytes_per_sample)
    cumulative_weights = np.cumsum(weights)
    is_quantile = (
        cumulative_weights // step_bytes > (cumulative_weights - weights) // step_bytes
    )
    is_quantile[1:] |= weights[:-1] >= step_bytes
    doc_ids = (
        sample["member"]
        if attempt
        else pa.array(np.full(sample.num_rows, np.iinfo(np.int64).min))
    )
    return _encode_sort_keys(sample["group"], doc_ids)[is_quantile]
