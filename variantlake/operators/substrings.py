"""Exact substring search for large pattern sets, without cross joining texts and patterns.

Each pattern and its power-of-two prefixes (1, 2, 4, ... bytes) are added to a Bloom filter (`_Sieve`).
Each task scans its own partition's texts and prunes a position as soon as it matches no pattern prefix.
The few remaining candidates are joined with the patterns to remove false positives.
Filter size is bounded, so larger pattern sets are split across several filters, each needing its own scan.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    count,
    length,
    lit,
    pmod,
    xxhash64,
)

from variantlake.session import share
from variantlake.sources.scratch import stage_with_metrics

# At one 64-bit word per pattern, this caps each Bloom filter at 32 MB.
PATTERNS_PER_FILTER = 1 << 22

_SLICE_BYTES = 1 << 18
# The rolling hash base (odd, so invertible modulo 2**64) and the multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def count_substring_matches(
    df: DataFrame,
    patterns: DataFrame,
    scope_col: str,
    patterns_per_filter: int = PATTERNS_PER_FILTER,
) -> DataFrame:
    """Count the values that contain each `pattern`, matching rows to patterns on `scope_col`.

    Each row has an array of string `values` and an array of `places` that labels them cyclically, like a
    header over a flattened table. Returns `value_count` grouped by the remaining input columns, `place` and
    `pattern`. Matching is case-sensitive, each value counts at most once per pattern, and patterns may
    overlap or contain each other. Null and empty patterns match nothing.
    """
    patterns = (
        patterns.select(scope_col, col("pattern").cast("binary"))
        .where(length("pattern") > 0)
        .distinct()
    )
    patterns, metrics = stage_with_metrics(
        patterns, count=count("*"), lengths=collect_set(length("pattern"))
    )
    n_filters = max(math.ceil(metrics["count"] / patterns_per_filter), 1)
    n_words = max(math.ceil(metrics["count"] / n_filters), 1 << 12)
    seed = xxhash64(scope_col).alias("seed")
    passthrough = df.drop("values", "places")
    schema = (
        passthrough.schema.toNullable().add("place", "string").add("pattern", "binary")
    )

    def count_bucket_matches(bucket: int) -> DataFrame:
        bucket_patterns = patterns.where(
            pmod(xxhash64("pattern"), lit(n_filters)) == bucket
        )
        bloom_filter = _Sieve.of(
            bucket_patterns.select(seed, "pattern"), sorted(metrics["lengths"]), n_words
        )
        shared_filter = share(df.sparkSession, bloom_filter)
        candidates = df.select("*", seed).mapInArrow(
            lambda batches: map(shared_filter.value.sift, batches), schema
        )
        candidate_counts = candidates.groupBy(*candidates.columns).agg(
            count("*").alias("value_count")
        )
        return candidate_counts.join(
            bucket_patterns, [scope_col, "pattern"], "left_semi"
        )

    matches = reduce(DataFrame.union, map(count_bucket_matches, range(n_filters)))
    return matches.select(
        *passthrough.columns, "place", col("pattern").cast("string"), "value_count"
    )


class _SubstringHasher:
    """Rolling hash over concatenated texts, seeded per text. Hashes any substring in constant time."""

    def __init__(self, texts: pa.Array, seeds: np.ndarray):
        self.data = b"".join(texts.cast(pa.binary()).to_numpy(zero_copy_only=False))
        self.seeds = seeds.view(np.uint64)
        self.sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        factors = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
        powers, self.inverses = (
            np.full(len(self.data), factor, np.uint64).cumprod() for factor in factors
        )
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(
            (np.frombuffer(self.data, np.uint8).astype(np.uint64) + np.uint64(1))
            * powers,
            out=self.sums[1:],
        )

    def marks(
        self,
        text_ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray | int,
        is_full_pattern: bool,
        n_words: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each substring's Bloom filter word index and bit mask, hashed as a full pattern or as a prefix."""
        hashes = (self.sums[starts + sizes] - self.sums[starts]) * self.inverses[starts]
        hashes += self.seeds[text_ids] + np.uint64(is_full_pattern)
        for multiplier in _HASH_MIX_MULTIPLIERS:
            hashes = (hashes ^ hashes >> np.uint64(30)) * multiplier
        bits = (
            np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
            for shift in (14, 20, 26)
        )
        return ((hashes >> np.uint64(32)).astype(np.int64) * n_words) >> 32, reduce(
            np.bitwise_or, bits
        )


class _Sieve:
    def __init__(self, lengths: list[int], words: np.ndarray):
        self.lengths, self.words = lengths, words

    @classmethod
    def of(cls, patterns: DataFrame, lengths: list[int], n_words: int) -> "_Sieve":
        """Build a Bloom filter from (seed, pattern) rows on the executors, collecting only the aggregated words."""

        def hash_patterns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hasher = _SubstringHasher(batch["pattern"], batch["seed"].to_numpy())
                starts = hasher.ends - hasher.sizes
                entries = [
                    hasher.marks(
                        np.arange(len(starts)), starts, hasher.sizes, True, n_words
                    )
                ]
                for prefix_len in _power_of_two_lengths(lengths):
                    eligible_ids = np.flatnonzero(hasher.sizes >= prefix_len)
                    entries.append(
                        hasher.marks(
                            eligible_ids,
                            starts[eligible_ids],
                            prefix_len,
                            False,
                            n_words,
                        )
                    )
                word_idx, masks = map(np.concatenate, zip(*entries))
                yield pa.record_batch({"word": word_idx, "bits": masks.view(np.int64)})

        merged = (
            patterns.mapInArrow(hash_patterns, "word long, bits long")
            .groupBy("word")
            .agg(bit_or("bits"))
            .toArrow()
        )
        words = np.zeros(n_words, np.uint64)
        words[merged[0].to_numpy()] = merged[1].to_numpy().view(np.uint64)
        return cls(lengths, words)

    def sift(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per value and distinct candidate substring. Duplicate (seed, value) pairs are scanned once."""
        values = batch["values"].flatten().fill_null("")
        row_idx = batch["values"].value_parent_indices().to_numpy()
        seeds = batch["seed"].dictionary_encode()
        values = values.dictionary_encode()
        keys = pa.array(
            seeds.indices.to_numpy().astype(np.int64)[row_idx] << 32
            | values.indices.to_numpy()
        )
        keys = keys.dictionary_encode()
        unique_keys = keys.dictionary.to_numpy()
        texts = values.dictionary.take(unique_keys & 0xFFFFFFFF)
        text_seeds = seeds.dictionary.to_numpy()[unique_keys >> 32]

        slice_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        candidates = sorted(
            (start + text_id, substring)
            for start, end in pairwise(
                [*np.unique(slice_ids, return_index=True)[1].tolist(), len(texts)]
            )
            for text_id, substring in set(
                self._passing(_SubstringHasher(texts[start:end], text_seeds[start:end]))
            )
        )
        offsets = np.searchsorted(
            [text_id for text_id, _ in candidates], np.arange(len(texts) + 1)
        ).astype(np.int32)
        by_text = pa.ListArray.from_arrays(
            offsets, pa.array([substring for _, substring in candidates], pa.binary())
        )
        by_value = by_text.take(keys.indices)

        value_idx = by_value.value_parent_indices().to_numpy()
        parent_idx = row_idx[value_idx]
        place_offsets = batch["places"].offsets.to_numpy()
        place_idx = (
            place_offsets[parent_idx]
            + (value_idx - row_idx.searchsorted(parent_idx))
            % np.diff(place_offsets)[parent_idx]
        )
        result = batch.drop_columns(["values", "places", "seed"]).take(parent_idx)
        result = result.append_column("place", batch["places"].values.take(place_idx))
        return result.append_column("pattern", by_value.flatten())

    def _passing(self, hasher: _SubstringHasher) -> Iterator[tuple[int, bytes]]:
        def probe_filter(
            size: int, is_full_pattern: bool
        ) -> tuple[np.ndarray, np.ndarray]:
            in_bounds = np.flatnonzero(starts + size <= hasher.ends[text_ids])
            word_idx, masks = hasher.marks(
                text_ids[in_bounds],
                starts[in_bounds],
                size,
                is_full_pattern,
                len(self.words),
            )
            hits = in_bounds[self.words[word_idx] & masks == masks]
            return text_ids[hits], starts[hits]

        text_ids, starts = np.repeat(
            np.arange(len(hasher.sizes)), hasher.sizes
        ), np.arange(len(hasher.data))
        for prefix_len in _power_of_two_lengths(self.lengths):
            text_ids, starts = probe_filter(prefix_len, False)
            for size in (
                size
                for size in self.lengths
                if prefix_len <= size < 2 * prefix_len and len(starts)
            ):
                for text_id, start in zip(
                    *(indices.tolist() for indices in probe_filter(size, True))
                ):
                    yield text_id, hasher.data[start : start + size]


def _power_of_two_lengths(lengths: list[int]) -> list[int]:
    """Return the powers of two from the shortest length (rounded down) to the longest. `lengths` must be ascending."""
    return (
        [
            1 << power
            for power in range(lengths[0].bit_length() - 1, lengths[-1].bit_length())
        ]
        if lengths
        else []
    )
