"""Byte-level BPE tokenizer that selects merges with a bucket queue instead of scanning for the best pair.

Each task splits its texts into pre-tokens and stores the uncached ones in a single linked list of tokens.
Every mergeable adjacent pair is queued in the bucket for its rank. A hierarchical bitmap finds the
lowest non-empty bucket, and all of its pairs that are still valid are merged in one vectorized step.
Runtime is roughly linear in the number of bytes, even for multi-megabyte pre-tokens.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import BinaryType

from variantlake.llm.batches import (
    make_binary_array,
    get_offsets_and_bytes,
    concat_lists,
    make_list_array,
    get_list_sizes,
    sizes_to_offsets,
    pack_token_ids,
    concat_ranges,
    mark_run_starts,
    iter_text_slices,
    sanitize_text,
)
from variantlake.llm.word_memory import WordCache

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches text that SPLIT_PATTERN treats as a single pre-token.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Letters and digits assigned after Unicode 16, the version tiktoken uses for pre-tokenization.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_CHARACTER_PATTERN = (
    "["
    + regex.sub(r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS)
    + "]"
)
_NONCHARACTER = "\uffff"

_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 8 << 20


class RankQueue:
    """Bucket queue of positions by rank. Leaf bits mark non-empty buckets; higher bits mark non-zero bitmap words."""

    def __init__(self, n_ranks: int):
        self.n_ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (n_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position under its rank, skipping the no-merge sentinel `n_ranks`."""
        order = np.flatnonzero(ranks < self.n_ranks)
        order = order[ranks[order].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(mark_run_starts(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._mark(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, bit: int) -> None:
        for level in self._levels:
            level[bit >> 6] |= 1 << (bit & 63)
            bit >>= 6

    def _unmark(self, bit: int) -> None:
        for level in self._levels:
            level[bit >> 6] ^= 1 << (bit & 63)
            bit >>= 6
            if level[bit]:
                break


class Vocabulary:
    """BPE vocabulary: token bytes indexed by rank, plus the pre-tokenization pattern.

    The pattern's letter and digit classes follow Unicode 16, even though the regex package supports newer versions.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(self.size + 1)],
            pa.binary(),
        )
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        merges[np.iinfo(np.int64).max] = self.size
        self._pairs = np.array(sorted(merges), np.int64)
        self._merged = np.array(
            [merges[pair] for pair in self._pairs.tolist()], np.int32
        )
        self.byte_pair_ranks = self.merged(self.byte_ranks[:, None], self.byte_ranks)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or `size` if the pair cannot be merged."""
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], self.size)

    def encode(self, texts: pa.Array, cache: WordCache | None = None) -> pa.ListArray:
        """Return the token IDs of each text. Repeated or cached segments are split and merged only once."""
        offsets, data = get_offsets_and_bytes(texts)
        is_boundary = (
            _find_safe_boundaries(data)
            if self.pattern == SPLIT_PATTERN
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = (
            make_binary_array(boundaries, data).view(pa.string()).dictionary_encode()
        )
        ids = (cache or WordCache(0)).recall(segments.dictionary, self._encode_each)
        return concat_lists(
            ids.take(segments.indices), boundaries.searchsorted(offsets)
        )

    def _encode_each(self, segments: pa.Array) -> pa.ListArray:
        is_word = np.asarray(
            pc.match_substring_regex(segments, _SINGLE_WORD_PATTERN)
        ) & (self.pattern == SPLIT_PATTERN)
        word_idx = np.flatnonzero(is_word)
        other_idx = np.flatnonzero(~is_word)
        splits = pa.array(self._split(segments.take(other_idx)), pa.list_(pa.string()))
        pre_tokens = pa.concat_arrays(
            [segments.take(word_idx), splits.flatten()]
        ).dictionary_encode()
        ids = (
            _TokenList(self, pre_tokens.dictionary).merge_all().take(pre_tokens.indices)
        )
        encoded = concat_lists(
            ids,
            sizes_to_offsets(
                np.concatenate([np.ones_like(word_idx), get_list_sizes(splits)])
            ),
        )
        return encoded.take(np.concatenate([word_idx, other_idx]).argsort())

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        pattern = regex.compile(self.pattern)
        for value, has_newer_chars in zip(
            texts, pc.match_substring_regex(texts, _NEWER_CHARACTER_PATTERN).to_pylist()
        ):
            text = value.as_py()
            if has_newer_chars:
                masked = regex.sub(_NEWER_CHARACTER_PATTERN, _NONCHARACTER, text)
                yield [
                    text[match.start() : match.end()]
                    for match in pattern.finditer(masked)
                ]
            else:
                yield pattern.findall(text)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        offsets, data = get_offsets_and_bytes(
            self.tokens.take(np.where((ids < 0) | (ids > self.size), self.size, ids))
        )
        return make_binary_array(
            offsets[sizes_to_offsets(get_list_sizes(token_ids))], data
        )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where `SPLIT_PATTERN` ends a pre-token regardless of context.

    These lie between an ASCII letter and an ASCII non-letter, or between visible ASCII and a space or newline. None
    follows whitespace, where the pattern uses lookahead, so each side splits as it would in the full text.
    """
    is_ascii = data < 128
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_visible = is_ascii & (data > ord(" "))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]) | (
        is_visible[:-1] & is_whitespace[1:]
    )
    return is_boundary


class _TokenList:
    """Pre-tokens as doubly linked lists. Tokens are indexed by their first byte, and all lists share one sentinel."""

    def __init__(self, vocabulary: Vocabulary, pre_tokens: pa.Array):
        self.vocabulary = vocabulary
        self.nothing = vocabulary.size
        self.offsets, data = get_offsets_and_bytes(pre_tokens)
        sentinel = len(data)
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self.token = np.append(vocabulary.byte_ranks[data], np.int32(self.nothing))
        self.after = positions + 1
        self.before = positions - 1
        self.after[self.offsets - 1] = self.before[self.offsets] = sentinel
        # Merge rank of each token with its successor. A queue entry with a different rank is stale.
        self.pair = np.full(sentinel + 1, self.nothing, np.int32)
        self.pair[:-2] = vocabulary.byte_pair_ranks[data[:-1], data[1:]]
        self.pair[self.offsets - 1] = self.nothing
        self._take_whole_tokens(pre_tokens)
        self.queue = RankQueue(vocabulary.size)
        self.queue.push(self.pair, positions)

    def _take_whole_tokens(self, pre_tokens: pa.Array) -> None:
        """Encode each in-vocabulary pre-token as a single token, even if no merge sequence would produce it."""
        ranks = (
            pc.index_in(pre_tokens.cast(pa.binary()), self.vocabulary.tokens)
            .fill_null(-1)
            .to_numpy()
        )
        starts = self.offsets[:-1][ranks >= 0]
        sizes = np.diff(self.offsets)[ranks >= 0]
        matched_positions = concat_ranges(starts, sizes)
        self.token[matched_positions] = self.pair[matched_positions] = self.nothing
        self.token[starts] = ranks[ranks >= 0]

    def merge_all(self) -> pa.ListArray:
        while self.queue:
            rank, candidates = self.queue.pop()
            pair_starts = candidates[self.pair[candidates] == rank].astype(np.intp)
            if len(pair_starts):
                pair_starts.sort()
                if not self._merge(rank, self._without_overlaps(pair_starts)):
                    self.queue.push(np.full(len(pair_starts), rank), pair_starts)
        token_positions = np.flatnonzero(self.token != self.nothing)
        return make_list_array(
            token_positions.searchsorted(self.offsets), self.token[token_positions]
        )

    def _without_overlaps(self, pair_starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run of identical tokens, keep every other pair, starting from the left."""
        overlaps = self.after[pair_starts[:-1]] == pair_starts[1:]
        if not overlaps.any():
            return pair_starts
        indices = np.arange(len(pair_starts))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return pair_starts[(indices - run_start) % 2 == 0]

    def _merge(self, rank: int, first_pos: np.ndarray) -> bool:
        """Merge the pairs as if processed sequentially from left to right. Return False if any were deferred."""
        second_pos = self.after[first_pos]
        prev_pos = self.before[first_pos]
        next_pos = self.after[second_pos]
        left_tokens = self.token[prev_pos]
        adjacent = np.flatnonzero(next_pos[:-1] == first_pos[1:])
        prev_pos[adjacent + 1], left_tokens[adjacent + 1] = first_pos[adjacent], rank
        left_ranks = self.vocabulary.merged(left_tokens, rank)
        right_ranks = self.vocabulary.merged(rank, self.token[next_pos])

        # A new pair with a lower rank takes priority, so defer the later pairs in the same pre-token.
        creates_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if creates_lower_rank.any():
            n_lower_before = sizes_to_offsets(creates_lower_rank)[:-1]
            pre_token_idx = self.offsets.searchsorted(first_pos, "right")
            is_deferred = (
                n_lower_before
                > n_lower_before[pre_token_idx.searchsorted(pre_token_idx)]
            )
            if is_deferred.any():
                self._merge(rank, first_pos[~is_deferred])
                return False

        self.token[first_pos] = rank
        self.token[second_pos] = self.pair[second_pos] = self.nothing
        self.after[first_pos], self.before[next_pos] = next_pos, first_pos
        self.pair[first_pos] = right_ranks
        self.pair[prev_pos] = left_ranks
        self.queue.push(
            np.concatenate([right_ranks, left_ranks]),
            np.concatenate([first_pos, prev_pos]),
        )
        return True


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents (doc_id, text) into doc_id and `token_ids` without a shuffle.

    Pairs merge lowest rank first, with ties broken left to right. There are no special tokens. Null or empty
    texts produce no IDs, and long texts are never truncated. Each input row produces one output row, including
    duplicates and rows with a null doc_id. Other columns are ignored, and empty input returns no rows.
    """
    return _map_encoded(
        docs, vocabulary, lambda ids: {"token_ids": ids}, "token_ids array<int>"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode and decode in one Python worker per task. Chaining `encode` and `decode` would use two.

    If `packed` is set, token IDs are returned as little-endian uint32 bytes instead of an array.
    """

    def build_columns(ids: pa.ListArray) -> dict:
        return {
            "token_ids": pack_token_ids(ids) if packed else ids,
            "decoded": vocabulary.decode(ids),
        }

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    return _map_encoded(docs, vocabulary, build_columns, schema)


def _map_encoded(
    docs: DataFrame,
    vocabulary: Vocabulary,
    build_columns: Callable[[pa.ListArray], dict],
    schema: str,
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(_CACHE_BYTES)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[: len(texts)],
                        **build_columns(vocabulary.encode(texts, cache)),
                    }
                )
                doc_ids = doc_ids[len(texts) :]
        # The Python worker outlives the task, so release Arrow's unused memory for later stages.
        del cache
        pa.default_memory_pool().release_unused()

    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(encode_batches, f"doc_id long, {schema}")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the `decoded` column with the bytes decoded from each row's `token_ids`.

    The column is binary because an arbitrary token sequence may not be valid UTF-8. Null arrays, null IDs
    and out-of-vocabulary IDs decode to empty bytes.
    """

    @arrow_udf(BinaryType())
    def decode_tokens(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return encoded_df.withColumn("decoded", decode_tokens("token_ids"))
