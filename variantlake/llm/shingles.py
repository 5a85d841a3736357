"""Convert texts to sets of word shingles, represented as 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from variantlake.llm.batches import (
    hash_strings,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
    split_words,
    iter_text_slices,
)

_SLICE_BYTES = 2 << 20
# The multipliers of the SplitMix64 finaliser.
_MIX_CONSTANTS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> 30)) * _MIX_CONSTANTS[0]
    hashes = (hashes ^ (hashes >> 27)) * _MIX_CONSTANTS[1]
    return hashes ^ (hashes >> 31)


def iter_shingle_sets(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (offsets, hashes) for each slice of `texts`, where the offsets delimit each text's distinct shingle hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than `width`
    words produces a single shingle, and a text with no words produces none.
    """
    for text_slice in iter_text_slices(texts, _SLICE_BYTES):
        offsets, hashes = _hash_all_shingles(text_slice, width)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = mark_run_starts(hashes)
        is_first_occurrence[offsets[offsets < len(hashes)]] = True
        yield sizes_to_offsets(is_first_occurrence)[offsets], hashes[
            is_first_occurrence
        ]


def _hash_all_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    offsets, words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.dictionary)

    # Zero-pad each text so that shingles never cross text boundaries and a short text still forms one full shingle.
    n_words = np.diff(offsets)
    starts = sizes_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes[words.indices.to_numpy()]
    hashes = np.zeros(starts[-1], np.uint64)
    for i in range(width):
        hashes ^= hashes >> 29
        hashes *= _MIX_CONSTANTS[0]
        hashes += padded[i : i + len(hashes)]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return sizes_to_offsets(n_shingles), mix_hashes(
        hashes[concat_ranges(starts[:-1], n_shingles)]
    )
