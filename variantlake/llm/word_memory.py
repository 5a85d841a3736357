"""A size-bounded cache of token ids per word, reused across batches of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from variantlake.llm.batches import hash_strings

TOKEN_IDS_TYPE = pa.list_(pa.int32())


class WordCache:
    """Maps words to token ids by hash lookup, verified by string comparison. The cache is cleared when full."""

    def __init__(self, max_bytes: int):
        self.max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        # The empty word is a sentinel with the maximum hash, so a binary search always returns a valid index.
        self.words, self.ids = pa.array([""]), pa.array([[]], TOKEN_IDS_TYPE)
        self.hashes, self.places = np.array(
            [np.iinfo(np.uint32).max], np.uint32
        ), np.zeros(1, np.int32)

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of the given distinct words, encoding and caching any misses."""
        if self.words.nbytes + self.ids.nbytes > self.max_bytes:
            self._forget()
        hashes = hash_strings(words).astype(np.uint32)
        hash_order = hashes.argsort()
        slots = np.empty_like(hash_order)
        slots[hash_order] = self.hashes.searchsorted(hashes[hash_order])
        entry_indices = self.places[slots]
        misses = hash_order[
            np.asarray(pc.not_equal(self.words.take(entry_indices), words))[hash_order]
        ]
        entry_indices[misses] = len(self.words) + np.arange(len(misses))
        self.ids = pa.concat_arrays([self.ids, encode(words.take(misses))])
        self.words = pa.concat_arrays([self.words, words.take(misses)])
        self.hashes = np.insert(self.hashes, slots[misses], hashes[misses])
        self.places = np.insert(self.places, slots[misses], entry_indices[misses])
        return self.ids.take(entry_indices)
