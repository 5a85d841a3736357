"""Encode texts with the `tokenizers` library, word by word when that yields the same token ids.

A model with an end-of-word suffix drops whitespace and never merges across it. A text's ids are then
the concatenation of its words' ids, so each distinct word only has to be tokenized once.
"""

import os
import string
from array import array
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from variantlake.llm.batches import concat_lists, make_list_array, split_words
from variantlake.llm.word_memory import TOKEN_IDS_TYPE, WordCache

_CACHE_BYTES = 80 << 20
_WORDS_PER_CALL = 256
# Rare in real text, and encoded as a single token by a byte-level vocabulary.
_SEPARATOR = "\x01"
# A plain word is a sequence of these letters, optionally followed by these punctuation characters.
_LETTERS = string.ascii_letters + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PUNCTUATION = ".,;:!?#$%&*"


class WordEncoder:
    """Produces the same ids as the wrapped tokenizer, without special tokens, truncation or padding.

    Plain words are lowercased and split from their trailing punctuation here, so that "Word," and "word"
    share a cache entry and bypass the library's expensive normalisation. This fast path is only enabled
    if a probe text covering all such characters shows that the ids are unchanged.
    """

    def __init__(self, definition: str, remembered_bytes: int = _CACHE_BYTES):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.full = Tokenizer.from_str(definition)
        self.full.no_truncation()
        self.full.no_padding()
        end_of_word_suffix = getattr(self.full.model, "end_of_word_suffix", None)
        self.divider = _encode_text(self.full, _SEPARATOR)
        self.by_word = (
            end_of_word_suffix
            and len(self.divider) == 1
            and not _encode_text(self.full, string.whitespace)
        )
        self.bare = _build_plain_word_tokenizer(self.full)
        self.memory = WordCache(remembered_bytes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.by_word:
            return pa.concat_arrays(
                [
                    pa.array([_encode_text(self.full, text.as_py())], TOKEN_IDS_TYPE)
                    for text in texts
                ]
            )
        offsets, words = split_words(texts.cast(pa.string()))
        return concat_lists(
            self._encode_words(words.dictionary).take(words.indices), offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if self.bare is None:
            return self.memory.recall(words, partial(self._encode_each, self.full))
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        stems = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids = self.memory.recall(parts.dictionary, self._encode_parts).take(
            interleaved_indices
        )
        return concat_lists(ids, 2 * np.arange(len(words) + 1))

    def _encode_parts(self, words: pa.Array) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(words, f"^[{_LETTERS}]+$"))
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        plain_ids = self._encode_each(self.bare, words.take(plain_indices))
        ids = pa.concat_arrays(
            [plain_ids, self._encode_each(self.full, words.take(other_indices))]
        )
        return ids.take(np.concatenate([plain_indices, other_indices]).argsort())

    def _encode_each(self, tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
        """Encode words in separator-delimited batches, since the per-call overhead exceeds the cost of a word."""
        ids = array("i")
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            ids.extend(_encode_text(tokenizer, f" {_SEPARATOR} ".join([*batch, ""])))
        ids = np.array(ids, np.int32)
        word_ends = np.flatnonzero(ids == self.divider[0])
        if len(word_ends) != len(words):
            return pa.array(
                [_encode_text(tokenizer, word) for word in words.to_pylist()],
                TOKEN_IDS_TYPE,
            )
        return make_list_array(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _build_plain_word_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Pair the model with a simpler pre-tokenizer for lowercased plain words. Return None if their ids would change."""
    plain_tokenizer = Tokenizer(tokenizer.model)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    plain_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Whitespace(), byte_level]
    )
    probe = " ".join(
        [
            _SEPARATOR,
            _LETTERS + _PUNCTUATION,
            *(letter + punct for letter in _LETTERS for punct in _PUNCTUATION),
        ]
    )
    has_plain_added_token = any(
        set(token.content) <= set(_LETTERS + _PUNCTUATION)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        plain_tokenizer
        if not has_plain_added_token
        and _encode_text(plain_tokenizer, probe.lower())
        == _encode_text(tokenizer, probe)
        else None
    )
