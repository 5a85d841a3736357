"""Restore words obfuscated with leetspeak, homoglyphs, masking, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each character in a suspicious span has a few candidate
source characters, each with a cost, which together form a lattice. Viterbi decoding finds the path that
minimizes the combined cost of the channel and a character language model fitted on the whole corpus.
"""

import re
import string
import unicodedata
from collections.abc import Iterator
from itertools import groupby, pairwise, product
from statistics import multimode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from variantlake.functions.text import ColumnOrName
from variantlake.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    iter_text_slices,
    sanitize_text,
)

# Maps each leetspeak digit or symbol to the letters it can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "+": "t",
    "!": "i",
    "|": "li",
}
# Cyrillic and Greek letters that resemble Latin letters in either lowercase or uppercase.
HOMOGLYPHS = dict(zip("авекмнорстухѕіј", "abekmhopctyxsij")) | dict(
    zip("αβεικνορτυχ", "abeikvoptux")
)
# Characters other than the space that are inserted between the letters of a word.
SEPARATORS = ".-_*~"
# Wildcard that can mask any single letter.
MASK_CHAR = "*"

# Channel costs, in nats.
_READ_AS_LETTER = 0.5
_READ_AS_ITSELF = 7.0
_DROP_GAP = 0.0
_KEEP_GAP = 5.0
_KEEP_REPEAT = 0.5
# Double letters and single separators within a word also occur in normal text, so removing them is penalized.
_DROP_DOUBLE, _DROP_LONE_SIGN = 6.0, 3.0
# Penalty for joining fragments. It exceeds the per-symbol cost of a uniform model, so that model never joins them.
_JOIN_FRAGMENTS = 4.0
_SEPARATOR_PATTERN = re.compile(rf"[\s{re.escape(SEPARATORS)}]+")

# Language model symbols: the word boundary, unaccented a-z, and five buckets for all other letters.
_ORDER, _BITS = 4, 5
_SYMBOLS = 1 << _BITS
_CONTEXTS = 1 << _BITS * (_ORDER - 1)
# Character kinds. The first three are letters; styled letters are variants of a-z, such as fullwidth or bold.
_LETTER, _TWIN, _STYLED, _SPACE, _LOOKALIKE, _SEPARATOR, _INVISIBLE, _OTHER = range(8)
# Lookups clamp higher code points to this one, which is an ideograph.
_CODE_POINT_LIMIT = 0x20000
_A_TO_Z = np.arange(ord("a"), ord("z") + 1)
_SLICE_BYTES = 1 << 20

Arc = tuple[str, float]


class Alphabet:
    """Lookup tables from a code point to its kind, its model symbol, and the symbol of the letter it resembles."""

    def __init__(self):
        self.kinds = np.full(_CODE_POINT_LIMIT + 1, _OTHER, np.uint8)
        self.symbols = np.zeros(_CODE_POINT_LIMIT + 1, np.uint8)
        for code_point, char in enumerate(map(chr, range(_CODE_POINT_LIMIT + 1))):
            if char.isspace():
                self.kinds[code_point] = _SPACE
            elif char.isalpha():
                normalized = unicodedata.normalize("NFKD", char).casefold()
                is_styled = (
                    len(normalized) == 1 and normalized.isascii() and not char.isascii()
                )
                self.kinds[code_point] = _STYLED if is_styled else _LETTER
                self.symbols[code_point] = (
                    string.ascii_lowercase.find(normalized[0]) + 1
                    or 27 + code_point % 5
                )
            elif unicodedata.category(char) == "Cf":
                self.kinds[code_point] = _INVISIBLE
        self.kinds[to_code_points("".join(HOMOGLYPHS))] = _TWIN
        self.kinds[to_code_points("".join(LEET_SUBSTITUTIONS))] = _LOOKALIKE
        self.kinds[to_code_points(SEPARATORS)] = _SEPARATOR
        self.passes_for = self.symbols.copy()
        for char, letters in (LEET_SUBSTITUTIONS | HOMOGLYPHS).items():
            self.passes_for[ord(char)] = self.symbols[ord(letters[0])]

    def letters_only(self, text: str) -> str:
        """Replace every non-letter character with a space."""
        code_points = to_code_points(text)
        return (
            np.where(self.symbols.take(code_points, mode="clip"), code_points, 32)
            .tobytes()
            .decode("utf-32-le")
        )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Deobfuscator:
    """Viterbi decoder backed by a character 4-gram language model built from n-gram counts."""

    def __init__(self, alphabet: Alphabet, counts: np.ndarray):
        self.alphabet = alphabet
        self.costs = -np.log(_smooth_counts(counts)).astype(np.float32).ravel()

    def restored(self, text: ColumnOrName = "text") -> Column:
        """Return a column of lowercased, deobfuscated text, without truncation. Nulls become empty strings."""

        @arrow_udf(StringType())
        def restore(texts: pa.Array) -> pa.Array:
            chunks = map(self.restore, iter_text_slices(texts, _SLICE_BYTES))
            return pa.array(
                [restored_text for chunk in chunks for restored_text in chunk],
                pa.string(),
            )

        return restore(sanitize_text(text))

    def restore(self, texts: pa.Array) -> list[str]:
        lowercased = [text.lower() for text in texts.to_pylist()]
        joined = "\n" * 4 + "\n".join(lowercased) + "\n" * 5
        starts, stops = self._suspicious_spans(to_code_points(joined))
        segments, decode_cache, cursor = [], {}, 0
        for start, stop in zip(starts.tolist(), stops.tolist()):
            span = joined[start:stop]
            if span not in decode_cache:
                decode_cache[span] = self.decode(span)
            segments += joined[cursor:start], decode_cache[span]
            cursor = stop
        offset_shifts = sizes_to_offsets(
            np.fromiter(map(len, segments[1::2]), np.int64) - (stops - starts)
        )
        offsets = 4 + sizes_to_offsets([len(text) + 1 for text in lowercased])
        joined = "".join([*segments, joined[cursor:]])
        offsets += offset_shifts[starts.searchsorted(offsets)]
        return [joined[start : stop - 1] for start, stop in pairwise(offsets.tolist())]

    def _suspicious_spans(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of whitespace-delimited spans that look obfuscated. Only these are decoded."""
        kinds = self.alphabet.kinds.take(code_points, mode="clip")
        is_letter = kinds <= _STYLED
        is_leet = kinds == _LOOKALIKE
        is_boundary = kinds == _SPACE
        is_doubled = np.append(code_points[:-1] == code_points[1:], False)
        is_tripled = np.append(is_doubled[:-1] & is_doubled[1:], False)
        doubles = np.flatnonzero(is_doubled & is_letter)
        repeats = doubles[
            is_tripled[doubles]
            | (self._costs_at(code_points, doubles + 1) > _DROP_DOUBLE)
        ]

        # Treat an exclamation mark or a run of identical symbols after a word as ordinary punctuation.
        leet_pos = np.flatnonzero(is_leet)
        may_end_word = (code_points[leet_pos] != ord("!")) & ~is_tripled[leet_pos]
        precedes_other_leet = is_leet[leet_pos + 1] & ~is_doubled[leet_pos]
        leet_in_words = leet_pos[
            is_letter[leet_pos + 1]
            | is_letter[leet_pos - 1] & (may_end_word | precedes_other_leet)
        ]

        # Homoglyphs and invisible characters are legitimate in other scripts, so only flag them next to a-z.
        confusables = np.flatnonzero((kinds == _TWIN) | (kinds == _INVISIBLE))
        confusables = confusables[
            np.isin(
                [code_points[confusables - 1], code_points[confusables + 1]], _A_TO_Z
            ).any(axis=0)
        ]
        separators = np.flatnonzero(kinds == _SEPARATOR)
        separators = separators[is_letter[separators - 1] & is_letter[separators + 1]]

        is_word_char = is_letter | is_leet
        is_gap = (kinds == _SEPARATOR) | is_boundary & (code_points != ord("\n"))
        is_word_char[
            leet_pos[(code_points[leet_pos] == ord("!")) & ~is_gap[leet_pos - 1]]
        ] = False
        starts, stops = 1 + np.flatnonzero(is_gap[:-1] != is_gap[1:]).reshape(-1, 2).T
        between_single_chars = (
            is_word_char[starts - 1]
            & ~is_word_char[starts - 2]
            & is_word_char[stops]
            & ~is_word_char[stops + 1]
        )
        spaced = np.flatnonzero(
            between_single_chars[:-1]
            & between_single_chars[1:]
            & (starts[1:] == stops[:-1] + 1)
        )
        spaced = spaced[
            is_letter[starts[spaced] - 1]
            | is_letter[stops[spaced]]
            | is_letter[stops[spaced + 1]]
        ]

        symbols = self.alphabet.symbols.take(code_points, mode="clip")
        run_ids = np.cumsum(~is_leet[leet_pos - 1])
        obfuscated = np.concatenate(
            [
                leet_pos[
                    np.isin(run_ids, run_ids[leet_pos.searchsorted(leet_in_words)])
                ],
                confusables,
            ]
        )
        symbols[obfuscated] = self.alphabet.passes_for.take(
            code_points[obfuscated], mode="clip"
        )
        is_joinable = self._may_join(
            symbols[~is_gap], stops - np.cumsum(stops - starts)
        )
        is_joinable[spaced] = is_joinable[spaced + 1] = True
        is_boundary[
            concat_ranges(starts[is_joinable], (stops - starts)[is_joinable])
        ] = False

        boundaries = np.flatnonzero(is_boundary)
        styled = np.flatnonzero(kinds == _STYLED)
        suspicious_pos = np.concatenate(
            [
                repeats,
                leet_in_words,
                confusables,
                separators,
                starts[is_joinable],
                styled,
            ]
        )
        end_idx = np.unique(boundaries.searchsorted(suspicious_pos))
        return boundaries[end_idx - 1] + 1, boundaries[end_idx]

    def _may_join(self, symbols: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Return a mask of the gaps whose removal lowers the cost, with nearby gaps either kept or removed.

        `gaps` holds the position of the symbol that follows each gap.
        """
        follows_gap = np.zeros(len(symbols), bool)
        follows_gap[gaps] = True
        # Only score gaps between a-z, because the model cannot distinguish other letters.
        is_a_to_z = (symbols > 0) & (symbols <= len(_A_TO_Z))
        is_scorable = is_a_to_z[gaps - 1] & is_a_to_z[gaps]
        is_joinable = np.zeros(len(gaps), bool)
        left_contexts, right_contexts = (
            [
                *(
                    (size, follows_gap[gaps + direction * size])
                    for size in range(1, _ORDER - 1)
                ),
                (_ORDER - 1, is_scorable),
            ]
            for direction in (-1, 1)
        )
        for (left_size, may_start), (right_size, may_stop) in product(
            left_contexts, right_contexts
        ):
            gap_idx = np.flatnonzero(is_scorable & may_start & may_stop)
            positions, boundary = gaps[gap_idx], np.zeros(len(gap_idx), np.int32)
            _, states = self._walk(
                boundary, [symbols[positions - lag] for lag in range(left_size, 0, -1)]
            )
            suffix = [
                *(symbols[positions + step] for step in range(right_size)),
                boundary,
            ][: _ORDER - 1]
            is_joinable[gap_idx] |= (
                self._walk(states, [boundary, *suffix])[0]
                - self._walk(states, suffix)[0]
                > _JOIN_FRAGMENTS
            )
        return is_joinable

    def _walk(
        self, states: np.ndarray, steps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol per step, and return the total language model costs and final states."""
        costs = np.zeros(len(states), np.float32)
        for symbols in steps:
            ngrams = states << _BITS | symbols
            costs += self.costs.take(ngrams) * (ngrams != 0)
            states = (ngrams & _CONTEXTS - 1) * (symbols != 0)
        return costs, states

    def _costs_at(self, code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the language model cost of the letter at each position."""
        lags = np.arange(_ORDER)
        symbols = self.alphabet.symbols.take(
            code_points[positions[:, None] - lags], mode="clip"
        )
        in_word = np.logical_and.accumulate(symbols != 0, axis=1)
        return self.costs[(symbols * in_word) @ (1 << _BITS * lags)]

    def lattice(self, span: str) -> list[list[Arc]]:
        """Build the (candidate, channel cost) arcs for each character. An empty candidate is a deletion."""
        arcs = []
        last_pos = len(span.rstrip(SEPARATORS + "!,;:?)\"'")) - 1
        for char, run in groupby(span):
            run_length = len(list(run))
            candidates = (
                self._origins(span, len(arcs))
                if len(arcs) <= last_pos
                else [(char, 0.0)]
            )
            arcs.append(candidates)
            if run_length > 2 and candidates[-1][0].isalpha():
                candidates = [
                    *(
                        (candidate, cost + _KEEP_REPEAT)
                        for candidate, cost in candidates
                    ),
                    ("", 0.0),
                ]
            elif candidates[-1][0].isalpha():
                candidates = [*candidates, ("", _DROP_DOUBLE)]
            arcs += [candidates] * (run_length - 1)

        # Keep or drop each gap as a unit. Assume single letters form a word across gaps of their most common width.
        gaps = [
            gap.span()
            for gap in _SEPARATOR_PATTERN.finditer(span)
            if gap.start() and gap.end() <= last_pos
        ]
        widths = {
            start: stop - start
            for start, stop in gaps
            if not (
                span[start - 2 : start - 1].isalnum()
                or span[stop + 1 : stop + 2].isalnum()
            )
        }
        modal_width = min(multimode(widths.values())) if widths else 0
        for start, stop in gaps:
            if stop - start > 1 or span[start].isspace():
                keep_cost, drop_cost = (
                    (_KEEP_GAP, _DROP_GAP)
                    if widths.get(start) == modal_width
                    else (0.0, _JOIN_FRAGMENTS)
                )
                arcs[start:stop] = [
                    [(span[start:stop], keep_cost), ("", drop_cost)],
                    *[[("", 0.0)]] * (stop - start - 1),
                ]
        return arcs

    def _origins(self, span: str, pos: int) -> list[Arc]:
        char = span[pos]
        code_point = min(ord(span[pos]), _CODE_POINT_LIMIT)
        kind = self.alphabet.kinds.data[code_point]
        if kind in (_LETTER, _SPACE, _OTHER):
            return [(char, 0.0)]
        if kind == _LOOKALIKE:
            return [
                (char, _READ_AS_ITSELF),
                *((letter, _READ_AS_LETTER) for letter in LEET_SUBSTITUTIONS[char]),
            ]
        if kind == _STYLED:
            return [
                (string.ascii_lowercase[self.alphabet.symbols[code_point] - 1], 0.0)
            ]
        if kind == _INVISIBLE:
            return [("", 0.0)]

        neighbors = set(span[max(pos - 3, 0) : pos] + span[pos + 1 : pos + 4])
        if kind == _TWIN and not neighbors.isdisjoint(string.ascii_lowercase):
            return [(char, _READ_AS_ITSELF), (HOMOGLYPHS[char], _READ_AS_LETTER)]
        if kind == _TWIN or not pos:
            return [(char, 0.0)]
        if char in neighbors:
            return [(char, _KEEP_GAP), ("", _DROP_GAP)]
        if char == MASK_CHAR:
            letter_arcs = [
                (letter, _READ_AS_LETTER) for letter in string.ascii_lowercase
            ]
            return [(char, _KEEP_GAP), ("", _DROP_LONE_SIGN), *letter_arcs]
        return [(char, 0.0), ("", _DROP_LONE_SIGN)]

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span. The state is the last three symbols and resets at a boundary."""
        costs = self.costs.data
        symbols = self.alphabet.symbols.data
        best = {0: (0.0, None)}
        for candidates in self.lattice(span):
            next_best = {}
            for candidate, channel_cost in candidates:
                symbol = (
                    symbols[min(ord(candidate[0]), _CODE_POINT_LIMIT)]
                    if candidate
                    else None
                )
                for state, (cost, path) in best.items():
                    cost += channel_cost
                    if symbol is not None and (ngram := state << _BITS | symbol):
                        cost += costs[ngram]
                        state = ngram % _CONTEXTS if symbol else 0
                    if state not in next_best or cost < next_best[state][0]:
                        next_best[state] = cost, (path, candidate)
            best = next_best
        _, path = best[
            min(
                best,
                key=lambda state: best[state][0]
                + (costs[state << _BITS] if state else 0),
            )
        ]
        backtrace = []
        while path:
            path, candidate = path
            backtrace.append(candidate)
        return "".join(reversed(backtrace))


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Compute interpolated conditional probabilities, giving lower orders more weight in rarer contexts."""
    ngram_counts = counts.reshape((_SYMBOLS,) * _ORDER).astype(float)
    probabilities = 1 / _SYMBOLS
    for order in range(1, _ORDER + 1):
        order_counts = ngram_counts.sum(axis=tuple(range(_ORDER - order)))
        context_counts = order_counts.sum(axis=-1, keepdims=True)
        prior_weight = 10 + 0.1 * context_counts
        probabilities = (order_counts + prior_weight * probabilities) / (
            context_counts + prior_weight
        )
    return probabilities


def count_ngrams(alphabet: Alphabet, texts: list[str]) -> np.ndarray:
    """Count the symbol 4-grams within words, padding each word with boundary symbols."""
    symbols = alphabet.symbols.take(
        to_code_points(" ".join([*texts, ""])), mode="clip"
    ).astype(np.uint32)
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER):
        in_word[lag:] &= symbols[:-lag] != 0
        ngrams[lag:] |= (symbols[:-lag] << _BITS * lag) * in_word[lag:]
    counts = np.bincount(ngrams, minlength=_SYMBOLS * _CONTEXTS)
    counts[0] = 0
    return counts


def fit_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Fit the language model on `text`. Null and empty texts are ignored, and empty input gives a uniform model."""
    alphabet = Alphabet()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(_SYMBOLS * _CONTEXTS, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                partial_counts += count_ngrams(alphabet, texts.to_pylist())
        yield pa.record_batch(
            {
                "gram": np.flatnonzero(partial_counts),
                "count": partial_counts[partial_counts > 0],
            }
        )

    partial_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "gram long, count long"
    )
    totals = (
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_SYMBOLS * _CONTEXTS, np.int64)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return Deobfuscator(alphabet, counts)
