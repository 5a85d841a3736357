"""Fill-in-the-middle (FIM) transformation: move a span of each document to its end, so that a model learns to infill.

Texts are split at token boundaries, where a token is a run of ASCII letters or any other single character.
Each task fits a `RankIndex` to the token boundaries of the current batch and looks up the sampled boundaries.
Python returns offsets rather than text; Spark splits and reassembles the texts without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from variantlake.functions.text import ColumnOrName, column
from variantlake.llm.batches import get_offsets_and_bytes, sanitize_text
from variantlake.llm.rank_index import RankIndex

# Sentinel tokens that mark the start of each part of a transformed text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_OUTPUT_COLUMNS = "n", "form", "prefix_chars", "middle_chars", "output"
_SPLIT_POINTS_TYPE = pa.struct(
    {"n": pa.int64(), "prefix_end": pa.int64(), "middle_end": pa.int64()}
)
# Bytes covered by each `RankIndex`. They may span many texts or only part of one.
_INDEX_BYTES = 1 << 17


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` of the documents are transformed, and `suffix_first_percent` of those put the suffix first.

    Sampling depends only on the `seed` and the document id, so it is deterministic across runs and partitions.
    """

    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add `n` (the token count), `form`, `prefix_chars`, `middle_chars` and `output` to documents (doc_id, text).

    Form psm outputs `<P>`prefix`<S>`suffix`<M>`middle, and spm outputs `<S>`suffix`<P>`prefix`<M>`middle.
    Form plain outputs the text unchanged, with null lengths. It applies to unsampled documents, empty texts
    and texts that contain a sentinel token, so `restored` always round-trips exactly.

    A null text is treated as empty, and invalid UTF-8 bytes become U+FFFD. Texts are never truncated. Equal split
    points give an empty middle. A null id is hashed as an empty id, and duplicate rows are kept and split identically.
    Other columns pass through, but those named like an output column are replaced. Empty input returns no rows.
    """
    digest = sha2(
        concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string")), 256
    )
    rows = docs.drop(*_OUTPUT_COLUMNS).select(
        struct("*").alias("doc"), sanitize_text().alias("text"), digest.alias("digest")
    )
    first_draw, second_draw, fim_draw, order_draw = (
        conv(substring("digest", pos, 8), 16, 10).cast("long") for pos in (1, 9, 17, 25)
    )

    text = col("text")
    is_ineligible = (
        (text == "")
        | text.contains(PREFIX)
        | text.contains(SUFFIX)
        | text.contains(MIDDLE)
    )
    form = (
        when((fim_draw % 100 >= config.percent) | is_ineligible, "plain")
        .when(order_draw % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    rows = rows.withColumns(
        {
            "form": form,
            "cuts": _compute_split_points.asNondeterministic()(
                text, first_draw, second_draw
            ),
        }
    )

    text_bytes = text.cast("binary")
    prefix_end = col("cuts.prefix_end")
    middle_end = col("cuts.middle_end")
    prefix = substr(text_bytes, lit(1), prefix_end).cast("string")
    middle = substr(text_bytes, prefix_end + 1, middle_end - prefix_end).cast("string")
    suffix = substr(text_bytes, middle_end + 1).cast("string")
    is_transformed = col("form") != "plain"
    output = (
        when(
            col("form") == "psm",
            concat(lit(PREFIX), prefix, lit(SUFFIX), suffix, lit(MIDDLE), middle),
        )
        .when(
            is_transformed,
            concat(lit(SUFFIX), suffix, lit(PREFIX), prefix, lit(MIDDLE), middle),
        )
        .otherwise(text)
    )
    return rows.select(
        "doc.*",
        "cuts.n",
        "form",
        when(is_transformed, length(prefix).cast("long")).alias("prefix_chars"),
        when(is_transformed, length(middle).cast("long")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: ColumnOrName = "output", form: ColumnOrName = "form") -> Column:
    """Reconstruct the original text from the output of `fill_in_middle`."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return substring_index(substring_index(output, end_token, 1), start_token, -1)

    middle = substring_index(output, MIDDLE, -1)
    return (
        when(
            column(form) == "psm",
            concat(
                extract_between(PREFIX, SUFFIX), middle, extract_between(SUFFIX, MIDDLE)
            ),
        )
        .when(
            column(form) == "spm",
            concat(
                extract_between(PREFIX, MIDDLE), middle, extract_between(SUFFIX, PREFIX)
            ),
        )
        .otherwise(column(output))
    )


class TokenIndex:
    """Maps token ranks to start offsets in the concatenated bytes of a batch of texts. Ranks span the whole batch.

    `firsts` holds the rank of each text's first token, followed by the rank of the end of the last text.
    """

    def __init__(self, offsets: np.ndarray, data: np.ndarray):
        self.parts = []
        part_start_ranks = [0]
        text_start_ranks = []
        for start in range(0, len(data) + 1, _INDEX_BYTES):
            text_offsets = offsets[
                offsets.searchsorted(start) : offsets.searchsorted(start + _INDEX_BYTES)
            ]
            boundaries = _find_token_boundaries(data, start, text_offsets)
            text_start_ranks.append(
                part_start_ranks[-1] + boundaries.searchsorted(text_offsets)
            )
            part_start_ranks.append(part_start_ranks[-1] + len(boundaries))
            self.parts.append(RankIndex.fit(boundaries))
        self.part_firsts = np.array(part_start_ranks)
        self.firsts = np.concatenate(text_start_ranks)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        byte_offsets = np.empty_like(ranks)
        parts = self.part_firsts.searchsorted(ranks, "right") - 1
        for part in np.unique(parts):
            byte_offsets[parts == part] = self.parts[part].offsets(
                ranks[parts == part] - self.part_firsts[part]
            )
        return byte_offsets


def _find_token_boundaries(
    data: np.ndarray, start: int, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the offsets where a token starts or a text ends, within the `_INDEX_BYTES` bytes from `start`."""
    window = np.zeros(min(_INDEX_BYTES, len(data) + 1 - start) + 1, np.uint8)
    lookbehind = min(start, 1)
    chunk = data[start - lookbehind : start + _INDEX_BYTES]
    window[1 - lookbehind :][: len(chunk)] = chunk
    is_letter = (window | 0x20) - ord("a") < 26
    is_continuation = (is_letter[1:] & is_letter[:-1]) | (window[1:] >> 6 == 0b10)
    is_continuation[text_offsets - start] = False
    return start + np.flatnonzero(~is_continuation)


@arrow_udf(from_arrow_type(_SPLIT_POINTS_TYPE))
def _compute_split_points(
    texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
) -> pa.Array:
    """Return each text's token count and the sorted byte offsets of the two boundaries selected by its draws."""
    offsets, data = get_offsets_and_bytes(texts)
    index = TokenIndex(offsets, data)
    n_tokens = np.diff(index.firsts)
    ranks = np.sort(
        np.stack([first_draws.to_numpy(), second_draws.to_numpy()]) % (n_tokens + 1),
        axis=0,
    )
    split_points = index.offsets(index.firsts[:-1] + ranks) - offsets[:-1]
    return pa.StructArray.from_arrays(
        [n_tokens, *split_points], fields=list(_SPLIT_POINTS_TYPE)
    )
