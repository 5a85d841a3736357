"""Measure the divergence between the term distributions of each language's sources, in exact integer arithmetic.

A *group* is a (lang, source) combination. It gives each of the language's V vocabulary terms a smoothed *share*
in parts per billion, p = 1 + floor(10^9 (count + 1) / (N + V)), where N is its total count of vocabulary terms.
Relative to another share q, a term has the chi-square *score* floor((p - q)^2 / q).

A group is stored sparsely, as sorted arrays of (term id, count). The arrays of each unordered pair of groups
are co-grouped and intersected with galloping search. Terms in both groups are scored individually, terms in
only one from a histogram of counts, and terms in neither in a single step, in both directions.
Scores are additive over vocabulary blocks, so no task has to hold a whole group, however large it is.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from variantlake.llm.batches import (
    make_binary_array,
    get_offsets_and_bytes,
    get_list_sizes,
    sizes_to_offsets,
    concat_ranges,
    spans,
    split_words,
    sanitize_text,
)
from variantlake.llm.galloping import intersect
from variantlake.operators.frames import lookup_side, repartition_by_key, stage_lookup
from variantlake.session import shuffle_cleanup
from variantlake.sources.scratch import stage

SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_TASK_KEYS = ["lang", "block", "low_band", "high_band"]
_COUNTS_SCHEMA = "lang string, source string, term string, count long, documents long"
_SCORES_SCHEMA = "lang string, source string, item string, value long"
_MAX_COUNTS_PER_BATCH = 1 << 20
_MAX_IDS_PER_BATCH = 1 << 19
# Byte translation table for tokenizing: lowercases A-Z and maps non-letter ASCII to a space.
_TERM_BYTE_TABLE = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class TaskSizing:
    """Settings for the amount of work per task. They never affect results.

    A language's vocabulary is split into blocks of about `block_terms`, and its sources into bands of about
    `band_sources`. All pairs between two bands run in one task, so an array is shuffled once per band instead
    of once per pair.
    """

    block_terms: int = 16_384
    band_sources: int = 8


@dataclass(frozen=True)
class TermProfiles:
    """Term counts for each group, computed once and staged.

    `groups` has a row per lang and source with `n_terms` (V), `total` (N), and the language's `lang_total`
    and `n_sources`. `entries` has a row per group and vocabulary term that occurs in it: term, term_id, count
    and the language's `lang_count`.
    """

    groups: DataFrame
    entries: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = 3) -> "TermProfiles":
        """Build term profiles from documents (text, lang, source).

        A language's vocabulary consists of the terms that occur in at least `min_documents` of its documents.
        """
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        term_window = Window.partitionBy("lang", "term")
        counts = _count_terms_by_group(docs).withColumn(
            "entry", monotonically_increasing_id()
        )
        counts = counts.withColumns(
            {
                "term_id": F.min("entry").over(term_window),
                "lang_count": F.sum("count").over(term_window),
                "is_kept": F.sum("documents").over(term_window) >= min_documents,
            }
        )
        counts = counts.where("is_kept OR term = ''").withColumn(
            "is_first", expr("is_kept AND entry = term_id")
        )
        with shuffle_cleanup(docs.sparkSession):
            counts = stage(counts.drop("entry", "documents"))
            groups = stage_lookup(
                _compute_group_totals(counts),
                row_bytes=octet_length(concat(*_GROUP_KEYS)) + 96,
            )
        return cls(groups, counts.where("is_kept").drop("is_kept", "is_first"))

    def pair_divergences(self, tasks: TaskSizing = TaskSizing()) -> DataFrame:
        """Return each group's chi-square divergence from every other source (`item`) in its language."""
        groups = self.groups.withColumns(
            {
                "mass": col("total") + col("n_terms"),
                "blocks": greatest(ceil(col("n_terms") / tasks.block_terms), lit(1)),
                "bands": ceil(col("n_sources") / tasks.band_sources),
            }
        )
        arrays = _build_sorted_arrays(self.entries, groups).withColumn(
            "band", pmod(xxhash64("source"), "bands")
        )
        band = col("band")
        low = arrays.withColumns(
            {"low_band": band, "high_band": explode(sequence(band, col("bands") - 1))}
        )
        high = arrays.withColumns(
            {"low_band": explode(sequence(lit(0), band)), "high_band": band}
        )
        # Re-alias the columns so that Spark can disambiguate the two sides of the cogroup.
        low, high = (
            repartition_by_key(side.toDF(*side.columns), *_TASK_KEYS).groupBy(
                *_TASK_KEYS
            )
            for side in (low, high)
        )
        scores = low.cogroup(high).applyInArrow(
            _compute_pair_divergences, _SCORES_SCHEMA
        )
        return _rank_within_group(
            scores.groupBy(*_GROUP_KEYS, "item").agg(F.sum("value").alias("value"))
        )

    def telling_terms(self, top: int = 200) -> DataFrame:
        """Return each group's `top` overrepresented terms (`item`) relative to its language, by chi-square score."""
        shares = self.entries.join(self.groups, _GROUP_KEYS).withColumns(
            {
                "p": _compute_scaled_share("count", "total"),
                "q": _compute_scaled_share("lang_count", "lang_total"),
            }
        )
        overrepresented = shares.where("p > q").selectExpr(
            *_GROUP_KEYS, "term AS item", "(p - q) * (p - q) div q AS value"
        )
        return _rank_within_group(overrepresented).where(col("rank") <= top)


def source_divergence(
    docs: DataFrame,
    min_documents: int = 3,
    top: int = 200,
    tasks: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Compare each source of the documents (text, lang, source) with the other sources in its language.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Returns lang, source,
    part, item, value and rank: part `pair` holds the `pair_divergences`, and part `term` the `telling_terms`.
    Ranks start at 1 in descending order of value, with ties broken by item in ascending UTF-8 order.

    A null text, lang or source is treated as an empty string, and texts are never truncated. Every row counts
    as a document, including duplicates. Groups without terms are still compared, and in a language with an empty
    vocabulary all pairs have the value 0. Other columns are ignored, and empty input returns no rows.
    """
    profiles = TermProfiles.of(docs, min_documents)
    pairs = profiles.pair_divergences(tasks).withColumn("part", lit("pair"))
    terms = profiles.telling_terms(top).withColumn("part", lit("term"))
    return pairs.unionByName(terms).select(
        *_GROUP_KEYS, "part", "item", "value", "rank"
    )


def _compute_scaled_share(count_col: str, total_col: str) -> Column:
    # Above about nine billion, count * SCALE overflows a long and needs slower decimal arithmetic.
    long_expr, decimal_expr = (
        f"CAST({count_col} + 1 AS {dtype}) * {SCALE} div ({total_col} + n_terms)"
        for dtype in ("LONG", "DECIMAL(19)")
    )
    return expr(f"1 + if({count_col} < {2**63 // SCALE}, {long_expr}, {decimal_expr})")


def _rank_within_group(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
        ),
    )


def _count_terms_by_group(docs: DataFrame) -> DataFrame:
    """Compute term and document frequencies per group. Each group also gets a placeholder empty term with zero counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer += _count_batch(batch)
            if sum(map(len, buffer)) >= _MAX_COUNTS_PER_BATCH:
                yield from _merge_counts(buffer)
                buffer = []
        yield from _merge_counts(buffer) if buffer else ()

    texts = docs.select(
        *(sanitize_text(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    sums = (F.sum(name).alias(name) for name in ("count", "documents"))
    # Partition by language and term so that summing across sources later needs no second shuffle.
    return (
        texts.mapInArrow(count_partition, _COUNTS_SCHEMA)
        .repartition("lang", "term")
        .groupBy(*_GROUP_KEYS, "term")
        .agg(*sums)
    )


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    by_term = pa.Table.from_batches(counts).group_by(
        [*_GROUP_KEYS, "term"], use_threads=False
    )
    sums = by_term.aggregate([("count", "sum"), ("documents", "sum")])
    return sums.rename_columns(counts[0].schema.names).to_batches(1 << 16)


def _count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    langs, sources = (
        batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_KEYS
    )
    _, first_rows, group_of_row = np.unique(
        langs << 32 | sources, return_index=True, return_inverse=True
    )

    def build_batch(
        groups: np.ndarray, terms: pa.Array, counts: np.ndarray, doc_counts: np.ndarray
    ) -> pa.RecordBatch:
        key_columns = {
            name: batch[name].take(first_rows[groups]) for name in _GROUP_KEYS
        }
        return pa.record_batch(
            key_columns | {"term": terms, "count": counts, "documents": doc_counts}
        )

    zeros = np.zeros(len(first_rows), np.int64)
    yield build_batch(np.arange(len(zeros)), pa.repeat("", len(zeros)), zeros, zeros)

    offsets, data = get_offsets_and_bytes(batch["text"])
    offsets, terms = split_words(
        make_binary_array(offsets, _TERM_BYTE_TABLE[data]).view(pa.string())
    )
    row_of_term = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    packed_keys, counts = np.unique(
        row_of_term << 32 | terms.indices.to_numpy(), return_counts=True
    )
    packed_keys, key_idx = np.unique(
        group_of_row[packed_keys >> 32] << 32 | packed_keys & 0xFFFFFFFF,
        return_inverse=True,
    )
    decoded_terms = terms.dictionary.take(packed_keys & 0xFFFFFFFF)
    yield build_batch(
        packed_keys >> 32,
        decoded_terms,
        _sum_by_index(key_idx, counts, len(packed_keys)),
        np.bincount(key_idx),
    )


def _compute_group_totals(counts: DataFrame) -> DataFrame:
    total = F.sum(when(col("is_kept"), col("count")).otherwise(0))
    groups = counts.groupBy(*_GROUP_KEYS).agg(
        total.alias("total"), count_if("is_first").alias("firsts")
    )
    lang_aggs = {
        "n_terms": F.sum("firsts"),
        "lang_total": F.sum("total"),
        "n_sources": count("*"),
    }
    languages = groups.groupBy("lang").agg(
        *(agg.alias(name) for name, agg in lang_aggs.items())
    )
    return groups.join(lookup_side(languages), "lang").drop("firsts")


def _build_sorted_arrays(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Build each group's sorted `ids` and matching `counts` for every block of its language, including empty ones."""
    block_entries = entries.join(
        groups.select(*_GROUP_KEYS, "blocks"), _GROUP_KEYS
    ).select(
        *_GROUP_KEYS,
        pmod(xxhash64("term_id"), "blocks").alias("block"),
        struct("term_id", "count").alias("entry"),
    )
    placeholders = groups.select(
        *_GROUP_KEYS, explode(sequence(lit(0), col("blocks") - 1)), lit(None)
    )
    # A block's entries are spread across partitions, so map-side aggregation would not reduce the shuffle.
    blocks = (
        block_entries.union(placeholders)
        .repartition(*_GROUP_KEYS, "block")
        .groupBy(*_GROUP_KEYS, "block")
    )
    arrays = blocks.agg(sort_array(collect_list("entry")).alias("entries"))
    arrays = arrays.selectExpr(
        *_GROUP_KEYS, "block", "entries.term_id AS ids", "entries.count AS counts"
    )
    return arrays.join(
        groups.select(*_GROUP_KEYS, "n_terms", "mass", "bands"), _GROUP_KEYS
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the values by index. Unlike a weighted `bincount`, this uses integer arithmetic."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compute_shares(counts: np.ndarray, smoothed_totals: np.ndarray) -> np.ndarray:
    """Compute the same shares as `_compute_scaled_share`, using Python integers to avoid overflow."""
    return (
        1
        + SCALE
        * (counts.astype(object) + 1)
        // np.maximum(smoothed_totals, 1).astype(object)
    ).astype(np.int64)


class _BlockArrays:
    """The concatenated arrays of several groups in one block. A *level* is a distinct count value within a group."""

    def __init__(self, rows: pa.RecordBatch):
        self.sizes = get_list_sizes(rows["ids"]).astype(np.int64)
        self.offsets = sizes_to_offsets(self.sizes)
        self.ids = rows["ids"].flatten().to_numpy()
        counts = rows["counts"].flatten().dictionary_encode()
        smoothed_totals = rows["mass"].to_numpy()
        packed_keys = (
            np.repeat(np.arange(rows.num_rows), self.sizes) << 32
            | counts.indices.to_numpy()
        )
        levels, level_of_term, self.level_terms = np.unique(
            packed_keys, return_inverse=True, return_counts=True
        )
        self.level_offsets = (levels >> 32).searchsorted(np.arange(rows.num_rows + 1))
        self.level_shares = _compute_shares(
            counts.dictionary.to_numpy()[levels & 0xFFFFFFFF],
            smoothed_totals[levels >> 32],
        )
        self.shares = self.level_shares[level_of_term]
        self.unused_shares = _compute_shares(
            np.zeros_like(smoothed_totals), smoothed_totals
        )

    def prices(self, short: np.ndarray, long: np.ndarray, n_terms: int) -> np.ndarray:
        """Return the chi-square scores of group pairs in two rows: `short` against `long`, and the reverse."""
        n_pairs, (pair_idx, short_pos, long_pos) = len(short), intersect(
            self.ids, self.offsets, short, long
        )
        common_short = self.shares[short_pos]
        common_long = self.shares[long_pos]
        unused_short = self.unused_shares[short]
        unused_long = self.unused_shares[long]
        n_absent = (
            n_terms
            - self.sizes[short]
            - self.sizes[long]
            + np.bincount(pair_idx, minlength=n_pairs)
        )

        def score_both_directions(
            pairs: np.ndarray,
            p: np.ndarray,
            q: np.ndarray,
            weights: np.ndarray | int = 1,
        ) -> np.ndarray:
            return np.stack(
                [
                    _sum_by_index(pairs, weights * _chi_square_term(*shares), n_pairs)
                    for shares in ((p, q), (q, p))
                ]
            )

        def score_exclusive_terms(
            groups: np.ndarray, common_shares: np.ndarray, unused_shares: np.ndarray
        ) -> np.ndarray:
            n_levels = np.diff(self.level_offsets)[groups]
            pairs = np.repeat(np.arange(n_pairs), n_levels)
            levels = concat_ranges(self.level_offsets[groups], n_levels)
            total_scores = score_both_directions(
                pairs,
                self.level_shares[levels],
                unused_shares[pairs],
                self.level_terms[levels],
            )
            return total_scores - score_both_directions(
                pair_idx, common_shares, unused_shares[pair_idx]
            )

        return (
            score_both_directions(pair_idx, common_short, common_long)
            + score_exclusive_terms(short, common_short, unused_long)
            + score_exclusive_terms(long, common_long, unused_short)[::-1]
            + score_both_directions(
                np.arange(n_pairs), unused_short, unused_long, n_absent
            )
        )


def _compute_pair_divergences(task: tuple, low: pa.Table, high: pa.Table) -> pa.Table:
    """Compute one block's contribution to the divergence of each pair of groups across two bands, or within one."""
    _, block, low_band, high_band = (value.as_py() for value in task)
    if low_band == high_band:
        rows, (a, b) = low, np.triu_indices(low.num_rows, 1)
    else:
        rows = pa.concat_tables(
            [low, high.select(low.column_names)], promote_options="default"
        )
        a, b = np.mgrid[: low.num_rows, low.num_rows : rows.num_rows].reshape(2, -1)
    (rows,) = rows.combine_chunks().to_batches()
    arrays = _BlockArrays(rows)
    short, long = np.where(arrays.sizes[a] <= arrays.sizes[b], [a, b], [b, a])
    # Block 0 counts the whole vocabulary as absent, and every block subtracts the terms present in either group.
    n_terms = 0 if block else rows["n_terms"][0].as_py()
    scores = np.zeros((2, len(short)), np.int64)
    for start, stop in spans(arrays.sizes[short], _MAX_IDS_PER_BATCH):
        scores[:, start:stop] = arrays.prices(
            short[start:stop], long[start:stop], n_terms
        )
    group_idx = np.concatenate([short, long])
    other_idx = np.concatenate([long, short])
    key_columns = {name: rows[name].take(group_idx) for name in _GROUP_KEYS}
    return pa.table(
        key_columns | {"item": rows["source"].take(other_idx), "value": scores.ravel()}
    )
