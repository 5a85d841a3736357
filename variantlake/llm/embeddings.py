"""Near-duplicate detection for embedding vectors, using a pivot-permutation index.

Each vector's signature is its nearest pivots, in order, and the vector is added to the inverted lists of the
first few. Two vectors in the same list are candidates if their signatures share enough pivots, and are linked
if their exact cosine similarity reaches the threshold. There are no false positives, but links can be missed.

Embeddings often share a common direction, which makes all pivots look alike, so pivots are ranked against
mean-centered vectors (residuals). Linked vectors are less similar after centering, so the index is expanded
until trial pairs exactly at the threshold reach the target recall. More similar pairs are rarely missed.

By the triangle inequality, vectors within half the threshold angle of a pivot form a clique. A large cluster
of near duplicates contains a pivot, so nearly all of its pairs are linked without being compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from variantlake.llm.batches import make_list_array
from variantlake.llm.tiles import (
    Incidence,
    Pairs,
    link_cliques,
    link_tiles,
    needs_comparison,
    overlap_counts,
    with_components,
)
from variantlake.llm.vectors import (
    MAX_CELLS_PER_BATCH,
    group_by_length,
    draw_sample,
    is_finite_nonzero,
    iter_row_slices,
    to_scaled_matrix,
    normalize_rows,
)
from variantlake.operators.frames import repartition_by_key, stage_lookup
from variantlake.session import shuffle_cleanup, share
from variantlake.sources.scratch import stage, stage_with_metrics

_INVERTED_LIST_KEY = ["pivot", "length"]
# The index expansion factors to try, and the number of trial pairs used to estimate the recall of each.
_EXPANSION_FACTORS = 1, 1.5, 2, 3, 4, 5, 6, 8, 12
_NUM_TRIALS = 500
# Upper bound on the rounding error of a cosine similarity.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PivotIndexConfig:
    """Settings for the pivot index.

    Pivots come from a sample of `pivot_factor` times the square root of the number of distinct vectors, capped
    at `max_pivots`. A vector's signature has `described_by` pivots, and it is indexed under the first
    `listed_under` of them. Candidates share at least `min_shared` pivots. Long lists are split into blocks of
    `block_rows`. The factor and both depths are scaled up together until pairs exactly at the threshold reach
    the target `recall`.
    """

    pivot_factor: float = 6.0
    max_pivots: int = 16_384
    described_by: int = 16
    listed_under: int = 6
    min_shared: int = 3
    block_rows: int = 1024
    recall: float = 0.93


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Link the vectors (vec_id, embedding) whose double-precision cosine similarity is at least `threshold`.

    Returns vec_id, n_links (the number of directly linked vectors), component_id (the lowest id in the
    connected component) and `kept`, which flags that lowest id. Identical vectors are always linked.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked. Vectors of
    different lengths are never linked to each other. Duplicate rows count as one vector. An id with several
    distinct vectors gets a row for each. A null id is never linked, has a null component and is kept.
    Other columns are ignored, and empty input returns no rows.
    """
    with shuffle_cleanup(vectors.sparkSession):
        items = stage(_fingerprint_vectors(vectors))
        rows, metrics = stage_with_metrics(_deduplicate_vectors(items), rows=count("*"))
        pivots = _choose_pivots(rows, metrics["rows"], threshold, index)
        signatures = stage(
            _assign_pivots(
                repartition_by_key(rows.drop("fingerprint"), "row"), pivots, threshold
            )
        )
        signatures = _assign_groups(signatures, index.block_rows)

        def find_links(left: pa.RecordBatch, right: pa.RecordBatch) -> Pairs:
            a, b = _candidates(
                left, right, min(index.min_shared, len(left["nearest"][0]))
            )
            is_match = (
                _cosine_similarities(
                    to_scaled_matrix(left["vector"]),
                    to_scaled_matrix(right["vector"]),
                    a,
                    b,
                )
                >= threshold
            )
            return a[is_match], b[is_match]

        links = link_tiles(
            *_build_probes_and_groups(signatures, index),
            find_links,
            within=_INVERTED_LIST_KEY,
        )
        components = with_components(
            items, rows.drop("vector"), links.union(link_cliques(signatures))
        )
    is_representative = col("item_id").eqNullSafe(col("component_id"))
    return components.select(
        col("item_id").alias("vec_id"),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )


def _fingerprint_vectors(vectors: DataFrame) -> DataFrame:
    can_link = isnotnull("vec_id") & is_finite_nonzero("embedding")
    fingerprint = struct(
        xxhash64("embedding").alias("a"), xxhash64(lit(1), "embedding").alias("b")
    )
    key_columns = col("vec_id").cast("long").alias("item_id"), when(
        can_link, fingerprint
    ).alias("fingerprint")
    return (
        vectors.select(*key_columns, "embedding")
        .groupBy("item_id", "fingerprint")
        .agg(first("embedding").alias("vector"))
    )


def _deduplicate_vectors(items: DataFrame) -> DataFrame:
    return (
        items.where(isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(
            F.min("item_id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .withColumn("row", monotonically_increasing_id())
    )


@dataclass(frozen=True)
class _Pivots:
    """The pivots for one vector length, stored as unit `vectors` and as `directions` from the centroid."""

    centre: np.ndarray
    vectors: np.ndarray
    directions: np.ndarray
    described_by: int = 1
    listed_under: int = 1

    @classmethod
    def single(cls, length: int) -> "_Pivots":
        """Create a single-pivot index, which puts all vectors in one list for brute-force comparison."""
        vector = normalize_rows(np.ones((1, length), np.float32))
        return cls(np.zeros(length, np.float32), vector, vector)

    def nearest(self, residuals: np.ndarray) -> np.ndarray:
        """Return the nearest pivot ids for each residual (unit vector minus centroid), closest first."""
        depth = min(self.described_by, len(self.directions))

        def rank_pivots(chunk: np.ndarray) -> np.ndarray:
            distance = -chunk.astype(np.float32) @ self.directions.T
            nearest = np.argpartition(distance, depth - 1, axis=1)[:, :depth]
            return np.take_along_axis(
                nearest, np.argsort(np.take_along_axis(distance, nearest, 1), axis=1), 1
            )

        return np.vstack(
            list(map(rank_pivots, iter_row_slices(residuals, len(self.directions))))
        ).astype(np.int32)

    def recall(self, left: np.ndarray, right: np.ndarray, min_shared: int) -> float:
        """Return the fraction of the given residual pairs that would become candidates."""
        is_same_pivot = (
            self.nearest(left)[:, :, None] == self.nearest(right)[:, None, :]
        )
        shares_list = is_same_pivot[:, : self.listed_under, : self.listed_under].any(
            axis=(1, 2)
        )
        return np.mean(
            shares_list
            & (is_same_pivot.sum(axis=(1, 2)) >= min(min_shared, len(self.directions)))
        )


def _choose_pivots(
    rows: DataFrame, n_rows: int, threshold: float, index: PivotIndexConfig
) -> dict[int, _Pivots]:
    """Draw one sample, group it by vector length, and fit pivots for each length."""
    sample_size = min(
        index.max_pivots,
        math.ceil(_EXPANSION_FACTORS[-1] * index.pivot_factor * math.sqrt(n_rows)),
        n_rows,
    )
    sampled_rows = draw_sample(
        rows.select("fingerprint", "vector"), col("fingerprint.a"), sample_size, n_rows
    )
    samples = {
        length: normalize_rows(to_scaled_matrix(batch["vector"])).astype(np.float32)
        for length, batch in sampled_rows.items()
    }
    return {
        length: _fit_pivots(
            sample, n_rows * len(sample) / sample_size, threshold, index
        )
        for length, sample in samples.items()
    }


def _fit_pivots(
    sample: np.ndarray, n_rows: float, threshold: float, index: PivotIndexConfig
) -> _Pivots:
    """Fit the smallest index that reaches the target recall.

    Falls back to comparing all pairs if linked vectors are not similar enough for any expansion to reach it.
    """
    n_pivots = math.ceil(index.pivot_factor * math.sqrt(n_rows))
    # Exclude near duplicates so that a large cluster cannot skew the centroid.
    centroid = sample[:n_pivots][_is_well_separated(sample[:n_pivots], threshold)].mean(
        axis=0
    )
    directions = normalize_rows(sample - centroid)
    baseline_cosine = float(centroid @ centroid)
    residual_cosine = max(
        (threshold - baseline_cosine) / max(1 - baseline_cosine, _ROUNDING_TOLERANCE), 0
    )
    trials = directions[-_NUM_TRIALS:]
    orthogonal = np.roll(trials, 1, axis=0)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * trials).sum(axis=1, keepdims=True) * trials
    )
    neighbors = (
        residual_cosine * trials
        + math.sqrt(1 - min(residual_cosine, 1) ** 2) * orthogonal
    )
    for factor in _EXPANSION_FACTORS:
        # Drop near-duplicate pivots, since noise would determine their ranking.
        pivot_idx = np.flatnonzero(
            _is_well_separated(
                directions[: math.ceil(factor * n_pivots)], 2 * threshold - 1
            )
        )
        depths = (
            math.ceil(factor * depth)
            for depth in (index.described_by, index.listed_under)
        )
        pivots = _Pivots(centroid, sample[pivot_idx], directions[pivot_idx], *depths)
        if pivots.recall(trials, neighbors, index.min_shared) >= index.recall:
            return pivots
    return _Pivots.single(len(centroid))


def _is_well_separated(vectors: np.ndarray, max_cosine: float) -> np.ndarray:
    """Return a mask of the unit vectors whose cosine similarity to every earlier vector is below `max_cosine`."""
    chunks = iter_row_slices(np.arange(len(vectors)), len(vectors))
    is_near = (
        np.tril(
            vectors[chunk] @ vectors[: chunk[-1]].T >= max_cosine, chunk[0] - 1
        ).any(axis=1)
        for chunk in chunks
    )
    return ~np.concatenate(list(is_near))


def _assign_pivots(
    rows: DataFrame, pivots_by_length: dict[int, _Pivots], threshold: float
) -> DataFrame:
    """Add each vector's `nearest` pivots, inverted `lists` and `centre`.

    `centre` identifies the nearest pivot if it is within half the threshold angle, and is null otherwise.
    """
    broadcast_pivots = share(rows.sparkSession, pivots_by_length)
    clique_threshold = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE

    def assign_batch(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
        pivots = broadcast_pivots.value.get(length) or _Pivots.single(length)
        row_idx = np.arange(batch.num_rows)
        vectors = to_scaled_matrix(batch["vector"])
        nearest = pivots.nearest(normalize_rows(vectors) - pivots.centre)
        for name, pivot_ids in ("nearest", nearest), (
            "lists",
            nearest[:, : pivots.listed_under],
        ):
            batch = batch.append_column(
                name,
                make_list_array(
                    np.arange(len(row_idx) + 1) * pivot_ids.shape[1], pivot_ids.ravel()
                ),
            )
        in_clique = (
            _cosine_similarities(
                vectors,
                pivots.vectors[nearest[:, 0]].astype(np.float64),
                row_idx,
                row_idx,
            )
            >= clique_threshold
        )
        return batch.append_column(
            "centre", pa.array(nearest[:, 0] + np.int64(length << 32), mask=~in_clique)
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, group_rows in (
            group for batch in batches for group in group_by_length(batch)
        ):
            yield from (
                assign_batch(chunk, length)
                for chunk in iter_row_slices(group_rows, length)
            )

    added_fields = "nearest array<int>, lists array<int>, centre long"
    return rows.mapInArrow(
        assign_partition, f"{rows.schema.toNullable().toDDL()}, {added_fields}"
    )


def _assign_groups(signatures: DataFrame, block_rows: int) -> DataFrame:
    """Add `group`: a negative clique id if more than `block_rows` vectors share the row's `centre`, otherwise 0."""
    large_clusters = (
        signatures.dropna(subset="centre")
        .groupBy("centre")
        .count()
        .where(col("count") > block_rows)
    )
    cliques = stage_lookup(
        large_clusters.select("centre", (-1 - col("centre")).alias("group")),
        row_bytes=24,
    )
    return signatures.join(cliques, "centre", "left").fillna(0, "group").drop("centre")


def _build_probes_and_groups(
    signatures: DataFrame, index: PivotIndexConfig
) -> tuple[DataFrame, DataFrame]:
    """Return a probe row per vector, inverted list and group to compare against, and each group's block count."""
    postings = signatures.withColumns(
        {"length": size("vector"), "pivot": explode("lists")}
    )
    groups = stage(
        postings.groupBy(*_INVERTED_LIST_KEY, "group").agg(
            ceil(count("*") / index.block_rows).alias("blocks")
        )
    )
    multi_group_lists = (
        groups.groupBy(*_INVERTED_LIST_KEY)
        .agg(collect_list("group").alias("groups"))
        .where(size("groups") > 1)
    )
    multi_group_lists = stage_lookup(
        multi_group_lists, row_bytes=48 + 8 * size("groups")
    )
    other_group = explode(coalesce("groups", array("group")))
    probes = (
        postings.join(multi_group_lists, _INVERTED_LIST_KEY, "left")
        .withColumn("other", other_group)
        .drop("groups")
    )
    return probes.where(needs_comparison()), groups


def _candidates(left: pa.RecordBatch, right: pa.RecordBatch, min_shared: int) -> Pairs:
    """Return the pairs that share at least `min_shared` pivots.

    To avoid duplicates, a pair that occurs in several lists is only returned for the lowest pivot id.
    """
    pivot = left["pivot"][0].as_py()
    lists = (Incidence.of(side["lists"]) for side in (left, right))
    n_earlier_lists = overlap_counts(
        *(side.where(side.columns < pivot) for side in lists)
    )
    n_shared = overlap_counts(
        Incidence.of(left["nearest"]), Incidence.of(right["nearest"])
    )
    return np.nonzero((n_shared >= min_shared) & (n_earlier_lists == 0))


def _cosine_similarities(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    if len(a) * left.shape[1] > MAX_CELLS_PER_BATCH:
        dot_products = (left @ right.T)[a, b]
    else:
        dot_products = np.einsum("ij,ij->i", left[a], right[b])
    return dot_products / np.sqrt(
        np.square(left).sum(axis=1)[a] * np.square(right).sum(axis=1)[b]
    )
