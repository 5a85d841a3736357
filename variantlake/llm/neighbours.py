"""Approximate nearest neighbours by cosine similarity, using inverted lists (IVF) and an adaptive dimension scan.

Each vector is assigned to the list of its nearest centroid. The number of lists a query must probe depends
on how clustered the vectors are, so the index tunes it against an exact search for a sample of its own rows.

The lists are concatenated and split into equal-sized *segments*, so a task handles many short lists or part
of a long one. A query is shuffled once to each segment containing any of its lists, and streamed against it.

With a large group of identical vectors, each of its queries would be sent to each of its segments. To avoid
this, queries are deduplicated, and only the lowest ids of identical rows are scanned, as no other could win a tie.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    struct,
    xxhash64,
)

from variantlake.llm.batches import (
    split_batches_by_key,
    make_list_array,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from variantlake.llm.dimension_scan import Scan, IndexSegment
from variantlake.llm.vectors import (
    group_by_length,
    draw_sample,
    is_finite_nonzero,
    iter_row_slices,
    to_scaled_matrix,
    normalize_rows,
)
from variantlake.operators.frames import stage_lookup
from variantlake.session import share, run_concurrently
from variantlake.sources.scratch import stage

_SAMPLES_PER_LIST = 32
_KMEANS_ITERATIONS = 8
# If a vector length has fewer trial queries than this, all its lists are probed.
_MIN_TRIALS = 32
_MIN_SEGMENT_ROWS = 256
_SORT_COLUMNS = ["length", "segment", "is_query"]
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building an index. Every vector is indexed regardless of these values.

    The number of lists is roughly the square root of the row count. Centroids are fitted on a sample of
    32 vectors per list, capped at about `sample_values` components in total. An exact search finds the
    `tuned_for` nearest neighbours of `trials` separately sampled rows, and the probe count is tuned to
    reach the target `recall` on them. A task holds at most about `segment_values` components.
    """

    sample_values: int = 1 << 23
    trials: int = 256
    tuned_for: int = 5
    recall: float = 0.98
    segment_values: int = 1 << 21


@dataclass(frozen=True)
class InvertedLists:
    """Inverted lists for one vector length: their centroids, row counts and the number of probes per query."""

    centroids: np.ndarray
    sizes: np.ndarray
    probes: int
    segment_rows: int

    def visits(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each query once per `segment` with the `lists` to probe there, covering over k rows in total if possible."""
        offsets = sizes_to_offsets(self.sizes)
        first_segments = offsets[:-1] // self.segment_rows
        spans = np.where(
            self.sizes > 0,
            (offsets[1:] - 1) // self.segment_rows - first_segments + 1,
            0,
        )
        n_segments = offsets[-1] // self.segment_rows + 1
        for chunk in iter_row_slices(
            queries, len(self.sizes) + n_segments * self.centroids.shape[1]
        ):
            nearest = np.argsort(
                -_to_unit_vectors(chunk) @ self.centroids.T, axis=1, kind="stable"
            )
            rows_before = np.cumsum(self.sizes[nearest], axis=1) - self.sizes[nearest]
            query_indices, ranks = np.nonzero(
                (np.arange(len(self.sizes)) < self.probes) | (rows_before <= k)
            )
            list_ids = nearest[query_indices, ranks]
            routing_keys = np.repeat(
                query_indices, spans[list_ids]
            ) << 32 | concat_ranges(first_segments[list_ids], spans[list_ids])
            order = np.argsort(routing_keys)
            routing_keys = routing_keys[order]
            list_ids = np.repeat(list_ids, spans[list_ids])[order].astype(np.int32)
            starts = np.flatnonzero(mark_run_starts(routing_keys))
            routed = chunk.take(routing_keys[starts] >> 32).append_column(
                "segment", pa.array(routing_keys[starts] & 0xFFFFFFFF)
            )
            yield routed.append_column(
                "lists", make_list_array(np.append(starts, len(routing_keys)), list_ids)
            )


@dataclass(frozen=True)
class VectorIndex:
    """An index of staged `rows` (vec_id, vector, length, list), with `InvertedLists` for each vector length."""

    rows: DataFrame
    lists: dict[int, InvertedLists]

    @classmethod
    def build(
        cls, vectors: DataFrame, config: IndexConfig = IndexConfig()
    ) -> "VectorIndex":
        """Eagerly index the vectors (vec_id, embedding). The index can be reused across searches."""
        spark = vectors.sparkSession
        valid_vectors = _filter_valid_vectors(vectors)
        n_rows, n_values = valid_vectors.agg(
            count("*"), coalesce(F.sum("length"), lit(1))
        ).first()
        sample_size = math.ceil(
            min(
                _SAMPLES_PER_LIST * math.sqrt(n_rows),
                config.sample_values * n_rows / n_values,
            )
        )
        sample, trials = run_concurrently(
            spark,
            lambda: draw_sample(valid_vectors, xxhash64("vec_id"), sample_size, n_rows),
            lambda: draw_sample(
                valid_vectors, xxhash64(lit(1), "vec_id"), config.trials, n_rows
            ),
        )
        centroids = {
            length: _fit_centroids(_to_unit_vectors(batch))
            for length, batch in sample.items()
        }
        rows = stage(_assign_lists(valid_vectors, centroids))
        trials = {
            length: batch
            for length, batch in trials.items()
            if len(batch) >= _MIN_TRIALS and length in centroids
        }
        sizes, probes = run_concurrently(
            spark,
            lambda: _count_list_sizes(rows),
            lambda: _tune_probe_counts(rows, centroids, trials, config),
        )

        def build_lists(length: int) -> InvertedLists:
            list_centroids = centroids.get(length, np.zeros((1, length), np.float32))
            values_per_task = max(
                n_values / spark.sparkContext.defaultParallelism,
                _MIN_SEGMENT_ROWS * length,
            )
            segment_rows = math.ceil(
                min(values_per_task, config.segment_values) / length
            )
            counts = np.array(
                [
                    sizes[length].get(list_id, 0)
                    for list_id in range(len(list_centroids))
                ]
            )
            return InvertedLists(
                list_centroids,
                counts,
                probes.get(length, len(list_centroids)),
                segment_rows,
            )

        return cls(rows, {length: build_lists(length) for length in sizes})

    def search(
        self, queries: DataFrame, k: int = 5, skip_own: bool = True, scan: Scan = Scan()
    ) -> DataFrame:
        """Find k approximate nearest neighbours per query (vec_id, embedding). `skip_own` excludes the query's own id."""
        if k < 1:
            raise ValueError("k must be at least 1")
        fingerprint = struct(
            xxhash64("vector").alias("a"), xxhash64(lit(1), "vector").alias("b")
        )
        queries, n_candidates = (
            _filter_valid_vectors(queries).withColumn("kind", fingerprint),
            k + skip_own,
        )
        index, distinct_queries = run_concurrently(
            self.rows.sparkSession,
            lambda: self._with_few_copies(k + 1),
            lambda: stage(
                queries.dropDuplicates(["kind"]).withColumn(
                    "vec_id", monotonically_increasing_id()
                )
            ),
        )
        nearest = _select_top_k(
            index._scan(distinct_queries.drop("kind"), n_candidates, False, scan),
            n_candidates,
        )
        query_window = Window.partitionBy("query_id")
        id_window = Window.partitionBy("query_id", "vec_id")
        nearest = nearest.withColumn(
            "others", count("*").over(query_window) - count("*").over(id_window)
        )
        nearest = stage(
            nearest.join(
                distinct_queries.selectExpr("vec_id AS query_id", "kind"), "query_id"
            ).drop("query_id")
        )
        candidates = queries.selectExpr("vec_id AS query_id", "kind").join(
            nearest, "kind"
        )
        candidates = candidates.select("query_id", "vec_id", "score")
        if not skip_own:
            return _select_top_k(candidates, k)
        # The extra candidate compensates for the self-match. Only ids with several rows can need a rescan.
        underfilled = nearest.where(col("others") < k)
        if not underfilled.isEmpty():
            rescan_queries = queries.join(
                underfilled, ["kind", "vec_id"], "left_semi"
            ).drop("kind")
            candidates = candidates.union(index._scan(rescan_queries, k, True, scan))
        return _select_top_k(candidates.where("query_id != vec_id"), k)

    def _with_few_copies(self, max_copies: int) -> "VectorIndex":
        """Return an index where lists larger than a segment keep only the `max_copies` lowest ids per distinct vector."""
        oversized_keys = [
            length << 32 | list_id
            for length, inverted_lists in self.lists.items()
            for list_id in np.flatnonzero(
                inverted_lists.sizes > inverted_lists.segment_rows
            ).tolist()
        ]
        if not oversized_keys:
            return self
        is_oversized = (shiftleft(col("length").cast("long"), 32) + col("list")).isin(
            oversized_keys
        )
        # Spark pushes the limit on this rank down to each task before the shuffle.
        rank = dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
        capped_rows = stage(
            self.rows.where(is_oversized)
            .withColumn("place", rank)
            .where(col("place") <= max_copies)
            .drop("place")
        )
        lists_by_length = {
            length: replace(inverted_lists, sizes=inverted_lists.sizes.copy())
            for length, inverted_lists in self.lists.items()
        }
        for inverted_lists in lists_by_length.values():
            inverted_lists.sizes[inverted_lists.sizes > inverted_lists.segment_rows] = 0
        for length, sizes in _count_list_sizes(capped_rows).items():
            lists_by_length[length].sizes[list(sizes)] = list(sizes.values())
        return VectorIndex(
            self.rows.where(~is_oversized).union(capped_rows), lists_by_length
        )

    def _scan(
        self, queries: DataFrame, k: int, skip_own: bool, scan: Scan
    ) -> DataFrame:
        """Return each query's top k rows from every segment it probes."""
        broadcast_lists = share(self.rows.sparkSession, self.lists)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for length, group in (
                item for batch in batches for item in group_by_length(batch)
            ):
                if length in broadcast_lists.value:
                    yield from broadcast_lists.value[length].visits(group, k)

        def scan_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_key = segment = None
            for (*key, is_query), runs in groupby(
                split_batches_by_key(batches, _SORT_COLUMNS), itemgetter(0)
            ):
                chunks = map(itemgetter(1), runs)
                if not is_query:
                    segment_key, segment = key, IndexSegment(
                        pa.concat_batches(list(chunks)), k, scan
                    )
                elif key == segment_key:
                    yield from (
                        matches
                        for chunk in chunks
                        for matches in segment.search(chunk, skip_own)
                    )

        routed_queries = queries.mapInArrow(
            route_queries,
            f"{queries.schema.toNullable().toDDL()}, segment long, lists array<int>",
        )
        combined = self._placed_rows().unionByName(
            routed_queries, allowMissingColumns=True
        )
        n_tasks = sum(
            inverted_lists.sizes.sum() / inverted_lists.segment_rows
            for inverted_lists in self.lists.values()
        )
        partitioned = combined.withColumn(
            "is_query", isnull("list").cast("int")
        ).repartitionById(
            max(math.ceil(n_tasks), 1), (col("segment") + col("length")).cast("int")
        )
        return partitioned.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(
            scan_segments, _NEIGHBOURS_SCHEMA
        )

    def _placed_rows(self) -> DataFrame:
        """Add each row's `segment`. A hash of its id sets its position in the list, so identical vectors also spread out."""
        list_ranges = [
            (length, list_id, offset, size, inverted_lists.segment_rows)
            for length, inverted_lists in self.lists.items()
            for list_id, (offset, size) in enumerate(
                zip(sizes_to_offsets(inverted_lists.sizes), inverted_lists.sizes)
            )
        ]
        table = pa.table(
            list(np.array(list_ranges, np.int64).reshape(-1, 5).T),
            ["length", "list", "first", "size", "step"],
        )
        list_lookup = stage_lookup(
            self.rows.sparkSession.createDataFrame(table), row_bytes=48
        )
        segment = expr("(first + pmod(xxhash64(2, vec_id), size)) div step").alias(
            "segment"
        )
        return self.rows.join(list_lookup, ["length", "list"]).select(
            *self.rows.columns, segment
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: IndexConfig | None = None,
    scan: Scan = Scan(),
) -> DataFrame:
    """Index the vectors (vec_id, embedding) and find the k nearest to each query (same schema), excluding its own id.

    Returns query_id, rank (1-based), vec_id and score. The score is the cosine similarity of the original
    vectors in double precision, and ties are broken by lowest vec_id. A true neighbour can be missed, but
    each query gets k rows, or all candidates if there are fewer.

    A vector is skipped if it is null, empty or zero, contains a null or non-finite component, or has a
    null id. Vectors are never truncated and are only compared with those of the same length. Duplicate rows
    count as one vector. If an id has several distinct vectors, each is a candidate, and as a query the id
    gets the rows nearest to any of them. Other columns are ignored. The result is empty if either input is.
    """
    return VectorIndex.build(vectors, config or IndexConfig(tuned_for=k)).search(
        queries, k, scan=scan
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = (
        candidates.repartition("query_id")
        .distinct()
        .select("query_id", rank.alias("rank"), "vec_id", "score")
    )
    return ranked.where(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    return rows.where(isnotnull("vec_id") & is_finite_nonzero("vector")).withColumn(
        "length", F.size("vector")
    )


def _to_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return normalize_rows(to_scaled_matrix(batch["vector"])).astype(np.float32)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (chunk @ centroids.T).argmax(axis=1)
            for chunk in iter_row_slices(vectors, len(centroids))
        ]
    )


def _fit_centroids(sample: np.ndarray) -> np.ndarray:
    """Run spherical k-means, initialized with the first vectors of a shuffled sample. Empty clusters are dropped."""
    centroids = sample[: math.ceil(len(sample) / _SAMPLES_PER_LIST)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(sample, centroids)
        order = np.argsort(assignments, kind="stable")
        centroids = normalize_rows(
            np.add.reduceat(
                sample[order], np.flatnonzero(mark_run_starts(assignments[order]))
            )
        )
    return centroids


def _assign_lists(rows: DataFrame, centroids: dict[int, np.ndarray]) -> DataFrame:
    """Add each row's `list`. A vector length too rare to appear in the sample gets a single list."""
    broadcast_centroids = share(rows.sparkSession, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, group in (
            item for batch in batches for item in group_by_length(batch)
        ):
            has_centroids = length in broadcast_centroids.value
            list_ids = (
                _nearest_centroids(
                    _to_unit_vectors(group), broadcast_centroids.value[length]
                )
                if has_centroids
                else np.zeros(len(group))
            )
            yield group.append_column("list", pa.array(list_ids.astype(np.int32)))

    return rows.mapInArrow(assign, rows.schema.toNullable().add("list", "integer"))


def _count_list_sizes(rows: DataFrame) -> dict[int, dict[int, int]]:
    """Count distinct ids by vector length and list. The sample size bounds the number of lists collected."""
    sizes = {}
    for length, list_id, size in (
        rows.groupBy("length", "list").agg(count_distinct("vec_id")).collect()
    ):
        sizes.setdefault(length, {})[list_id] = size
    return sizes


def _tune_probe_counts(
    rows: DataFrame,
    centroids: dict[int, np.ndarray],
    trials: dict[int, pa.RecordBatch],
    config: IndexConfig,
) -> dict[int, int]:
    """Return, per vector length, the number of lists the trial queries must probe to reach the target recall."""
    queries = {
        length: (batch["vec_id"].to_numpy(), _to_unit_vectors(batch))
        for length, batch in trials.items()
    }
    ground_truth = _find_exact_neighbours(rows, queries, config.tuned_for).toArrow()
    probes = {}
    lengths, trial_indices, list_ids = (
        ground_truth[name].to_numpy() for name in ("length", "trial", "list")
    )
    for length in np.unique(lengths).tolist():
        ranks = np.argsort(
            -queries[length][1] @ centroids[length].T, axis=1, kind="stable"
        ).argsort(axis=1)
        required_probes = (
            1 + ranks[trial_indices[lengths == length], list_ids[lengths == length]]
        )
        probes[length] = int(
            np.quantile(required_probes, config.recall, method="higher")
        )
    return probes


def _find_exact_neighbours(
    rows: DataFrame, queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int
) -> DataFrame:
    """Return the `list` of each exact top-k neighbour for a small query set, given as {length: (ids, unit vectors)}."""
    broadcast_queries = share(rows.sparkSession, queries)

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = {
            length: np.full((2, len(ids), k), -np.inf)
            for length, (ids, _) in broadcast_queries.value.items()
        }
        for length, group in (
            item
            for batch in batches
            for item in group_by_length(batch)
            if item[0] in top_k
        ):
            ids, vectors = broadcast_queries.value[length]
            for chunk in iter_row_slices(group, max(vectors.shape)):
                cosines = np.where(
                    ids[:, None] == chunk["vec_id"].to_numpy(),
                    -np.inf,
                    vectors @ _to_unit_vectors(chunk).T,
                )
                top_indices = np.argpartition(-cosines, min(k, len(chunk)) - 1, axis=1)[
                    :, :k
                ]
                merged = np.dstack(
                    [
                        top_k[length],
                        [
                            np.take_along_axis(cosines, top_indices, 1),
                            chunk["list"].to_numpy()[top_indices],
                        ],
                    ]
                )
                top_k[length] = np.take_along_axis(
                    merged, np.argsort(-merged[:1], axis=2)[:, :, :k], 2
                )
        for length, (cosines, list_ids) in top_k.items():
            valid_indices = np.nonzero(cosines > -np.inf)
            columns = (
                np.full(len(valid_indices[0]), length),
                valid_indices[0],
                list_ids[valid_indices].astype(np.int64),
                cosines[valid_indices],
            )
            yield pa.record_batch(list(columns), ["length", "trial", "list", "cosine"])

    candidates = rows.mapInArrow(
        find_partition_top_k, "length long, trial long, list long, cosine double"
    )
    rank = row_number().over(
        Window.partitionBy("length", "trial").orderBy(desc("cosine"), "list")
    )
    return candidates.withColumn("rank", rank).where(col("rank") <= k)
