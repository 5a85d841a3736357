import math

import numpy as np
import pytest

from tests.llm.support import (
    frame,
    sort_rows,
    read_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from variantlake.llm import jobs
from variantlake.llm.dimension_scan import Scan, rotate, filter_candidate_pairs
from variantlake.llm.neighbours import IndexConfig, VectorIndex, find_nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def recall(result, vectors, query_stride=50, k=5):
    """Return the mean recall@k. Also validate each query's ranks, scores and ordering."""
    rows_by_query, recalls = {}, []
    for query_id, *neighbour in sorted(collect_sorted_tuples(result)):
        rows_by_query.setdefault(query_id, []).append(neighbour)
    assert list(rows_by_query) == list(range(0, len(vectors), query_stride))
    vectors = unit(vectors)
    for query_id, rows in rows_by_query.items():
        cosines = (vectors * vectors[query_id]).sum(axis=1)
        cosines[query_id] = -np.inf
        ranks, ids, scores = map(list, zip(*rows))
        assert ranks == list(range(1, k + 1)) and rows == sorted(
            rows, key=lambda row: (-row[2], row[1])
        )
        assert scores == pytest.approx(cosines[ids], abs=1e-14)
        recalls.append(len(set(ids) & set(np.argsort(-cosines, kind="stable")[:k])) / k)
    return np.mean(recalls)


def build_index_and_queries(spark, vectors, **options):
    df = frame(spark, enumerate(vectors.tolist()), SCHEMA)
    return VectorIndex.build(df, IndexConfig(**options)), df.where("vec_id % 50 = 0")


def test_recall_on_random_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(10_000, 50))
    index, queries = build_index_and_queries(spark, vectors)
    assert recall(index.search(queries), vectors) >= 0.95


def test_clustered_anisotropic_vectors_need_few_probes(spark):
    rng = np.random.default_rng(2)
    vectors = (
        2
        + rng.normal(size=(60, 128))[rng.integers(60, size=8000)]
        + 0.5 * rng.normal(size=(8000, 128))
    )
    index, queries = build_index_and_queries(spark, vectors)
    assert (
        index.lists[128].probes <= len(index.lists[128].sizes) / 10
        and index.lists[128].sizes.sum() == 8000
    )
    assert recall(index.search(queries), vectors) >= 0.95


def test_duplicates_do_not_skew_segments_and_ties_break_by_lowest_id(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 24))
    vectors[::3], vectors[1::6] = vectors[0], vectors[1] + 1e-4 * rng.normal(
        size=(1000, 24)
    )
    index, queries = build_index_and_queries(spark, vectors, segment_values=200 * 24)
    assert (
        max(
            count
            for _, count in collect_sorted_tuples(
                index._placed_rows().groupBy("segment").count()
            )
        )
        < 300
    )
    result = index.search(queries)
    assert recall(result, vectors) >= 0.95
    assert collect_sorted_tuples(result.where("query_id = 0").drop("query_id")) == [
        (rank, 3 * rank, 1.0) for rank in range(1, 6)
    ]


def test_search_deduplicates_queries_and_caps_duplicate_index_rows(spark, monkeypatch):
    vectors = np.random.default_rng(6).normal(size=(3000, 8))
    scan_sizes = []
    original_scan = VectorIndex._scan
    vectors[::2] = vectors[0]

    def scan_spy(index, queries, *args):
        scan_sizes.append(
            (index.rows.count(), index.lists[8].sizes.sum(), queries.count())
        )
        return original_scan(index, queries, *args)

    monkeypatch.setattr(VectorIndex, "_scan", scan_spy)
    index, queries = build_index_and_queries(spark, vectors, segment_values=200 * 8)
    assert recall(index.search(queries), vectors) == 1
    assert scan_sizes == [(1506, 1506, 1)]


def test_vectors_sharing_query_id_do_not_count_towards_top_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        (1, [1.0, 0.1]),
        (2, [0.0, 1.0]),
        (3, [-1.0, 0.0]),
    ]
    result = find_nearest_neighbours(
        frame(spark, rows, SCHEMA), frame(spark, rows[:1], SCHEMA), k=2
    )
    assert collect_sorted_tuples(result) == [(1, 1, 2, 0.0), (1, 2, 3, -1.0)]


def test_many_scalar_multiples_of_one_vector_have_tied_scores(spark):
    vectors = np.random.default_rng(4).uniform(1, 2, (4000, 1)) * [1.0, 2.0, 3.0]
    df = frame(spark, enumerate(vectors.tolist()), SCHEMA)
    scores = [
        score
        for score, in collect_sorted_tuples(
            find_nearest_neighbours(df, df).select("score")
        )
    ]
    assert scores == pytest.approx([1.0] * 20_000, abs=1e-15)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors, 20), (None, [1.0, 0.0]), *[(1, [1.0, 0.0])] * 9]
    rows += [
        (2, [1e300, 0.0]),
        (3, [0.0, 1e-300]),
        (4, [-2.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
    ]
    rows += [(6, [1.0] * 50_000), (7, [2.0] * 50_000)]
    df = with_conflicting_columns(frame(spark, rows, SCHEMA))
    expected = {
        1: [(2, 1.0), (3, 0.0), (4, -1.0)],
        2: [(1, 1.0), (3, 0.0), (4, -1.0)],
        3: [(1, 0.0), (2, 0.0), (4, 0.0)],
        4: [(3, 0.0), (1, -1.0), (2, -1.0)],
        6: [(7, 1.0)],
        7: [(6, 1.0)],
    }
    assert collect_sorted_tuples(find_nearest_neighbours(df, df)) == sort_rows(
        (query_id, rank, *row)
        for query_id, neighbours in expected.items()
        for rank, row in enumerate(neighbours, 1)
    )


def test_external_query_can_match_row_with_same_id(spark):
    index = VectorIndex.build(frame(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])], SCHEMA))
    queries = frame(
        spark,
        [(1, [3.0, 0.0]), (2, [1.0, 1.0, 1.0])],
        "vec_id int, embedding array<float>",
    )
    assert collect_sorted_tuples(index.search(queries, k=1, skip_own=False)) == [
        (1, 1, 1, 1.0)
    ]


def test_no_vectors_or_no_queries(spark):
    empty_df = frame(spark, [], SCHEMA)
    non_empty_df = frame(spark, [(1, [1.0]), (2, [2.0])], SCHEMA)
    assert (
        collect_sorted_tuples(find_nearest_neighbours(empty_df, non_empty_df))
        == collect_sorted_tuples(find_nearest_neighbours(non_empty_df, empty_df))
        == []
    )


def test_job_recall(spark, larger_dir):
    ids, vectors = zip(
        *sorted(read_rows(larger_dir, "embeddings", "vec_id", "embedding"))
    )
    assert ids == tuple(range(len(ids)))
    assert recall(jobs.nearest_embeddings(spark, larger_dir), np.array(vectors)) >= 0.93


@pytest.mark.parametrize("length", [1, 2, 7, 64, 301])
def test_rotation_is_orthogonal(length):
    rotated = rotate(np.eye(length))
    assert rotated @ rotated.T == pytest.approx(np.eye(length), abs=1e-12)


def test_prunes_far_candidates_early_and_keeps_near_candidates():
    rng, scan = np.random.default_rng(5), Scan()
    queries, far_candidates = unit(rng.normal(size=(2, 500, 512)))
    # Each differs from its query in a single dimension, so only the rotation spreads the difference across blocks.
    near_candidates = unit(queries + 0.5 * np.eye(512)[:500])
    squared_radii = np.square(queries - near_candidates).sum(axis=1)
    limits = scan.limits(512)
    blocks = iter(scan.column_blocks(far_candidates))
    assert not len(
        filter_candidate_pairs(
            iter(scan.column_blocks(queries)), blocks, squared_radii, limits
        )[0]
    )
    assert len(list(blocks)) >= 0.85 * len(limits)
    query_indices, candidate_indices, squared_distances = filter_candidate_pairs(
        iter(scan.column_blocks(queries)),
        iter(scan.column_blocks(near_candidates)),
        squared_radii,
        limits,
    )
    assert (
        (query_indices == candidate_indices).all()
        and len(query_indices) >= 0.97 * 500
        and squared_distances == pytest.approx(squared_radii[query_indices])
    )
