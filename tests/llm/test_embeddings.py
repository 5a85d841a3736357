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
from variantlake.llm import embeddings, jobs
from variantlake.llm.embeddings import PivotIndexConfig, find_near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_components(vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    component_ids = np.arange(len(vectors))
    while (
        (min_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1))
        != component_ids
    ).any():
        component_ids = min_ids
    return adjacency.sum(axis=1) - 1, component_ids


def found(spark, vectors, **options):
    df = frame(spark, enumerate(vectors.tolist()), SCHEMA)
    result = find_near_duplicate_vectors(df, **options).toArrow().sort_by("vec_id")
    return result["n_links"].to_numpy(), result["component_id"].to_numpy()


def test_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(base[:1000], 0.9001, rng),
            rotate_to_cosine(base[1000:], 0.8999, rng),
        ]
    )
    (link_counts, _), (expected_counts, _) = found(
        spark, vectors
    ), brute_force_components(vectors)
    assert (link_counts <= expected_counts).all()
    assert link_counts.sum() >= 0.95 * expected_counts.sum() == 0.95 * 2000


@pytest.mark.parametrize("block_rows", [1024, 50])
def test_skewed_clusters_and_chains_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(300, 32)))
    orthogonal = rotate_to_cosine(base[0], 0, rng)
    chain = [
        math.cos(0.25 * step) * base[0] + math.sin(0.25 * step) * orthogonal
        for step in range(1, 9)
    ]
    near_duplicates = rotate_to_cosine(
        np.tile(base[1], (300, 1)), 0.99, rng
    ) * rng.uniform(0.1, 9, (300, 1))
    vectors = rng.permutation(
        np.vstack([base, near_duplicates, np.tile(base[1], (300, 1)), chain])
    )
    (link_counts, component_ids), expected = found(
        spark, vectors, index=PivotIndexConfig(block_rows=block_rows)
    ), brute_force_components(vectors)
    assert (link_counts == expected[0]).all() and (component_ids == expected[1]).all()


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    original_candidates = embeddings._candidates

    def candidates_spy(left, right, min_shared):
        comparisons.add(left.num_rows * right.num_rows)
        return original_candidates(left, right, min_shared)

    monkeypatch.setattr(embeddings, "_candidates", candidates_spy)
    rng = np.random.default_rng(3)
    base = unit(rng.normal(size=(2000, 32)))
    link_counts, component_ids = found(
        spark,
        np.vstack(
            [rotate_to_cosine(np.tile(base[0], (5000, 1)), 0.995, rng), base[1:]]
        ),
    )
    assert (
        (link_counts[:5000] == 4999).all()
        and not link_counts[5000:].any()
        and not component_ids[:5000].any()
    )
    assert comparisons.value < 5000**2 / 5


def test_anisotropic_vectors_retain_pivot_selectivity_and_recall(spark, monkeypatch):
    rng = np.random.default_rng(4)
    pivots_by_dim = {}
    original_choose_pivots = embeddings._choose_pivots
    monkeypatch.setattr(
        embeddings,
        "_choose_pivots",
        lambda *args: pivots_by_dim.update(original_choose_pivots(*args))
        or pivots_by_dim,
    )
    residuals = unit(rng.normal(size=(2000, 127)))
    residuals = np.vstack(
        [residuals, rotate_to_cosine(residuals[:1000], (0.9001 - 0.78) / 0.22, rng)]
    )
    vectors = np.column_stack(
        [np.full(len(residuals), math.sqrt(0.78)), math.sqrt(0.22) * residuals]
    )
    (link_counts, _), (expected_counts, _) = found(
        spark, vectors
    ), brute_force_components(vectors)
    assert (
        link_counts <= expected_counts
    ).all() and link_counts.sum() >= 0.9 * expected_counts.sum() == 0.9 * 2000
    assert pivots_by_dim[128].listed_under ** 2 < len(pivots_by_dim[128].vectors) / 3


def test_pivot_ranking_uses_all_dimensions_of_longer_vectors(spark):
    rng = np.random.default_rng(5)
    trailing_dims = unit(rng.normal(size=(300, 32)))
    padded_vectors = np.pad(
        np.vstack([trailing_dims, rotate_to_cosine(trailing_dims, 0.95, rng)]),
        [(0, 0), (32, 0)],
    )
    df = frame(
        spark,
        enumerate([*padded_vectors.tolist(), *rng.normal(size=(1000, 32)).tolist()]),
        SCHEMA,
    )
    deduplicated = embeddings._deduplicate_vectors(embeddings._fingerprint_vectors(df))
    with_pivots = embeddings._assign_pivots(
        deduplicated,
        embeddings._choose_pivots(deduplicated, 1600, 0.9, PivotIndexConfig()),
        0.9,
    )
    assert (
        with_pivots.where("size(vector) = 64")
        .selectExpr("nearest[0]")
        .distinct()
        .count()
        > 50
    )
    assert find_near_duplicate_vectors(df).where("n_links = 1").count() == 600


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors * 2, 20), (1, [1.0, 1.0]), (1, [1.0, 1.0])]
    rows += [(2, [1e300, 1e300]), (3, [1e-300, 1.1e-300])]
    rows += [
        (4, [-1.0, -1.0]),
        (5, [1.0, 1.0, 0.0]),
        (6, [1.0] * 5000),
        (7, [2.0] * 5000),
        (None, [1.0, 1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(20, 32), 4, 5, None)]
    expected += [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(
            with_conflicting_columns(frame(spark, rows, SCHEMA))
        )
    ) == sort_rows(expected)


def test_cosine_threshold_is_inclusive(spark):
    df = frame(spark, [(1, [3.0, 1.0, 0.0]), (2, [3.0, 0.0, 1.0])], SCHEMA)
    assert collect_sorted_tuples(find_near_duplicate_vectors(df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_no_vectors(spark):
    assert (
        collect_sorted_tuples(find_near_duplicate_vectors(frame(spark, [], SCHEMA)))
        == []
    )


def test_job_matches_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *sorted(read_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    )
    link_counts, component_ids = (
        values.tolist() for values in brute_force_components(np.array(vectors))
    )
    expected = [
        (vec_id, count, ids[root], vec_id == ids[root])
        for vec_id, count, root in zip(ids, link_counts, component_ids)
    ]
    assert collect_sorted_tuples(
        jobs.similar_embeddings(spark, sample_dir)
    ) == sort_rows(expected)
