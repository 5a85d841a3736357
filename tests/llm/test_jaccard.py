import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    frame,
    sort_rows,
    make_text,
    read_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)
from variantlake.llm import jaccard, jobs
from variantlake.llm.jaccard import drop_near_duplicates, jaccard_join
from variantlake.llm.tiles import Incidence, overlap_counts


def brute_force_near_duplicates(rows, width=5, percent=80):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    adjacency = {}
    for a, shingles in shingle_sets.items():
        overlaps = Counter(
            b for shingle in shingles for b in inverted_index[shingle] if b != a
        )
        adjacency[a] = [
            b
            for b, overlap in overlaps.items()
            if 100 * overlap
            >= percent * (len(shingles) + len(shingle_sets[b]) - overlap)
        ]
    component_ids = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += adjacency[doc_id]
    return sort_rows(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(adjacency[doc_id]),
        )
        for doc_id in shingle_sets
    )


def make_edge_case_corpus():
    rng = random.Random(1)
    base_words = words(200, 1)
    passage = make_text(90, 2)
    long_doc_words = words(150_000, 3)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "one",
        "ONE\n",
        "a b",
        "a  B",
        "É x",
        "é x",
        "a\u00a0b",
        "x " * 50,
        "x " * 7,
    ]
    texts += [" ".join(words(14, 4)[:count]) for count in (14, 12, 11)]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[9000:]),
        " ".join(long_doc_words[:100_000]),
    ]
    texts += [
        " ".join(words(900, 5)[start : start + 100]) for start in range(0, 800, 8)
    ]
    texts += [
        " ".join(word if rng.random() > 0.012 else f"x{seed}" for word in base_words)
        for seed in range(150)
    ]
    texts += [f"{passage} {make_text(seed % 40, 100 + seed)}" for seed in range(120)]
    texts += [make_text(60, 6)] * 200
    ids = rng.sample(range(-1000, 1 << 40), len(texts))
    return list(zip([-5, *ids], texts))


@pytest.mark.parametrize(
    "options", [{}, {"block_rows": 16}, {"block_rows": 16, "percent": 60, "width": 3}]
)
def test_links_match_brute_force_with_chains_skewed_clusters_and_shared_passages(
    spark, options
):
    rows = make_edge_case_corpus()
    joined = jaccard_join(with_conflicting_columns(frame(spark, rows)), **options)
    assert collect_sorted_tuples(joined) == brute_force_near_duplicates(
        rows, options.get("width", 5), options.get("percent", 80)
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    original_overlap_counts = jaccard.overlap_counts

    def overlap_counts_spy(left, right):
        comparisons.add(left.height * right.height)
        return original_overlap_counts(left, right)

    monkeypatch.setattr(jaccard, "overlap_counts", overlap_counts_spy)
    base_words = words(120, 1)
    rows = [
        (i, " ".join([*base_words[: i % 120], f"x{i}", *base_words[i % 120 + 1 :]]))
        for i in range(4000)
    ]
    assert set(
        collect_sorted_tuples(jaccard_join(frame(spark, rows)).drop("doc_id"))
    ) == {(116, 0, 3999)}
    assert comparisons.value == 0


def test_templated_pages_match_brute_force_with_limited_row_replication(
    spark, monkeypatch
):
    rng = random.Random(1)
    passages = [make_text(50, seed) for seed in range(500)]
    pages = [rng.sample(passages, 10) for _ in range(1000)]
    pages += [[*page[:9], rng.choice(passages)] for page in pages[:30]] + [
        page[::-1] for page in pages[20:50]
    ]
    rows = list(enumerate(map(" ".join, pages)))
    tile_rows = []
    original_link_tiles = jaccard.link_tiles
    monkeypatch.setattr(
        jaccard,
        "link_tiles",
        lambda df, *args: tile_rows.extend(df.collect())
        or original_link_tiles(df, *args),
    )
    assert collect_sorted_tuples(
        jaccard_join(frame(spark, rows))
    ) == brute_force_near_duplicates(rows)
    assert (
        len(tile_rows) < 1.2 * len(rows)
        and max(len(row.columns) for row in tile_rows) < 50
    )


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_near_duplicates(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_tuples(jobs.similar_documents(spark, sample_dir)) == expected


def test_links_pairs_at_threshold_but_not_duplicate_rows_or_null_ids(spark):
    ten_shingles, eight_shingles, seven_shingles = (
        " ".join(words(14, 1)[:count]) for count in (14, 12, 11)
    )
    rows = [
        (1, ten_shingles),
        (1, ten_shingles),
        (2, eight_shingles),
        (None, ten_shingles),
        (3, make_text(9, 2)),
        (3, seven_shingles),
    ]
    assert collect_sorted_tuples(jaccard_join(frame(spark, rows))) == sort_rows(
        [(1, 10, 1, 1), (2, 8, 1, 2), (None, 10, None, 0), (3, 5, 3, 0), (3, 7, 1, 1)]
    )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = make_text(100, 1)
    rows = [
        (2, text),
        (2, text),
        (5, text + " more"),
        (7, text.upper()),
        (8, None),
        (9, ""),
        (None, text),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated.select("doc_id", "text")) == sort_rows(
        [(2, text), (8, None), (9, ""), (None, text)]
    )


def test_no_documents(spark):
    assert collect_sorted_tuples(jaccard_join(frame(spark, []))) == []


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((height, 400)) < np.linspace(0, 0.7, 400) ** 3 for height in (70, 90)
    )
    incidence_matrices = (
        Incidence.of(pa.array([np.flatnonzero(row) for row in matrix]))
        for matrix in (left, right)
    )
    assert (overlap_counts(*incidence_matrices) == left.astype(int) @ right.T).all()
    weights = rng.integers(1, 1 << 22, 400)
    column_sets = [np.flatnonzero(row) for row in left]
    weighted = Incidence.of(
        pa.array(column_sets), pa.array([weights[columns] for columns in column_sets])
    )
    assert (
        overlap_counts(weighted, Incidence.of(pa.array(column_sets)))
        == (left * weights) @ left.T
    ).all()
