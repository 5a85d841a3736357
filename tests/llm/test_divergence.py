import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    frame,
    sort_rows,
    make_text,
    read_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)
from variantlake.llm import jobs
from variantlake.llm.batches import sizes_to_offsets
from variantlake.llm.divergence import TaskSizing, TermProfiles, source_divergence
from variantlake.llm.galloping import intersect

DOCS_SCHEMA = "text string, lang string, source string"


def compute_language_report(counts, vocabulary, top):
    """Yield one language's report rows from per-source term counts, using dense distributions of Python integers."""

    def compute_distribution(term_counts):
        smoothed_total = sum(term_counts[term] for term in vocabulary) + len(vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // smoothed_total
            for term in vocabulary
        }

    lang_dist = compute_distribution(sum(counts.values(), Counter()))
    source_dists = {
        source: compute_distribution(term_counts)
        for source, term_counts in counts.items()
    }
    for source, p in source_dists.items():
        other_dists = {other: q for other, q in source_dists.items() if other != source}
        pair_scores = {
            other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
            for other, q in other_dists.items()
        }
        term_scores = {
            t: (p[t] - lang_dist[t]) ** 2 // lang_dist[t]
            for t in vocabulary
            if counts[source][t] and p[t] > lang_dist[t]
        }
        for part, scores, limit in ("pair", pair_scores, None), (
            "term",
            term_scores,
            top,
        ):
            ranked = sorted(
                scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
            )[:limit]
            yield from (
                (source, part, *entry, rank) for rank, entry in enumerate(ranked, 1)
            )


def brute_force_divergence(rows, top=200):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    return sort_rows(
        (lang, *row)
        for lang, counts_by_source in counts.items()
        for row in compute_language_report(
            counts_by_source,
            [term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3],
            top,
        )
    )


def make_edge_case_corpus():
    rng, vocabulary = random.Random(1), words(400, 1)
    rows = [
        (None, None, None),
        ("", "", "quiet"),
        ("12 -- _", "en", "digits"),
        (None, "en", None),
    ]
    rows += [
        ("one", "rare", "a"),
        ("one two", "rare", "b"),
        *[("same row", "alone", "a")] * 3,
    ]
    rows += [
        ("É é ÉA éa Zz\x00zZ a b x@y[z`w{v ～ \U0001f600", "en", name)
        for name in ("é", "～", "😀")
    ]
    rows += [(f"{make_text(150_000, 2)} {vocabulary[0]}", "en", "long")]
    for i in range(600):
        source = "hot" if i % 3 == 0 else f"s{rng.randrange(14)}"
        source_vocabulary = vocabulary[
            : 400 if source == "hot" else 5 + 25 * int(source[1:])
        ]
        rows.append(
            (
                " ".join(rng.choices(source_vocabulary, k=rng.randrange(40))),
                rng.choice(["en", "de"]),
                source,
            )
        )
    return rows


@pytest.mark.parametrize(
    "tasks",
    [
        TaskSizing(),
        TaskSizing(block_terms=50, band_sources=3),
        TaskSizing(band_sources=1),
    ],
)
def test_report_matches_brute_force_regardless_of_task_sizing(spark, tasks):
    rows = make_edge_case_corpus()
    docs = with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA))
    assert collect_sorted_tuples(
        source_divergence(docs, top=20, tasks=tasks)
    ) == brute_force_divergence(rows, top=20)


def test_worked_example_with_tied_scores(spark):
    docs = frame(spark, [("a b", "x", "s")] * 3 + [("c", "x", "t")] * 3, DOCS_SCHEMA)
    # Smoothed probabilities of (a, b, c): (4/9, 4/9, 1/9) in source s, (1/6, 1/6, 2/3) in t, 1/3 each in language x.
    assert collect_sorted_tuples(source_divergence(docs)) == [
        ("x", "s", "pair", "t", 2 * 462_962_962 + 462_962_961, 1),
        ("x", "s", "term", "a", 37_037_036, 1),
        ("x", "s", "term", "b", 37_037_036, 2),
        ("x", "t", "pair", "s", 2 * 173_611_111 + 2_777_777_750, 1),
        ("x", "t", "term", "c", 333_333_332, 1),
    ]


def test_counts_in_the_trillions_stay_exact(spark):
    counts = {"s": Counter(a=7 * 10**12, b=3), "t": Counter(b=10**13 + 1, c=10**11)}
    lang_counts = counts["s"] + counts["t"]
    groups = [
        ("x", source, 3, term_counts.total(), lang_counts.total(), 2)
        for source, term_counts in counts.items()
    ]
    entries = [
        ("x", source, t, ord(t), term_counts[t], lang_counts[t])
        for source, term_counts in counts.items()
        for t in term_counts
    ]
    profiles = TermProfiles(
        frame(
            spark,
            groups,
            "lang string, source string, n_terms long, total long, lang_total long, n_sources long",
        ),
        frame(
            spark,
            entries,
            "lang string, source string, term string, term_id long, count long, lang_count long",
        ),
    )
    expected = list(compute_language_report(counts, "abc", 200))
    for part, result in ("pair", profiles.pair_divergences()), (
        "term",
        profiles.telling_terms(),
    ):
        assert collect_sorted_tuples(result) == sort_rows(
            ("x", row[0], *row[2:]) for row in expected if row[1] == part
        )


def test_no_documents(spark):
    assert collect_sorted_tuples(source_divergence(frame(spark, [], DOCS_SCHEMA))) == []


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_divergence(
        read_rows(sample_dir, "documents", "text", "lang", "source")
    )
    assert collect_sorted_tuples(jobs.audit_sources(spark, sample_dir)) == expected


@given(
    st.lists(
        st.sets(st.integers(0, 300)) | st.builds(range, st.integers(0, 300)),
        min_size=1,
        max_size=4,
    )
)
def test_galloping_intersection_matches_set_intersection(sets):
    ids = np.array([value for id_set in sets for value in sorted(id_set)], np.int64)
    offsets, (a, b) = sizes_to_offsets([len(id_set) for id_set in sets]), np.indices(
        (len(sets),) * 2
    ).reshape(2, -1)
    pair_indices, a_positions, b_positions = intersect(ids, offsets, a, b)
    expected = [
        (i, value)
        for i in range(len(a))
        for value in sorted(set(sets[a[i]]) & set(sets[b[i]]))
    ]
    assert (
        sorted(zip(pair_indices, ids[a_positions])) == expected
        and (ids[a_positions] == ids[b_positions]).all()
    )
    assert (
        offsets.searchsorted([a_positions, b_positions], "right") - 1
        == [a[pair_indices], b[pair_indices]]
    ).all()
