import hashlib
import re
from collections import defaultdict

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
from variantlake.llm import jobs
from variantlake.llm.decontamination import benchmark_overlap, drop_contaminated

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_WORDS = words(30, 1)


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_overlap(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize_words(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            item_ids_by_ngram[tokens[start : start + 13]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in set(docs):
        tokens, matched_positions, matched_item_ids = tokenize_words(text), set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(tokens) - length + 1)
        ):
            if tokens[start : start + length] in item_ids_by_ngram:
                matched_positions.update(range(start, start + length))
                matched_item_ids |= item_ids_by_ngram[tokens[start : start + length]]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), len(matched_positions) > 0 and 20 * len(matched_positions) >= len(tokens)


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": -1}])
def test_edge_case_rows_match_brute_force(spark, options):
    ngram = " ".join(BENCHMARK_WORDS[4:17])
    items = [
        (1, " ".join(BENCHMARK_WORDS)),
        (1, " ".join(BENCHMARK_WORDS)),
        (10, ngram),
        (2, "Solo"),
        (3, "two, words"),
        (4, "a b c d e"),
    ]
    items += [
        (5, None),
        (6, " ?! "),
        (None, "nameless item here"),
        (7, "École x1"),
        (8, "la " * 20),
    ]
    texts = [
        None,
        "",
        "...",
        "solo",
        "two",
        "TWO_words a b c d e",
        "a b c d",
        "nameless item here",
    ]
    texts += ["école x1", "École X1"]
    texts += [
        " ".join(BENCHMARK_WORDS[:12]),
        ", ".join(BENCHMARK_WORDS).upper(),
        "la " * 40,
        " ".join(BENCHMARK_WORDS[17:]),
        f"{ngram} {ngram}",
    ]
    texts += [f"{make_text(count, 2)} {ngram}" for count in (247, 248, 100_000)]
    docs = [
        *enumerate(texts),
        (3, "solo"),
        (3, "other"),
        (None, ngram),
        (None, "clean"),
    ]
    tables = (
        with_conflicting_columns(frame(spark, *args))
        for args in ([docs], [items, BENCHMARK_SCHEMA])
    )
    assert collect_sorted_tuples(
        benchmark_overlap(*tables, **options).drop("spans")
    ) == sort_rows(brute_force_overlap(docs, items))


def test_spans_and_contamination_threshold_boundary(spark):
    docs = [
        (count, f"{make_text(count, 2)} {' '.join(BENCHMARK_WORDS[:13])}")
        for count in (247, 248)
    ]
    assert collect_sorted_tuples(
        benchmark_overlap(
            frame(spark, docs),
            frame(spark, [(9, " ".join(BENCHMARK_WORDS))], BENCHMARK_SCHEMA),
        )
    ) == [
        (247, 260, 13, [9], [{"start": 247, "stop": 260}], True),
        (248, 261, 13, [9], [{"start": 248, "stop": 261}], False),
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    leaked_text = " ".join(BENCHMARK_WORDS)
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (2, None)]
    docs = with_conflicting_columns(
        frame(
            spark,
            [*clean_rows, (1, leaked_text), (None, leaked_text), (3, leaked_text)],
        )
    )
    decontaminated = drop_contaminated(
        docs, frame(spark, [(1, leaked_text)], BENCHMARK_SCHEMA)
    )
    assert decontaminated.columns == docs.columns and collect_sorted_tuples(
        decontaminated.select("doc_id", "text")
    ) == sort_rows(clean_rows)


def test_empty_tables(spark):
    assert (
        collect_sorted_tuples(
            benchmark_overlap(
                frame(spark, []), frame(spark, [(1, "a")], BENCHMARK_SCHEMA)
            )
        )
        == []
    )
    assert collect_sorted_tuples(
        benchmark_overlap(
            frame(spark, [(1, "a b")]), frame(spark, [], BENCHMARK_SCHEMA)
        )
    ) == [(1, 2, 0, [], [], False)]


def test_job_matches_brute_force_without_python_udfs(spark, sample_dir):
    tables = read_rows(sample_dir, "documents", "doc_id", "text"), read_rows(
        sample_dir, "benchmark", "item_id", "text"
    )
    expected = [
        (
            *id_and_counts,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *id_and_counts, item_ids, is_contaminated in brute_force_overlap(*tables)
    ]
    report = jobs.benchmark_contamination(spark, sample_dir)
    assert collect_sorted_tuples(report) == sort_rows(expected) and any(
        row[-1] for row in expected
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        report._jdf.queryExecution().executedPlan().toString(),
    )
