import hashlib
import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    frame,
    sort_rows,
    make_text,
    read_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from variantlake.llm import jobs
from variantlake.llm.infilling import InfillingConfig, fill_in_middle, restored
from variantlake.llm.rank_index import RankIndex

REPORT_COLUMNS = "doc_id", "n", "form", "prefix_chars", "middle_chars", "output"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_infilling(doc_id, text):
    text = text or ""
    digest = sha256_hex(f"1:{'' if doc_id is None else doc_id}")
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(tokens), "plain", None, None, text, text
    start, stop = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (tokens[:start], tokens[start:stop], tokens[stop:])
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if draws[3] % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return (
        doc_id,
        len(tokens),
        form,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
        text,
    )


def test_edge_case_texts_match_brute_force_and_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "Zz",
        " ",
        "\n",
        "\0",
        "é",
        "東",
        "🙂",
        "<",
        ">",
        "P",
        "S>",
        "<M",
        "@[`{",
    ]
    texts = [None, "", "x", "é", "a<P>b", "<S>", "a <M>", "<p>"] * 10
    texts += ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts += [
        make_text(300_000, 1),
        "z" * 400_000,
        "🙂" * 100_000,
        f"{'.' * 5000}{'q' * 300_000} " * 3,
    ] * 2
    rows = [
        *enumerate(texts, -50),
        (7, "one row twice"),
        (7, "one row twice"),
        (None, "no id at all"),
    ]
    result = fill_in_middle(frame(spark, rows)).select(*REPORT_COLUMNS, restored())
    assert collect_sorted_tuples(result) == sort_rows(
        brute_force_infilling(*row) for row in rows
    )


def test_text_ending_at_index_boundary(spark):
    for text in "ab " * 43_690 + "cd", "x" * (1 << 18):
        result = fill_in_middle(frame(spark, [(2, text)])).select(
            *REPORT_COLUMNS, restored()
        )
        assert collect_sorted_tuples(result) == [brute_force_infilling(2, text)]


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    docs = with_conflicting_columns(frame(spark, [(2, "some plain words")]))
    docs = docs.withColumns(
        {name: lit("extra") for name in ("cuts", "n", "form", "output")}
    )
    result = fill_in_middle(docs)
    assert collect_sorted_tuples(result.select(*REPORT_COLUMNS, "text")) == [
        brute_force_infilling(2, "some plain words")
    ]
    assert collect_sorted_tuples(result.select("cuts", "digest", "doc")) == [
        ("extra",) * 3
    ]


def test_respects_configured_rates_and_seed(spark):
    docs = frame(spark, [(doc_id, make_text(50, doc_id)) for doc_id in range(40)])
    assert collect_sorted_tuples(
        fill_in_middle(docs, InfillingConfig(100, 100)).select("form").distinct()
    ) == [("spm",)]
    assert collect_sorted_tuples(
        fill_in_middle(docs, InfillingConfig(0)).select("form").distinct()
    ) == [("plain",)]
    assert collect_sorted_tuples(
        fill_in_middle(docs, InfillingConfig(seed=2))
    ) != collect_sorted_tuples(fill_in_middle(docs))


def test_no_documents(spark):
    assert collect_sorted_tuples(fill_in_middle(frame(spark, []))) == []


def test_job_matches_brute_force(spark, sample_dir):
    expected = [
        brute_force_infilling(*row)
        for row in read_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected_hashed = [
        (*row[:5], sha256_hex(row[5]), sha256_hex(row[6])) for row in expected
    ]
    assert collect_sorted_tuples(jobs.infill_documents(spark, sample_dir)) == sort_rows(
        expected_hashed
    )


@given(
    st.lists(st.integers(1, 9) | st.integers(1, 1 << 20)),
    st.integers(1, 200),
    st.sampled_from([0, 3, 127, 128]),
)
def test_rank_index_respects_error_bound_and_returns_exact_offsets(
    steps, repeats, max_error
):
    offsets = np.cumsum(steps * repeats, dtype=np.int64)
    index = RankIndex.fit(offsets, max_error)
    ranks = np.arange(len(offsets))
    assert (np.abs(index.predict(ranks) - offsets) <= max_error).all() and (
        index.offsets(ranks) == offsets
    ).all()


def test_rank_index_uses_about_one_byte_per_token_for_prose():
    offsets = np.array(
        [token.start() for token in re.finditer("[a-z]+|.", make_text(50_000, 1))]
    )
    assert sum(array.nbytes for array in RankIndex.fit(offsets)) < 1.1 * len(offsets)
