import hashlib

import pytest

import corpus_pipeline
from tests.llm.support import (
    frame,
    sort_rows,
    make_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.llm.test_classifiers import insulting, junk
from variantlake.llm import decontamination
from variantlake.operators.frames import stage_lookup
from variantlake.operators.lookups import LOOKUP_BYTES_SETTING
from variantlake.sources.scratch import stage

BENCHMARK_TEXT = make_text(40, 9000)
CLEAN_DOCS = [(doc_id, make_text(30 + doc_id % 80, doc_id)) for doc_id in range(200)]
EDGE_CASE_DOCS = [
    (500, None),
    (501, ""),
    (502, make_text(100_000, 502)),
    (None, make_text(50, 503)),
]
# Documents each filter is expected to remove, in pipeline stage order.
BAD_DOCS_BY_STAGE = [
    [(doc_id, junk(doc_id)) for doc_id in range(200, 260)],
    [(doc_id, insulting(doc_id)) for doc_id in range(300, 360)],
    [(400, CLEAN_DOCS[70][1]), (401, CLEAN_DOCS[70][1] + " bada"), CLEAN_DOCS[5]],
    [(450, f"{make_text(60, 450)} {BENCHMARK_TEXT}")],
]


def write_corpus(spark, corpus_dir, docs, labels, benchmark_items):
    with_conflicting_columns(frame(spark, docs)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    frame(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    frame(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    docs = [
        *CLEAN_DOCS,
        *EDGE_CASE_DOCS,
        *(row for rows in BAD_DOCS_BY_STAGE for row in rows),
    ]
    labels = [(i, int(not 200 <= i < 260), int(i >= 300)) for i in range(360)] + [
        (500, None, None),
        (None, 0, 1),
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        docs,
        labels,
        [(1, BENCHMARK_TEXT), (2, None)],
    )


def test_each_stage_removes_only_its_target_documents(spark, planted):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    columns, (*filters, (_, tokenize)) = docs_df.columns, corpus_pipeline.STAGES
    for stage_number, (stage_name, apply_filter) in enumerate(filters, 1):
        docs_df = stage(apply_filter(spark, docs_df, planted))
        remaining = [
            *CLEAN_DOCS,
            *EDGE_CASE_DOCS,
            *(row for rows in BAD_DOCS_BY_STAGE[stage_number:] for row in rows),
        ]
        assert docs_df.columns == columns and collect_sorted_tuples(
            docs_df.select("doc_id", "text")
        ) == sort_rows(remaining), stage_name
    expected = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in CLEAN_DOCS + EDGE_CASE_DOCS
    ]
    assert collect_sorted_tuples(
        tokenize(spark, docs_df, planted).select("doc_id", "decoded_sha256")
    ) == sort_rows(expected)


def test_pipeline_keeps_clean_documents_with_broadcast_disabled(
    spark, planted, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(LOOKUP_BYTES_SETTING, -1)
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(stage_lookup, "__defaults__", (-1,))
    result_df = corpus_pipeline.run(session, planted).select("doc_id")
    assert collect_sorted_tuples(result_df) == sort_rows(
        row[:1] for row in CLEAN_DOCS + EDGE_CASE_DOCS
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
        and result_df.isEmpty()
    )
