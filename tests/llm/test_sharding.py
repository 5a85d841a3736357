import zlib
from collections import defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq

from tests.llm.support import (
    frame,
    sort_rows,
    make_text,
    read_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from variantlake.llm import jobs
from variantlake.llm.sharding import assign_shards


def assert_balanced_and_contiguous(rows, n_shards, slack):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(n_shards))
    target_size = sum(row.size for row in rows) / n_shards
    for shard_rows in map(rows_by_shard.__getitem__, range(n_shards)):
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max(
            0.02 * target_size, slack
        )


def test_only_hot_keys_are_split_across_shards(spark):
    hot_text = make_text(30, 0)
    rows = [
        (i, hot_text if i % 3 == 0 else make_text(1 + i // 3 % 50, i // 3 + 1))
        for i in range(9000)
    ]
    assigned_rows = assign_shards(frame(spark, rows), 8).collect()
    assert sort_rows((row.doc_id, row.text) for row in assigned_rows) == sort_rows(rows)
    assert_balanced_and_contiguous(assigned_rows, 8, slack=0)
    shards_by_text = defaultdict(set)
    for row in assigned_rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        hot_text
    ]
    assert sorted(
        assign_shards(frame(spark, rows[::-1], partitions=7), 8).collect()
    ) == sorted(assigned_rows)


def test_assign_shards_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (None, "x"),
        (-4, "y" * 2_000_000),
        *[(5, "again")] * 3000,
    ]
    docs_df = with_conflicting_columns(frame(spark, rows)).withColumnRenamed(
        "label", "a.`b`"
    )
    assigned_df = assign_shards(docs_df, 24)
    assert sorted(assigned_df.columns) == sorted(docs_df.columns)
    expected = [
        (doc_id, len((text or "").encode()) + 8, "extra") for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        assigned_df.select("doc_id", "size", "range")
    ) == sort_rows(expected)
    assert_balanced_and_contiguous(assigned_df.collect(), 24, slack=2_000_008)


def test_assign_shards_handles_empty_and_single_row_input(spark):
    assert collect_sorted_tuples(assign_shards(frame(spark, []), 24)) == []
    assert collect_sorted_tuples(assign_shards(frame(spark, [(1, "a")]), 1)) == [
        (1, "a", 9, 0, 0)
    ]


def test_job_report_matches_written_shards(spark, sample_dir, tmp_path):
    text_by_id = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    report = jobs.shard_documents(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in text_by_id.items()
    ]
    assert sorted(tuple(row[:4]) for row in report) == sorted(expected)
    assert_balanced_and_contiguous(report, 24, slack=max(row.size for row in report))

    assert sorted(
        jobs.shard_documents(spark, sample_dir, out_dir=str(tmp_path / "out")).collect()
    ) == sorted(report)
    files = sorted(tmp_path.glob("out/shard=7/*.parquet"))
    written_texts = [
        text for path in files for text in pq.read_table(path)["text"].to_pylist()
    ]
    assert written_texts == [
        text_by_id[row.doc_id]
        for row in sorted(report, key=lambda row: row.slot)
        if row.shard == 7
    ]


def test_job_treats_null_text_as_empty(spark, tmp_path):
    frame(spark, [(1, None), (2, "")]).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(
        row[:3] for row in jobs.shard_documents(spark, str(tmp_path)).collect()
    ) == [(1, 8, 0), (2, 8, 0)]


def test_job_reports_from_written_shards_without_out_dir(spark, sample_dir):
    paths = [
        urlparse(uri).path
        for uri in jobs.shard_documents(spark, sample_dir).inputFiles()
    ]
    assert {path.split("/")[-2] for path in paths} == {
        f"shard={shard_id}" for shard_id in range(24)
    }
    written_rows = [
        (row["doc_id"], row["text"])
        for path in paths
        for row in pq.read_table(path).to_pylist()
    ]
    assert sorted(written_rows) == sorted(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
