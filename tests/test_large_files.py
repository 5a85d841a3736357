"""Tests that splitting files does not change results. A tiny split size forces small files down the large-file path."""

import hashlib

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length, spark_partition_id

from tests import builders
from tests.brute_force import site, warehouse
from tests.brute_force.formats import group_by_key, split_records, decompress_zstd
from tests.builders import at, maf, make_maf_item, task
from tests.support import (
    assert_same_rows,
    read_folder_files,
    collect_tuples,
    write_tables,
)
from tests.test_results import PYTHON_REFERENCES
from variantlake.functions.maf import iter_file_splits
from variantlake.operators.maf_files import PIECE_BYTES_SETTING
from variantlake.operators.raw_zone import read_stored_files
from variantlake.operators.upload_checks import (
    prepare_upload_files,
    filter_valid_uploads,
)
from variantlake.plans import lake, portal, raw_zone, transfer, uploads
from variantlake.sources.tables import read_table
from variantlake.streaming import gene_counts


@pytest.fixture
def cutting(spark):
    session = spark.newSession()
    session.conf.set(PIECE_BYTES_SETTING, 20)
    # Also cover files whose splits span multiple Arrow batches.
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    return session


def test_uploads_include_both_whole_and_split_files(cutting, odd):
    files = prepare_upload_files(read_table(cutting, odd.folder, "maf_uploads"))
    assert (
        not files.whole.isEmpty() and not files.pieces.where("piece_no > 50").isEmpty()
    )


@pytest.mark.parametrize(
    "job",
    [
        uploads.maf_file_verdict,
        uploads.maf_scan,
        uploads.maf_header_report,
        uploads.maf_row_errors,
        uploads.maf_column_profile,
        uploads.maf_leak_scan,
        raw_zone.raw_zone_audit,
        lake.lake_variants_replay,
        gene_counts.gene_counts_stream,
    ],
)
def test_splitting_does_not_change_results(cutting, odd, job):
    assert_same_rows(
        collect_tuples(job(cutting, odd.folder)), PYTHON_REFERENCES[job](odd)
    )


def test_splits_are_hashed_and_compressed_as_one_file(cutting, odd, tmp_path):
    assert_same_rows(
        collect_tuples(uploads.maf_upload_ingest(cutting, odd.folder, tmp_path)),
        site.maf_upload_ingest(odd),
    )
    files = read_folder_files(tmp_path / "outgoing/files")
    assert all(
        decompress_zstd(files[f"{u.partner_id}/{u.maf_id}.maf.zstd"]) == u.sent.data
        for u in site.get_created_uploads(odd)
    )


def test_file_splits_stay_in_one_partition_after_skew_join(cutting, odd):
    cutting.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    cutting.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 1)
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        cutting.conf.set(f"spark.sql.adaptive.{setting}", 100)
    uploads_df = read_table(cutting, odd.folder, "maf_uploads")
    joined_files = prepare_upload_files(uploads_df).apply(
        lambda df: df.join(uploads_df.select("upload_id"), "upload_id")
    )
    rows = (
        joined_files.in_order()
        .select("upload_id", spark_partition_id().alias("task"), "piece_no")
        .collect()
    )
    for splits in group_by_key(rows, lambda row: row.upload_id).values():
        assert [row[1:] for row in splits] == [
            (splits[0].task, i) for i in range(len(splits))
        ]


def test_rewritten_splits_are_written_as_one_file(cutting, odd, tmp_path):
    records_df = uploads.maf_rewrite_keep_blank(cutting, odd.folder, tmp_path)
    assert_same_rows(collect_tuples(records_df), site.maf_rewrite_keep_blank(odd))
    files = read_folder_files(tmp_path / "outgoing/rewritten")
    assert all(
        files[f"{u.partner_id}/{u.upload_id}.maf"] == u.sent.data
        for u in site.get_created_uploads(odd)
    )


def test_package_export_reassembles_split_file(cutting, odd, tmp_path):
    lines_df = portal.portal_package_export(cutting, odd.folder, tmp_path)
    assert_same_rows(collect_tuples(lines_df), warehouse.portal_package_export(odd))
    assert (
        tmp_path / "packages/a/numbers/numbers.maf"
    ).read_bytes() == warehouse.get_stored_mafs(odd)["a", "numbers"].data


FIELDS = st.sampled_from(
    [
        b"",
        b"a",
        b'a"b',
        b'""',
        b'"\t"',
        b'"\n#\n"',
        b'"a""\r\n"',
        b"\xff",
        b"\xef\xbb\xbfa",
    ]
)
LINES = st.lists(FIELDS, max_size=3).map(b"\t".join) | st.just(b'#\t"comment')


@given(
    st.lists(LINES, max_size=8),
    st.sampled_from([b"\n", b"\r\n"]),
    st.booleans(),
    st.integers(1, 12),
)
def test_splitting_preserves_records(lines, line_ending, has_bom, split_bytes):
    data = b"\xef\xbb\xbf" * has_bom + line_ending.join(lines)
    records = split_records(data)
    splits = list(iter_file_splits([data[:5], b"", data[5:]], split_bytes))
    assert b"".join(split.content for split in splits) == data
    for split, end_row in zip(
        splits, [*(split.rows_before for split in splits[1:]), None]
    ):
        actual = split_records((split.lead_in or b"") + split.content)
        assert actual == records[:1] + records[1:][split.rows_before : end_row]


def make_large_zstd_frame(header, block, repeats):
    """Compress `header` plus `repeats` copies of `block`; return the zstd frame and the uncompressed data's SHA-256."""
    compressor = zstandard.ZstdCompressor(1).compressobj()
    digest = hashlib.sha256()
    chunks = []
    for data in [header, *[block] * repeats]:
        digest.update(data)
        chunks.append(compressor.compress(data))
    return b"".join([*chunks, compressor.flush()]), digest.hexdigest()


def test_payload_larger_than_2_gib_is_verified(spark, tmp_path):
    payload, maf_id = make_large_zstd_frame(
        maf(), b"G\tp_T1\tp_N12345\n" * (1 << 16), 2100
    )
    tables = write_tables(
        tmp_path, broker_tasks=[task(1, [make_maf_item(payload, maf_id=maf_id)])]
    )
    assert [
        row.status for row in transfer.task_decode(spark, tables.folder).collect()
    ] == ["ok"]


def test_highly_compressed_payload_is_split_and_fully_rejected_if_truncated(
    spark, tmp_path
):
    payload, maf_id = make_large_zstd_frame(
        maf(), b"G" * 4087 + b"\tp_T\tp_N\n", 12_000
    )
    objects = [
        (f"a/{maf_id}.maf.zst", at(), payload),
        ("a/cut.maf.zst", at(), payload[:-9]),
    ]
    tables = write_tables(tmp_path, raw_objects=objects)
    splits_df = read_stored_files(
        read_table(spark, tables.folder, "raw_objects")
    ).frame()
    rows = splits_df.select(
        "maf_id", "file_hash", "row_count", length("content").alias("size")
    ).collect()
    assert (
        len(payload) < 100_000
        and len(rows) > 4
        and max(row.size for row in rows) <= 16 << 20
    )
    assert {row[:3] for row in rows} == {(maf_id, maf_id, 12_000)}


def test_upload_bodies_are_read_once(spark, odd):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    uploads_df = read_table(spark, odd.folder, "maf_uploads")
    files = prepare_upload_files(uploads_df.mapInArrow(count_rows, uploads_df.schema))
    assert filter_valid_uploads(
        files, read_table(spark, odd.folder, "partner_sites")
    ).count()
    assert rows_read.value == len(odd.maf_uploads)


def test_row_starting_with_quoted_comment_prefix_is_loaded_into_lake(cutting, tmp_path):
    tables = write_tables(
        tmp_path,
        partner_sites=[builders.site("a")],
        maf_uploads=[
            (1, "a", at(), maf("G|p_T1|p_N", '"#g"|p_T2|p_N', "#comment", "H|p_T1|p_N"))
        ],
        linkage_replies=[builders.make_linkage_reply(1, "a", "p", "X")],
        site_resources=[("a", *builders.stored(builders.patient("1", "p")))],
    )
    (row,) = transfer.site_to_lake_round_trip(cutting, tables.folder).collect()
    assert (row.row_count, row.tumor_samples) == (3, ["X_T1", "X_T2"])
    assert (
        row.maf_id
        == hashlib.sha256(maf("G|X_T1|X_N", "#g|X_T2|X_N", "H|X_T1|X_N")).hexdigest()
    )


def test_wide_table_supports_thousands_of_columns(spark, tmp_path):
    header = "|".join([builders.MAF_HEADER, *(f"c{i}" for i in range(10_000))])
    objects = [
        ("a/wide.maf", at(), maf(header=header)),
        ("a/x.maf", at(), maf("G|p_T|")),
    ]
    tables = write_tables(tmp_path, raw_objects=objects)
    profile = lake.maf_to_parquet_wide(spark, tables.folder).collect()
    assert len(profile) == 10_003 and {row.row_count for row in profile} == {1}
    max_values = {row.column_name: row.max_value for row in profile if row.filled_count}
    assert max_values == {"hugo_symbol": "G", "tumor_sample_barcode": "p_T"}
