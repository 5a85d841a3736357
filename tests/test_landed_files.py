"""Tests that landed files produce the same rows and outgoing files as the uploads table, regardless of input splits."""

import random

import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests import builders
from tests.brute_force import site
from tests.brute_force.formats import sha
from tests.builders import MAF_HEADER, at, maf
from tests.support import (
    assert_same_rows,
    read_folder_files,
    collect_tuples,
    write_tables,
    read_output_table,
)
from variantlake.operators.landed_files import landed_files, read_landed_uploads
from variantlake.operators.maf_files import PIECE_BYTES_SETTING
from variantlake.plans.uploads import landed_maf_scan, landed_upload_ingest
from variantlake.sources.files import hash_files, list_files

# Fields whose lines look like rows, comments or other fields when they are read out of context.
EDGE_CASE_FIELDS = [
    "G",
    "é",
    'a"b',
    '""',
    '"\n"',
    '"x\n#y\n\nG|p_T|p_N\n"',
    '"a""\r\n""b"',
    '"\n""\n"',
    '"' + "z\n" * 9 + '"',
]


def make_split_session(spark, piece_bytes, split_bytes):
    session = spark.newSession()
    session.conf.set(PIECE_BYTES_SETTING, piece_bytes)
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    # Fail if a large file is read as a single binary value.
    session.conf.set("spark.sql.sources.binaryFile.maxLength", piece_bytes)
    return session


def write_upload_files(tables, landing_dir):
    for upload in tables.maf_uploads:
        (landing_dir / upload.partner_id).mkdir(parents=True, exist_ok=True)
        (landing_dir / upload.partner_id / f"{upload.upload_id} a+b%.maf").write_bytes(
            upload.body
        )
    return {
        upload.upload_id: (upload.partner_id, f"{upload.upload_id} a+b%.maf")
        for upload in tables.maf_uploads
    }


def assert_landed_scan_matches_table(session, tables, landing_dir):
    path_parts = write_upload_files(tables, landing_dir)
    expected = [
        (*path_parts[upload_id], *row) for upload_id, *row in site.maf_scan(tables)
    ]
    assert expected
    assert_same_rows(
        collect_tuples(landed_maf_scan(session, tables.folder, str(landing_dir))),
        expected,
    )


@pytest.mark.parametrize("piece_bytes", [20, 1 << 20])
def test_scan_handles_edge_case_uploads(spark, odd, tmp_path, piece_bytes):
    assert_landed_scan_matches_table(
        make_split_session(spark, piece_bytes, 4000), odd, tmp_path
    )


@pytest.mark.parametrize("piece_bytes", [20, 7 << 10])
def test_scan_handles_quoted_newlines_across_splits(spark, tmp_path, piece_bytes):
    rng = random.Random(1)

    def make_lines(count):
        rows = (
            f"{rng.choice(EDGE_CASE_FIELDS)}|p_T{i}|p_N|{rng.choice(EDGE_CASE_FIELDS)}"
            for i in range(count)
        )
        return [rng.choice([row, row, row, "", '#|"comment']) for row in rows]

    header = f'{MAF_HEADER}|"no\nte"'
    bodies = [
        maf(*make_lines(600), header=header),
        b"\xef\xbb\xbf"
        + b"#\xff\n" * 900
        + maf(*make_lines(300), header=header, end="\r\n")[:-2],
        maf(*['"\n"|p_T|p_N'] * 700),
        maf(*make_lines(400), "one field too few|p_T|p_N", header=header),
        b"#only comments\n" * 600,
    ]
    uploads = [(upload_id, "a", at(), body) for upload_id, body in enumerate(bodies)]
    tables = write_tables(
        tmp_path / "tables", maf_uploads=uploads, partner_sites=[builders.site("a")]
    )
    session = make_split_session(spark, piece_bytes, 1500)
    assert_landed_scan_matches_table(session, tables, tmp_path / "drop")
    splits_df = landed_files(session, str(tmp_path / "drop")).frame()
    assert (
        splits_df.agg(F.max(length("content"))).first()[0] < min(map(len, bodies)) / 10
    )


def test_empty_directory_returns_no_rows(spark, empty, tmp_path):
    assert landed_maf_scan(spark, empty.folder, str(tmp_path)).isEmpty()
    assert read_landed_uploads(spark, str(tmp_path)).frame().isEmpty()


def test_directory_ingest_matches_table_ingest_and_is_idempotent(spark, odd, tmp_path):
    landing_dir = tmp_path / "drop é"
    out_dir = tmp_path / "out"
    path_parts = write_upload_files(odd, landing_dir)
    expected = [
        ("/".join(path_parts[upload_id]), *row)
        for upload_id, *row in site.maf_upload_ingest(odd)
    ]
    created = [
        (key, partner_id, maf_id)
        for key, partner_id, _, _, maf_id, *_ in expected
        if maf_id
    ]
    # Nearly every file exceeds the split threshold in the first run; none does in the rerun.
    for session in make_split_session(spark, 20, 4000), spark:
        result_df = landed_upload_ingest(
            session, odd.folder, str(landing_dir), str(out_dir)
        )
        assert_same_rows(collect_tuples(result_df.drop("upload_id")), expected)
        payloads = {
            key: data
            for key, data in read_folder_files(out_dir / "outgoing/files").items()
            if key.endswith(".zstd")
        }
        payload_hashes = {
            key: sha(zstandard.decompress(data, 1 << 24))
            for key, data in payloads.items()
        }
        assert (
            payload_hashes
            == {
                f"{partner_id}/{maf_id}.maf.zstd": maf_id
                for _, partner_id, maf_id in created
            }
            != {}
        )
        object_keys = {
            row.upload_id: row.object_key
            for row in read_output_table(spark, out_dir, "site/landed_files")
        }
        receipts = [
            (object_keys[row.upload_id], row.partner_id, row.maf_id)
            for row in read_output_table(spark, out_dir, "site/receipts")
        ]
        assert len(object_keys) == len(expected)
        assert_same_rows(receipts, created)


def test_reads_only_completed_uploads_and_snapshots_their_content(spark, tmp_path):
    completed_files = {
        "a/empty.maf": b"",
        "a/comments.maf": b"#\n" * 500,
        "b/2025/small.maf": maf("G|p_T|p_N"),
    }
    completed_files["b/large.maf"] = maf(*["G|p_T|p_N"] * 100)
    ignored_files = dict.fromkeys(
        ["a/.arriving.maf", "a/_drafts/x.maf", "a/notes.txt", "no_site.maf"], maf() * 9
    )
    for key, body in (completed_files | ignored_files).items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(body)
    splits_df = read_landed_uploads(
        make_split_session(spark, 200, 300), str(tmp_path)
    ).frame()
    for key in completed_files:
        (tmp_path / key).write_bytes(b"replaced meanwhile")
    rows = splits_df.collect()
    actual = [
        (row.object_key, row.partner_id, row.file_hash)
        for row in rows
        if row.is_last_piece
    ]
    assert_same_rows(
        actual, [(key, key[0], sha(body)) for key, body in completed_files.items()]
    )
    assert not any(b"replaced" in row.content for row in rows)


def test_hashing_fails_if_file_grew_after_listing(spark, tmp_path):
    (tmp_path / "x.maf").write_bytes(b"half")
    listing_df = list_files(spark, str(tmp_path))
    (tmp_path / "x.maf").write_bytes(b"half and the rest")
    with pytest.raises(Exception, match="x.maf has changed since it was listed"):
        hash_files(listing_df, str(tmp_path)).collect()
