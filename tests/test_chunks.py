"""Test that chunk fingerprints are independent of file split size and locate the differences between two files."""

import random
from itertools import accumulate

import pytest

from tests.brute_force import site
from tests.brute_force.formats import sha
from tests.builders import at
from tests.support import (
    assert_same_rows,
    collect_tuples,
    write_tables,
    read_output_table,
)
from variantlake.operators.maf_files import PIECE_BYTES_SETTING
from variantlake.plans.uploads import upload_chunk_changes, upload_chunk_diff


@pytest.mark.parametrize("part_bytes", [7, 300, 1 << 20])
def test_chunking_arbitrary_bytes_is_independent_of_part_size(
    spark, tmp_path, part_bytes
):
    rng = random.Random(1)
    bodies = [
        bytes(rng.choices(b'ab\n\r"\x00\x85\xff', k=size))
        for size in (0, 1, 7, 8, 300, 301, 6000)
    ]
    bodies += [
        bodies[-1],
        site.split_into_chunks(bodies[-1])[0],
        b"\n" * 700,
        b"x" * 1000,
    ]
    uploads = [
        (upload_id, "ab"[upload_id % 5 == 0], at(-upload_id // 2), body)
        for upload_id, body in enumerate(bodies)
    ]
    tables = write_tables(tmp_path, maf_uploads=uploads)
    session = spark.newSession()
    session.conf.set(PIECE_BYTES_SETTING, part_bytes)
    assert_same_rows(
        collect_tuples(upload_chunk_changes(session, tables.folder, tmp_path)),
        site.upload_chunk_changes(tables),
    )
    chunks = (
        (upload_id, *indexed_chunk)
        for upload_id, body in enumerate(bodies)
        for indexed_chunk in enumerate(site.split_into_chunks(body), 1)
    )
    stored_chunks = [
        (row.upload_id, *row[3:])
        for row in read_output_table(spark, tmp_path, "site/upload_chunks")
    ]
    assert_same_rows(
        stored_chunks,
        [
            (upload_id, chunk_no, len(chunk), sha(chunk))
            for upload_id, chunk_no, chunk in chunks
        ],
    )


def test_diff_reports_changed_duplicated_and_moved_chunks(spark, tmp_path):
    chunks = site.split_into_chunks(
        b"".join(b"line %d\n" % line_no for line_no in range(300))
    )
    offsets = list(accumulate(map(len, chunks), initial=1))
    edited_chunk = b"inserted\n" + chunks[3]
    versions = [
        chunks,
        [*chunks[:3], edited_chunk, *chunks[4:]],
        [chunks[0], *chunks],
        [chunks[1], chunks[0], *chunks[2:]],
    ]
    uploads = [
        (upload_id, "a", at(upload_id), b"".join(version))
        for upload_id, version in enumerate(versions)
    ]
    upload_chunk_changes(
        spark, write_tables(tmp_path / "in", maf_uploads=uploads).folder, tmp_path
    )

    def diff_against(other_upload_id):
        return sorted(
            collect_tuples(upload_chunk_diff(spark, str(tmp_path), 0, other_upload_id))
        )

    assert diff_against(0) == []
    assert diff_against(1) == [
        (0, 4, offsets[3], len(chunks[3]), "removed"),
        (1, 4, offsets[3], len(edited_chunk), "added"),
    ]
    assert diff_against(2) == [(2, 2, offsets[1], len(chunks[0]), "added")]
    assert [(row[1], row[4]) for row in diff_against(3)] == [
        (1, "moved"),
        (2, "moved"),
        (3, "moved"),
    ]
