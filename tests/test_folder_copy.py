"""Tests for copying a raw zone stored as a directory of files. All file contents are synthetic."""

import hashlib

import pytest

from tests.support import assert_same_rows, read_folder_files, collect_tuples
from variantlake.plans.raw_zone import folder_copy
from variantlake.sources.files import copy_files, write_files

FILES = {
    "a/1.maf": b"rows",
    "a/large.maf.zst": bytes(range(256)) * 40_000,
    "a/not-really.gz": b"plain",
    "meta/empty.json": b"",
    ".hidden": b"h",
    "_ä b/c%20d": b"\xff",
}


def manifest(files):
    return [
        (key, f"archive/{key}", len(data), hashlib.sha256(data).hexdigest(), True)
        for key, data in files.items()
    ]


@pytest.fixture
def zone(tmp_path):
    for key, content in FILES.items():
        (tmp_path / "zone" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "zone" / key).write_bytes(content)
    return str(tmp_path / "zone")


def test_every_file_is_copied_byte_for_byte(spark, zone, tmp_path):
    assert_same_rows(
        collect_tuples(folder_copy(spark, zone, f"{zone}-copy")), manifest(FILES)
    )
    assert read_folder_files(tmp_path / "zone-copy/store") == {
        f"archive/{key}": data for key, data in FILES.items()
    }
    assert read_folder_files(zone) == FILES


def test_rerun_resumes_copy_and_reports_mismatch_without_overwriting(
    spark, zone, tmp_path
):
    archive_dir = tmp_path / "out/store/archive"
    (archive_dir / "a").mkdir(parents=True)
    (archive_dir / ".hidden").write_bytes(b"h")
    (archive_dir / "a/1.maf").write_bytes(b"ROWS")
    stat_before = (archive_dir / ".hidden").stat()
    manifest_df = folder_copy(spark, zone, str(tmp_path / "out"))
    assert collect_tuples(manifest_df.where("NOT is_equal").select("source_key")) == [
        ("a/1.maf",)
    ]
    assert read_folder_files(archive_dir) == FILES | {"a/1.maf": b"ROWS"}
    assert (archive_dir / ".hidden").stat().st_ino == stat_before.st_ino


def test_copy_can_be_verified_by_size(spark, zone):
    expected = [(*row[:3], None, True) for row in manifest(FILES)]
    assert_same_rows(collect_tuples(folder_copy(spark, zone, proof="size")), expected)


def test_copy_prevents_path_traversal_and_reports_missing_source(spark, tmp_path):
    source_dir = str(tmp_path / "zone")
    target_dir = str(tmp_path / "copy")
    write_files(
        spark.createDataFrame([("../../x", b"x")], "object_key string, content binary"),
        source_dir,
    )
    keys_df = spark.createDataFrame(
        [("../../x", "archive/../../x"), ("gone", "y")],
        "source_key string, dest_key string",
    )
    expected = [*manifest({"../../x": b"x"}), ("gone", "y", None, None, False)]
    assert_same_rows(
        collect_tuples(copy_files(keys_df, source_dir, target_dir)), expected
    )
    assert sorted(path.partition("/")[0] for path in read_folder_files(tmp_path)) == [
        "copy",
        "zone",
    ]


def test_empty_source_returns_no_rows_and_target_inside_source_is_rejected(
    spark, tmp_path
):
    assert collect_tuples(folder_copy(spark, str(tmp_path))) == []
    with pytest.raises(ValueError, match="inside"):
        folder_copy(spark, str(tmp_path), str(tmp_path / "backup"))
