"""Tests for versioned tables, file I/O and the shared scratch directory."""

import subprocess
import sys
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyarrow import fs
from pyspark.sql.functions import col, isnotnull, raise_error, when

from tests.support import assert_same_rows, read_folder_files, collect_tuples
from variantlake.functions.maf import FileSplit
from variantlake.session import share, run_concurrently
from variantlake.sources import files, filesystem, scratch
from variantlake.sources.files import (
    list_files,
    read_files,
    write_files,
    write_text_file,
)
from variantlake.sources.filesystem import claim
from variantlake.sources.outputs import Outputs
from variantlake.sources.tables import read_table


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_supports_time_travel(spark, tmp_path):
    table = Outputs(spark, tmp_path).table("numbers", spark.range(2))
    table.append(spark.range(2, 4), "first")
    table.append(spark.range(50, 60), "first")
    table.append_unseen(spark.range(3, 6), ["id"])
    table.replace(spark.range(9, 10), "fresh")
    table.append(spark.range(10, 11))
    assert ids(table.read()) == [9, 10]
    assert ids(table.read(before="fresh")) == [0, 1, 2, 3, 4, 5]
    assert ids(table.read(version=1)) == [0, 1, 2, 3]
    assert ids(table.read(before="first")) == [0, 1]


def test_compaction_preserves_rows_and_commit_labels(spark, tmp_path):
    table = Outputs(spark, tmp_path).table("numbers", spark.range(2))
    for batch_id in range(2, 5):
        table.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    table.compact()
    table.append(spark.range(50, 60), "batch-3")
    assert ids(table.read()) == [0, 1, 2, 3, 4] and len(table.read().inputFiles()) == 1


def test_append_derived_recomputes_rows_on_write_conflict(spark, tmp_path):
    writer, other_writer = (
        Outputs(spark, tmp_path).table("numbers", "id bigint") for _ in range(2)
    )

    def derive_with_conflict(existing_df):
        other_writer.append(spark.range(2, 4), "once")
        return spark.range(3, 6).join(existing_df, "id", "left_anti")

    assert ids(writer.append_derived(derive_with_conflict)) == [4, 5] and ids(
        other_writer.read()
    ) == [2, 3, 4, 5]
    assert len(list(tmp_path.glob("numbers/append.*"))) == 2


def test_exactly_one_concurrent_writer_acquires_each_claim(spark, tmp_path):
    for claim_id in range(10):
        attempts = (
            partial(claim, spark, f"{tmp_path}/claims/{claim_id}", f"writer{writer_id}")
            for writer_id in range(8)
        )
        assert sum(run_concurrently(spark, *attempts)) == 1


def test_active_folder_count_stays_small_after_many_appends(spark, tmp_path):
    table = Outputs(spark, tmp_path).table("numbers", "id bigint")
    for batch_id in range(35):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
    assert len(table.current_folders()) == 5
    assert ids(Outputs(spark, tmp_path).table("numbers").read()) == list(range(35))
    assert ids(table.read(before="batch-20")) == list(range(20))


def test_write_is_not_committed_on_task_failure(spark, tmp_path):
    table = Outputs(spark, tmp_path).table("numbers", "id bigint")
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, "batch")
    assert table.read().isEmpty()
    table.append(spark.range(3), "batch")
    assert ids(table.read()) == [0, 1, 2]


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Outputs(spark, tmp_path).table("numbers").append(spark.range(1), "../elsewhere")


def test_arbitrary_object_keys_round_trip_within_target_folder(spark, odd, tmp_path):
    objects_df = read_table(spark, odd.folder, "raw_objects")
    folder = str(tmp_path / "deep/store")
    write_files(objects_df, folder)
    assert all(name.startswith("deep/store/") for name in read_folder_files(tmp_path))
    actual_df = read_files(list_files(spark, f"file:{folder}"), folder).select(
        "object_key", "size_bytes", "content"
    )
    assert_same_rows(
        collect_tuples(actual_df),
        [(row.object_key, len(row.content), row.content) for row in odd.raw_objects],
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_list_files_returns_all_files_in_large_folder(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        monkeypatch.setattr(files, "locate", lambda uri: (store, "zone"))
    sizes = {f"meta/{i}.json": i % 7 for i in range(9000)}
    (tmp_path / "zone/meta/unused").mkdir(parents=True)
    for key, size in sizes.items():
        (tmp_path / "zone" / key).write_bytes(bytes(size))
    listing_df = list_files(spark, str(tmp_path / "zone")).where(isnotnull("stored_at"))
    assert_same_rows(collect_tuples(listing_df.drop("stored_at")), sizes.items())


def test_write_files_skips_existing_files_unless_overwrite_is_set(spark, tmp_path):
    def write_and_read(content, **options):
        df = spark.createDataFrame(
            [("a/b.zst", content)], "object_key string, content binary"
        )
        write_files(df, str(tmp_path), **options)
        return read_folder_files(tmp_path)

    assert (
        write_and_read(b"first") == write_and_read(b"second") == {"a/b.zst": b"first"}
    )
    assert write_and_read(b"third", overwrite=True) == {"a/b.zst": b"third"}


@pytest.mark.parametrize("is_mounted", [True, False])
def test_write_text_file_merges_partitions_and_overwrites_existing_file(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        # Simulate a remote store: paths in this filesystem do not resolve as local OS paths.
        store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        monkeypatch.setattr(
            files, "locate", lambda uri: (store, uri.partition(f"{tmp_path}/")[2])
        )
    lines_df = spark.range(5000, numPartitions=13).select(col("id").cast("string"))
    for header in ["old"], ["#one", "two"]:
        write_text_file(header, lines_df, str(tmp_path / "lines.txt"))
    assert read_folder_files(tmp_path) == {
        "lines.txt": "\n".join(["#one", "two", *map(str, range(5000)), ""]).encode()
    }


def test_native_concat_merges_part_files_without_spark_tasks(
    spark, tmp_path, monkeypatch
):
    get_checksum_fs = filesystem._hadoop

    def get_concat_capable_fs(session, path):
        hadoop_fs, hadoop_path = get_checksum_fs(session, path)
        return hadoop_fs.getRawFileSystem(), hadoop_path

    monkeypatch.setattr(filesystem, "_hadoop", get_concat_capable_fs)
    monkeypatch.delattr(files, "_run_tasks")
    write_text_file(
        ["#"],
        spark.range(5, numPartitions=13).selectExpr("string(id)"),
        str(tmp_path / "lines.txt"),
    )
    assert read_folder_files(tmp_path) == {"lines.txt": b"#\n0\n1\n2\n3\n4\n"}


def test_job_retains_only_staged_tables_referenced_by_result(spark):
    paths = []

    @scratch.job
    def stage_twice(session):
        first_df = scratch.stage(session.range(3, numPartitions=1))
        second_df = scratch.stage(first_df)
        paths.extend(
            Path(urlparse(*df.inputFiles()).path) for df in (first_df, second_df)
        )
        return second_df.where("id > 0")

    with scratch.cleaning_up(spark):
        assert ids(stage_twice(spark)) == [1, 2] and [
            path.exists() for path in paths
        ] == [False, True]
    assert not paths[1].exists()


def test_staged_tables_remain_in_scratch_dir_until_context_exit(spark):
    outer_df = scratch.stage(spark.range(2))
    with scratch.cleaning_up(spark):
        (inner_df,) = scratch.stage_all(spark.range(3, numPartitions=1))
        path = Path(urlparse(*inner_df.inputFiles()).path)
        assert (
            path.is_relative_to(urlparse(scratch.get_scratch_root(spark)).path)
            and path.exists()
        )
    assert not path.parent.exists() and ids(outer_df) == [0, 1]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///shared"


def test_broadcast_value_unpickles_without_package_installed(spark):
    broadcast = share(spark, FileSplit(b"x"))
    script = f"import pickle, sys; sys.modules['variantlake'] = None; pickle.load(open({broadcast._path!r}, 'rb')).content"
    subprocess.run([sys.executable, "-c", script], check=True)
