"""Tests for raw zone catalog listings, key lookups and deduplication across concurrent writers."""

import pytest
from pyspark.sql.functions import col, concat, lit, md5, now

from tests.builders import sidecar, make_transfer
from tests.support import assert_same_rows, get_scan_schemas, collect_tuples
from variantlake.operators import receiving, zone_table
from variantlake.operators.messages import parse_transfers
from variantlake.operators.warehouse import Warehouse
from variantlake.plans import raw_zone, raw_zone_sql
from variantlake.sources import outputs
from variantlake.sources.files import write_files
from variantlake.sources.outputs import Outputs
from variantlake.sources.tables import SCHEMAS, read_table
from variantlake.streaming.receive import raw_zone_concurrent_writers


def store(spark, folder, batch, *names):
    envelopes = [{"suggested_name": name, "meta": sidecar(name)} for name in names]
    rows = [
        make_transfer(index, envelope, batch.encode())
        for index, envelope in enumerate(envelopes)
    ]
    puts = receiving.socket_puts(
        parse_transfers(spark.createDataFrame(rows, SCHEMAS["socket_transfers"]))
    )
    return sorted(
        names[row.source_id]
        for row in Warehouse(Outputs(spark, folder)).store(puts, batch).collect()
    )


def test_catalog_listing_does_not_scan_content(spark, odd, tmp_path):
    store(spark, tmp_path, "one", ".fresh")
    listing = raw_zone.raw_zone_catalog(spark, odd.folder, tmp_path, prefix="a/")
    assert get_scan_schemas(listing) == [
        "struct<object_key:string,size_bytes:bigint,version:int>"
    ]
    expected = [
        (row.object_key, len(row.content))
        for row in odd.raw_objects
        if row.object_key.startswith("a/")
    ]
    assert_same_rows(
        collect_tuples(listing.select("object_key", "size_bytes")),
        [*expected, ("a/.fresh", 3)],
    )


def test_folder_listing_includes_empty_files_and_dotfiles(spark, odd, tmp_path):
    write_files(read_table(spark, odd.folder, "raw_objects"), str(tmp_path))
    expected = collect_tuples(odd.sql(raw_zone_sql.RAW_ZONE_LISTING))
    assert_same_rows(
        collect_tuples(raw_zone.folder_listing(spark, str(tmp_path))), expected
    )


def test_filter_by_keys_is_exact_and_prunes_row_groups_for_small_batches(
    spark, tmp_path, monkeypatch
):
    session, num_rows = spark.newSession(), 100_000
    session.conf.set("spark.sql.adaptive.enabled", False)
    for setting in (
        "parquet.block.row.count.limit",
        "parquet.bloom.filter.expected.ndv#object_key",
    ):
        monkeypatch.setitem(zone_table._Catalog._WRITE_OPTIONS, setting, 1000)
    key = concat(md5(col("id").cast("string")), lit("/it's é\\")).alias("object_key")
    objects_df = session.range(num_rows).select(
        key, now().alias("stored_at"), lit(b"").alias("content")
    )
    zone = zone_table.ZoneTable(Outputs(session, tmp_path), objects_df)
    zone.update_catalog()

    # These keys span the whole key range, so min/max statistics prune almost no row groups.
    keys_df = session.range(num_rows - 5, num_rows + 500).select(key)
    small_batch_df, *large_batch_dfs = (
        zone_table.filter_by_keys(zone.entries(), keys_df, key_bytes)
        for key_bytes in (1, 1 << 20, 1 << 40)
    )
    for matched_df in small_batch_df, *large_batch_dfs:
        assert sorted(row[:1] for row in matched_df.collect()) == sorted(
            collect_tuples(keys_df.limit(5))
        )
    scan = small_batch_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= num_rows / 10


@pytest.mark.parametrize(
    ("theirs", "stored", "writes"), [("z", ["x", "y"], 1), ("y", ["x"], 2)]
)
def test_batch_is_rewritten_only_on_key_conflict_with_concurrent_writer(
    spark, tmp_path, monkeypatch, theirs, stored, writes
):
    original_write = outputs.write_parquet
    written_paths = []

    def write_with_concurrent_commit(df, path, *options):
        original_write(df, path, *options)
        if path.endswith(".ours"):
            written_paths.append(path)
            store(spark, tmp_path, "theirs", theirs)

    monkeypatch.setattr(outputs, "write_parquet", write_with_concurrent_commit)
    assert (
        store(spark, tmp_path, "ours", "x", "y")
        == store(spark, tmp_path, "ours", "x", "y")
        == stored
    )
    keys = [
        row.object_key
        for row in Warehouse(Outputs(spark, tmp_path)).raw_zone.entries().collect()
    ]
    assert len(written_paths) == writes and len(keys) == len(set(keys)) == 2 * (
        len(stored) + 1
    )


def test_concurrent_writers_are_rejected_on_object_store(spark, odd):
    # The bucket name is a placeholder.
    with pytest.raises(ValueError, match="only one writer"):
        raw_zone_concurrent_writers(spark, odd.folder, "s3a://example/warehouse")
