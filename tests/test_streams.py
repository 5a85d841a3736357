"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import shutil
from functools import partial
from itertools import product
from operator import itemgetter

import pytest

from tests.brute_force import warehouse
from tests.brute_force.formats import (
    group_by_key,
    parse_valid_maf,
    sha,
    decode_strict_base64,
    decompress_zstd,
)
from tests.builders import make_maf_item, task
from tests.support import (
    assert_same_rows,
    append_landing_file,
    collect_tuples,
    read_output_table,
)
from variantlake.operators.warehouse import Warehouse
from variantlake.sources.outputs import Outputs
from variantlake.sources.tables import read_table
from variantlake.streaming import (
    arrival,
    duplicates,
    expiry,
    expiry_sql,
    gene_counts,
    lake,
    receive,
)

ID_COLUMN_BY_TABLE = {"broker_tasks": "delivery_id", "socket_transfers": "transfer_id"}
NUM_BATCHES = 3


@pytest.fixture
def run_in_pieces(spark, tmp_path, stop_at):
    """Land deliveries in batches: process the first, interrupt the second, then restart and run to completion."""

    def run(job, tables, stopped_table):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for name in ("raw_objects", "central_resources", "variant_calls"):
            shutil.copyfile(
                f"{tables.folder}/{name}.parquet", landing_dir / f"{name}.parquet"
            )

        def land_batch(index):
            for name, id_column in ID_COLUMN_BY_TABLE.items():
                rows = sorted(
                    map(vars, getattr(tables, name)),
                    key=itemgetter("received_at", id_column),
                )
                append_landing_file(
                    landing_dir,
                    name,
                    rows[
                        len(rows)
                        * index
                        // NUM_BATCHES : len(rows)
                        * (index + 1)
                        // NUM_BATCHES
                    ],
                )

        run_job = partial(job, spark, str(landing_dir), tmp_path, files_per_batch=1)
        land_batch(0)
        run_job()
        for index in range(1, NUM_BATCHES):
            land_batch(index)
        stop_at(stopped_table, run_job)
        return collect_tuples(run_job())

    return run


@pytest.fixture(params=["odd", "sample"])
def deliveries(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("source", "stopped_table"),
    [("odd", "warehouse/task_acks"), ("sample", "warehouse/raw_zone")],
)
def test_task_receive_stream(
    spark, tmp_path, request, run_in_pieces, source, stopped_table
):
    tables = request.getfixturevalue(source)
    expected = list(warehouse.task_receive_stream(tables))
    assert_same_rows(
        run_in_pieces(receive.task_receive_stream, tables, stopped_table), expected
    )

    objects = read_output_table(spark, tmp_path, "warehouse/raw_zone")
    expected_keys = [
        row[4]
        for row in expected
        if row[3] == "Maf" and row[5] in ("stored", "sidecar_exists")
    ]
    assert sorted(row.object_key for row in objects if not row.is_sidecar) == sorted(
        expected_keys
    )
    assert sum(row.is_sidecar for row in objects) == sum(
        row[3] == "Maf" and row[6] for row in expected
    )
    store = Warehouse(
        Outputs(spark, tmp_path),
        resources=read_table(spark, tables.folder, "central_resources"),
    )
    resources_df = store.clinical.read().select(
        "resource_type", "resource_id", "write_count", "source_id", "resource_json"
    )
    assert_same_rows(
        collect_tuples(resources_df), warehouse.central_fhir_upsert(tables)
    )
    malformed_ids = [row[0] for row in expected if row[5] == "malformed"]
    assert sorted(
        row.delivery_id
        for row in read_output_table(spark, tmp_path, "quarantine/tasks")
    ) == sorted(malformed_ids)


def test_socket_receive_stream(spark, tmp_path, run_in_pieces, deliveries):
    expected = list(warehouse.socket_receive_stream(deliveries))
    assert_same_rows(
        run_in_pieces(
            receive.socket_receive_stream, deliveries, "warehouse/socket_acks"
        ),
        expected,
    )
    files = [
        row
        for row in read_output_table(spark, tmp_path, "warehouse/raw_zone")
        if not row.is_sidecar
    ]
    assert_same_rows(
        [(row.object_key, sha(row.content)) for row in files],
        [row[2:] for row in expected if row[3]],
    )
    rejected = [
        (row.transfer_id, row.refusal)
        for row in read_output_table(spark, tmp_path, "quarantine/transfers")
    ]
    assert_same_rows(rejected, [row[:2] for row in expected if row[2] is None])


def test_expiry_monitor(run_in_pieces, deliveries):
    result = run_in_pieces(
        expiry.task_expiry_stream, deliveries, "monitor/task_deliveries"
    )
    assert_same_rows(result, collect_tuples(deliveries.sql(expiry_sql.TASK_EXPIRY)))


def test_ledger_records_each_new_file_once(spark, tmp_path, run_in_pieces, deliveries):
    expected = list(warehouse.duplicate_delivery_stream(deliveries))
    assert_same_rows(
        run_in_pieces(
            duplicates.duplicate_delivery_stream, deliveries, "monitor/file_ledger"
        ),
        expected,
    )
    ledger = read_output_table(spark, tmp_path, "monitor/file_ledger")
    assert sorted(row.maf_id for row in ledger) == sorted(
        row[0] for row in expected if not row[6]
    )


def test_clinical_arrival(run_in_pieces, deliveries):
    result = run_in_pieces(
        arrival.clinical_arrival_stream, deliveries, "monitor/arrivals"
    )
    assert_same_rows(result, warehouse.clinical_arrival_stream(deliveries))


@pytest.mark.parametrize(
    "job",
    [
        receive.task_receive_stream,
        receive.socket_receive_stream,
        arrival.clinical_arrival_stream,
    ],
)
def test_files_with_overlapping_time_ranges_match_single_batch_result(
    spark, sample, tmp_path, job
):
    for name in ("raw_objects", "central_resources"):
        shutil.copyfile(f"{sample.folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    for name, offset in product(ID_COLUMN_BY_TABLE, (1, 0)):
        append_landing_file(
            tmp_path, name, list(map(vars, getattr(sample, name)))[offset::2]
        )
    assert_same_rows(
        collect_tuples(job(spark, str(tmp_path), files_per_batch=1)),
        getattr(warehouse, job.__name__)(sample),
    )


def test_late_delivery_is_processed_and_reported(spark, empty, tmp_path):
    for name in ("raw_objects", "central_resources"):
        shutil.copyfile(f"{empty.folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    for batch in [(1, 100)], [(2, 50), (3, 200)]:
        append_landing_file(
            tmp_path,
            "broker_tasks",
            [
                task(delivery_id, [make_maf_item(b"x")], seconds)
                for delivery_id, seconds in batch
            ],
        )
        acks_df = receive.task_receive_stream(spark, str(tmp_path), tmp_path / "out")
    assert_same_rows(
        collect_tuples(acks_df.select("delivery_id", "ok")),
        [(1, True), (2, False), (3, False)],
    )
    assert [
        row.delivery_id
        for row in read_output_table(spark, tmp_path / "out", "late/tasks")
    ] == [2]


def test_concurrent_streams_store_each_key_once_after_partial_failure(
    spark, sample, tmp_path, stop_at
):
    run_job = partial(
        receive.raw_zone_concurrent_writers, spark, sample.folder, tmp_path
    )
    stop_at("warehouse/task_acks", run_job)
    assert len(read_output_table(spark, tmp_path, "warehouse/socket_acks")) == len(
        sample.socket_transfers
    )

    puts = [
        (t.key, "socket", t.transfer_id, sha(t.payload))
        for t in warehouse.transfers(sample)
        if t.key
    ]
    for delivery, _, item in warehouse.iter_active_items(sample, "Maf"):
        if (content := decode_strict_base64(item["bytes_b64"])) is not None:
            puts.append(
                (
                    warehouse.get_item_key(item),
                    "task",
                    delivery.delivery_id,
                    sha(content),
                )
            )
    puts = group_by_key(puts, itemgetter(0))
    existing = {row.object_key: sha(row.content) for row in sample.raw_objects}
    for (
        key,
        existed,
        task_count,
        socket_count,
        stored_count,
        rejected_count,
        *winner,
    ) in collect_tuples(run_job()):
        key_puts = puts.pop(key)
        assert (task_count, socket_count) == tuple(
            sum(put[1] == transport for put in key_puts)
            for transport in ("task", "socket")
        )
        assert (existed, stored_count, stored_count + rejected_count) == (
            key in existing,
            key not in existing,
            len(key_puts),
        )
        assert (key, *winner) in (
            [(key, "existing", None, existing[key])] if existed else key_puts
        )
    keys = [
        *existing,
        *(
            row.object_key
            for row in read_output_table(spark, tmp_path, "warehouse/raw_zone")
        ),
    ]
    assert not puts and len(set(keys)) == len(keys)


def test_gene_counts(spark, tmp_path, run_in_pieces, deliveries):
    result = run_in_pieces(
        gene_counts.gene_counts_stream, deliveries, "monitor/gene_counts"
    )
    assert_same_rows(result, warehouse.gene_counts_stream(deliveries))
    invalid_ids = [
        row.transfer_id
        for row in deliveries.socket_transfers
        if not parse_valid_maf(decompress_zstd(row.payload))
    ]
    assert sorted(
        row.transfer_id
        for row in read_output_table(spark, tmp_path, "quarantine/payloads")
    ) == sorted(invalid_ids)


def test_warehouse_lake_stream_end_to_end(spark, sample, tmp_path, run_in_pieces):
    expected = list(warehouse.warehouse_lake_stream(sample))
    assert_same_rows(
        run_in_pieces(lake.warehouse_lake_stream, sample, "lake/sample_files"), expected
    )
    calls_df = read_table(spark, [sample.folder, tmp_path], "variant_calls")
    assert calls_df.dropna(subset="tumor_sample_barcode").count() == sum(
        row[3] for row in expected
    )
