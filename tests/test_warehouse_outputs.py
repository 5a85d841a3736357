"""Tests for the warehouse batch job outputs, including idempotency and recovery after a restart."""

import json

import pytest

from tests import odd_rows
from tests.brute_force import site, warehouse
from tests.brute_force.formats import Maf, patient_of
from tests.builders import at, make_variant_call
from tests.support import (
    assert_same_rows,
    read_folder_files,
    collect_tuples,
    write_tables,
    read_output_table,
)
from variantlake.operators.current_calls import CurrentCalls
from variantlake.operators.portal import StudyMetadata
from variantlake.operators.warehouse import Warehouse
from variantlake.plans import central_store, lake, lake_sql, portal, raw_zone, transfer
from variantlake.sources.outputs import Outputs
from variantlake.sources.resource_store import open_central_store
from variantlake.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize(
    "stopped_table", ["outgoing/bundle_tasks", "warehouse/raw_zone", "lake/variants"]
)
def test_round_trip_resumes_at_any_stage_without_duplicates(
    spark, odd, tmp_path, stop_at, stopped_table
):
    stop_at(
        stopped_table,
        lambda: transfer.site_to_lake_round_trip(spark, odd.folder, tmp_path),
    )
    result = transfer.site_to_lake_round_trip(spark, odd.folder, tmp_path)
    assert_same_rows(collect_tuples(result), site.site_to_lake_round_trip(odd))

    accepted = site.get_created_uploads(odd)
    keys = {
        key
        for u in accepted
        for key in (f"{u.partner_id}/{u.maf_id}.maf.zstd", f"meta/{u.maf_id}.json")
    }
    assert sorted(
        row.object_key
        for row in read_output_table(spark, tmp_path, "warehouse/raw_zone")
    ) == sorted(keys)
    charts = [
        site.charts(odd)[u.partner_id, patient_of(sample)]
        for u in accepted
        for sample in u.maf.samples()
    ]
    resources = {
        (resource.resource_type, resource.resource_id)
        for chart in charts
        for resource in chart
    }
    assert_same_rows(
        [
            row[:2]
            for row in Warehouse(Outputs(spark, tmp_path)).clinical.read().collect()
        ],
        resources,
    )


def test_raw_zone_both_lanes_rerun_writes_nothing(spark, odd, tmp_path, stop_at):
    stop_at(
        "warehouse/raw_zone",
        lambda: raw_zone.raw_zone_both_lanes(spark, odd.folder, tmp_path),
    )
    raw_zone.raw_zone_both_lanes(spark, odd.folder, tmp_path)
    files_before = read_folder_files(tmp_path)
    rerun_df = raw_zone.raw_zone_both_lanes(spark, odd.folder, tmp_path)
    assert_same_rows(collect_tuples(rerun_df), warehouse.raw_zone_both_lanes(odd))
    assert read_folder_files(tmp_path) == files_before
    for row in read_output_table(spark, tmp_path, "warehouse/raw_zone"):
        if row.is_sidecar:
            assert row.object_key == "meta/{maf_id}.json".format(
                **json.loads(row.content)
            )


def test_central_fhir_upsert_is_idempotent_on_retry(spark, odd, tmp_path, stop_at):
    stop_at(
        "warehouse/clinical/resources",
        lambda: central_store.central_fhir_upsert(spark, odd.folder, tmp_path),
    )
    with pytest.raises(FileNotFoundError):
        read_output_table(spark, tmp_path, "warehouse/clinical/resources")
    merged_df = central_store.central_fhir_upsert(spark, odd.folder, tmp_path)
    assert_same_rows(collect_tuples(merged_df), warehouse.central_fhir_upsert(odd))
    rejected = [
        row[:2] for row in warehouse.task_receive_stream(odd) if row[5] == "rejected"
    ]
    assert_same_rows(
        [row[:2] for row in read_output_table(spark, tmp_path, "quarantine/bundles")],
        rejected,
    )


def test_undecodable_items_are_quarantined(spark, odd, tmp_path):
    transfer.task_decode(spark, odd.folder, tmp_path)
    failed = [row for row in warehouse.task_decode(odd) if row[3] != "ok"]
    assert_same_rows(read_output_table(spark, tmp_path, "quarantine/items"), failed)


def test_raw_zone_copy_completes_partial_copy(spark, odd, tmp_path):
    partial_input = write_tables(
        tmp_path / "half", raw_objects=odd_rows.raw_objects()[::2]
    )
    raw_zone.raw_zone_copy(spark, partial_input.folder, tmp_path / "out")
    raw_zone.raw_zone_copy(spark, odd.folder, tmp_path / "out")
    copies = read_folder_files(tmp_path / "out/store")
    assert sorted(copies.values()) == sorted(row.content for row in odd.raw_objects)
    assert (
        copies["archive/a/.json"] == b"a/.json" and copies["archive/a/empty.maf"] == b""
    )


@pytest.mark.parametrize("job", [lake.lake_variants_replay, lake.maf_to_parquet_wide])
def test_replay_overwrites_table_and_quarantines_unreadable_files(
    spark, odd, tmp_path, job
):
    first_run_rows = collect_tuples(job(spark, odd.folder, tmp_path))
    assert_same_rows(collect_tuples(job(spark, odd.folder, tmp_path)), first_run_rows)
    assert {
        row.object_key: row.reason
        for row in read_output_table(spark, tmp_path, "quarantine/files")
    } == {
        "a/twin.maf": "ragged_row",
        "a/cut.maf.zstd": "bad_zstd",
        "a/plain.maf.zst": "bad_zstd",
        "a/empty.maf.zst": "bad_zstd",
        "a/packed.maf": "bad_utf8",
        "a/latin.maf": "bad_utf8",
        "a/empty.maf": "no_barcode_columns",
        "a/half.maf": "no_barcode_columns",
        "a/twice.maf": "repeated_column",
    }


def test_incremental_load_is_atomic_and_idempotent(spark, odd, tmp_path, stop_at):
    table = Outputs(spark, tmp_path).table(
        "lake/variant_calls", read_table(spark, odd.folder, "variant_calls")
    )
    stop_at(
        "lake/variant_calls",
        lambda: lake.lake_incremental_load(spark, odd.folder, tmp_path),
    )
    assert table.read().count() == len(odd.variant_calls)

    expected = list(warehouse.lake_incremental_load(odd))
    assert_same_rows(
        collect_tuples(lake.lake_incremental_load(spark, odd.folder, tmp_path)),
        expected,
    )
    rerun_df = lake.lake_incremental_load(spark, odd.folder, tmp_path)
    assert_same_rows(
        collect_tuples(rerun_df), [(*row[:2], False, *row[3:]) for row in expected]
    )
    assert table.read().count() == sum(row[4] for row in expected)
    assert table.read(version=0).count() == len(odd.variant_calls)


@pytest.mark.parametrize("merges", [[9], [1, 2, 3, 3, 5, 2, 9, 9]])
def test_current_calls_are_independent_of_load_batching(
    spark, odd, tmp_path, stop_at, merges
):
    current = CurrentCalls(
        Outputs(spark, tmp_path),
        "current",
        read_table(spark, odd.folder, "variant_calls"),
    )
    stop_at("current/ledger", lambda: current.merge(3))
    assert current.read().isEmpty()
    for last_load in merges:
        current.merge(last_load)
    assert_same_rows(
        collect_tuples(current.summary()),
        collect_tuples(odd.sql(lake_sql.CURRENT_CALLS_BY_SAMPLE)),
    )
    calls_df = (
        current.read()
        .where("tumor_sample_barcode = 'p3_T'")
        .select("maf_id", "start_position")
    )
    assert_same_rows(
        collect_tuples(calls_df), [("file-2", 1), ("file-2", 2), ("file-2", 4)]
    )


def test_package_export_writes_seven_files_and_overwrites_on_rerun(
    spark, odd, tmp_path
):
    portal.portal_package_export(
        spark, odd.folder, tmp_path, StudyMetadata("old", reference_genome="hg38")
    )
    assert (tmp_path / "packages/a/twin/meta_study.txt").read_text().splitlines() == [
        "cancer_study_identifier: old",
        "type_of_cancer: mixed",
        "name: Cohort study",
        "description: Cohort data set",
        "reference_genome: hg38",
        "add_global_case_list: true",
    ]
    portal.portal_package_export(spark, odd.folder, tmp_path)
    files = read_folder_files(tmp_path / "packages")
    stored_mafs = warehouse.get_stored_mafs(odd)
    assert len(files) == 7 * len(stored_mafs) and [
        path.name for path in tmp_path.iterdir()
    ] == ["packages"]
    for partner_id, maf_id, name, text in warehouse.portal_meta_files(odd):
        if partner_id != "..":
            assert files[f"{partner_id}/{maf_id}/{name}"] == text.encode()
            assert (
                files[f"{partner_id}/{maf_id}/{maf_id}.maf"]
                == stored_mafs[partner_id, maf_id].data
            )
    assert files["a/twin/data_clinical_patient.txt"].endswith(
        b"PATIENT_ID\tDIAGNOSIS\nw\tOther\n"
    )


def test_cohort_study_has_all_mutations_under_one_header_and_overwrites_previous(
    spark, odd, tmp_path
):
    old_input = write_tables(
        tmp_path / "earlier",
        variant_calls=[make_variant_call("gone_T", n) for n in range(2000)],
    )
    portal.portal_cohort_study(spark, old_input.folder, tmp_path)
    portal.portal_cohort_study(spark, odd.folder, tmp_path)
    files = read_folder_files(tmp_path / "study")
    assert (
        len(files) == 7
        and b"data_filename: data_mutations.maf\n" in files["meta_mutation.txt"]
    )
    mutations = Maf(files["data_mutations.maf"])
    expected_calls = [
        row for row in odd.variant_calls if "_" in row.tumor_sample_barcode
    ]
    values = [
        [getattr(row, name.lower()) for name in mutations.header]
        for row in expected_calls
    ]
    assert_same_rows(
        mutations.rows,
        [["" if value is None else str(value) for value in row] for row in values],
    )


def test_small_batch_does_not_rewrite_store_after_1000x_growth(spark, tmp_path):
    initial_rows = [("Patient", str(number), at(500), "old") for number in range(5)]
    initial_df = spark.createDataFrame(initial_rows, SCHEMAS["central_resources"])

    def upsert_and_publish(*writes):
        store = open_central_store(Outputs(spark, tmp_path), initial_df)
        rows = [
            ("Patient", resource_id, at(seconds), f"at {seconds}", seconds, 1)
            for resource_id, seconds in writes
        ]
        store.upsert(spark.createDataFrame(rows, store.log.start.schema))
        published_df = store.publish()
        assert_same_rows(collect_tuples(published_df), collect_tuples(store.read()))
        return published_df.collect(), store.merged.current_folders()

    _, initial_folders = upsert_and_publish(("1", 20), ("2", 30))
    _, folders_after_growth = upsert_and_publish(
        *((f"new-{number}", 1) for number in range(4995))
    )
    _, folders_after_small_batch = upsert_and_publish(("1", 10))
    rows, final_folders = upsert_and_publish(("1", 10), ("2", 40))
    assert (
        initial_folders
        != folders_after_growth
        == folders_after_small_batch
        == final_folders
    )
    changed = sorted(
        (row.resource_id, row.resource_json, row.write_count)
        for row in rows
        if row.write_count > 1
    )
    assert len(rows) == 5000 and changed == [("1", "at 20", 2), ("2", "at 40", 2)]
    assert sorted(row.resource_id for row in rows if not row.write_count) == [
        "0",
        "3",
        "4",
    ]
