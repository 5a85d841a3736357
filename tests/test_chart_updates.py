"""Test that charts of any size are exported as one transaction and that updates propagate to the warehouse."""

import json

import pytest

from tests.builders import (
    at,
    make_dependent_resource,
    make_fhir_item,
    maf,
    patient,
    make_linkage_reply,
    site,
    stored,
    task,
)
from tests.support import (
    assert_same_rows,
    collect_tuples,
    write_tables,
    read_output_table,
)
from tests.test_site_outputs import extract_bundle_resources
from variantlake.operators.warehouse import Warehouse
from variantlake.plans import (
    central_store,
    patient_export,
    site_store,
    transfer,
    uploads,
)
from variantlake.sources.outputs import Outputs

SINGLE_PATIENT_TABLES = {
    "partner_sites": [site("a")],
    "linkage_replies": [make_linkage_reply(1, "a", "P1", "X")],
    "maf_uploads": [(1, "a", at(), maf("G|P1_T|P1_N"))],
    "export_requests": [(1, "a", at(), "P1"), (2, "a", at(), "r")],
}


def central(spark, output_dir):
    rows = Warehouse(Outputs(spark, output_dir)).clinical.read().collect()
    return {row.resource_id: json.loads(row.resource_json) for row in rows}


@pytest.fixture(scope="module")
def huge_chart(tmp_path_factory):
    resources = [
        patient("r", "P1"),
        *(
            make_dependent_resource("Observation", f"o{index}", "r")
            for index in range(24_999)
        ),
    ]
    rows = [("a", *stored(resource)) for resource in resources]
    return write_tables(
        tmp_path_factory.mktemp("huge"), site_resources=rows, **SINGLE_PATIENT_TABLES
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (patient_export.patient_export_all, "bundles"),
        (patient_export.patient_export_strict, "bundles"),
        (patient_export.patient_export_by_id, "requested_bundles"),
        (patient_export.patient_export_by_logical_id, "record_bundles"),
        (patient_export.patient_outbox, "bundle_tasks"),
        (patient_export.clinical_sync, "bundle_tasks"),
        (uploads.maf_upload_ingest, "bundles"),
        (transfer.site_to_lake_round_trip, "bundle_tasks"),
    ],
)
def test_large_chart_is_exported_as_single_transaction(
    spark, huge_chart, tmp_path, job, table
):
    job(spark, huge_chart.folder, tmp_path)
    (row,) = read_output_table(spark, tmp_path, f"outgoing/{table}")
    (bundle,) = (
        [json.dumps(item["bundle"]) for item in json.loads(row.body)]
        if "body" in row
        else [row.bundle_json]
    )
    assert len(extract_bundle_resources(bundle)) == 25_000


def test_outbox_resends_reverted_chart_and_skips_unchanged_chart(spark, tmp_path):
    for run_index, gender in enumerate(["male", "female", "male", "male"]):
        resources = [("a", *stored(patient("r", "P1", gender=gender)))]
        tables = write_tables(
            tmp_path / str(run_index), site_resources=resources, **SINGLE_PATIENT_TABLES
        )
        assert patient_export.patient_outbox(
            spark, tables.folder, tmp_path
        ).count() == min(run_index + 1, 3)
    outputs = Outputs(spark, tmp_path)
    Warehouse(outputs).receive_bundles(outputs.table("outgoing/bundle_tasks").read())
    assert central(spark, tmp_path)["r"]["gender"] == "male"


def pushed(file_id, days, resource_type, logical_id, fields):
    request = f'<request><method value="PUT"/><url value="{resource_type}/{logical_id}"/></request>'
    entry = f'<entry><resource><{resource_type}><id value="{logical_id}"/>{fields}</{resource_type}></resource>{request}</entry>'
    return (
        file_id,
        "a",
        at(days=days),
        f'<Bundle><type value="transaction"/>{entry}</Bundle>',
    )


def test_sync_tracks_resource_moved_between_charts_across_restart(
    spark, tmp_path, stop_at
):
    resources = [
        patient("r", "P1"),
        patient("s", "P2"),
        patient("t", "P3"),
        make_dependent_resource("Condition", "c", "r"),
    ]
    tables = write_tables(
        tmp_path / "in",
        linkage_replies=[
            make_linkage_reply(1, "a", "P1", "X"),
            make_linkage_reply(2, "a", "P2", "Y"),
        ],
        site_resources=[("a", *stored(resource)) for resource in resources],
        pushed_bundles=[
            pushed(
                1,
                0,
                "Condition",
                "c",
                '<subject><reference value="Patient/s"/></subject>',
            ),
            pushed(
                2,
                31,
                "Condition",
                "c",
                '<subject><reference value="Patient/r"/></subject>',
            ),
            pushed(
                3,
                61,
                "Patient",
                "r",
                '<identifier><system value="local"/><value value="P1"/></identifier><name/>',
            ),
            (4, "a", at(days=61), "<Bundle>"),
        ],
    )
    stop_at(
        "outgoing/bundle_tasks",
        lambda: patient_export.clinical_sync(spark, tables.folder, tmp_path),
        skip=1,
    )
    patient_export.clinical_sync(spark, tables.folder, tmp_path)
    report_df = patient_export.clinical_sync(spark, tables.folder, tmp_path)
    counts_by_run = {
        ("initial", "new"): (2, 1),
        ("2025-03", "changed"): (1, 2),
        ("2025-04", "changed"): (2, 1),
    }
    expected = [
        (*run, *chart)
        for run, counts in counts_by_run.items()
        for chart in zip(("P1", "P2"), counts)
    ]
    assert_same_rows(
        collect_tuples(
            report_df.select("run_name", "reason", "local_id", "resource_count")
        ),
        expected,
    )
    assert len(read_output_table(spark, tmp_path, "outgoing/bundle_tasks")) == 6
    assert central(spark, tmp_path)["c"]["subject"] == {"reference": "Patient/r"}
    assert read_output_table(spark, tmp_path, "site/sync_failures") == [
        ("initial", "a", "P3", "PseudoError")
    ]
    assert [
        row.file_id
        for row in read_output_table(spark, tmp_path, "site/push_quarantine")
    ] == [4]


def test_late_files_are_synced_once_after_completed_or_interrupted_monthly_run(
    spark, tmp_path, stop_at
):
    def run_sync(*genders):
        fields = '<identifier><value value="P1"/></identifier><gender value="{}"/>'
        files = [
            pushed(day, day, "Patient", "r", fields.format(gender))
            for day, gender in enumerate(genders)
        ]
        tables = write_tables(
            tmp_path / "".join(genders), pushed_bundles=files, **SINGLE_PATIENT_TABLES
        )
        return sorted(
            row.run_name
            for row in patient_export.clinical_sync(
                spark, tables.folder, tmp_path
            ).collect()
        )

    assert run_sync("a") == ["2025-03"]
    stop_at("outgoing/bundle_tasks", lambda: run_sync("a", "b"))
    assert (
        run_sync("a", "b", "c")
        == run_sync("a", "b", "c")
        == ["2025-03", "2025-03_2", "2025-03_3"]
    )
    assert central(spark, tmp_path)["r"]["gender"] == "c"


def test_deeply_nested_xml_is_fully_loaded_and_synced(spark, tmp_path):
    def make_nested_bundle(file_id, depth):
        nested_xml = f'{"<note>" * depth}<text value="é"/>{"</note>" * depth}'
        return pushed(
            file_id,
            0,
            "Patient",
            depth,
            f'{nested_xml}<identifier><value value="P1"/></identifier>',
        )

    tables = write_tables(
        tmp_path,
        pushed_bundles=[make_nested_bundle(1, 600), make_nested_bundle(2, 20_000)],
        **SINGLE_PATIENT_TABLES,
    )
    loaded_df = site_store.site_store_load(spark, tables.folder, tmp_path / "load")
    assert_same_rows(
        collect_tuples(loaded_df.select("resource_id", "identifier_values")),
        [("600", ["P1"]), ("20000", ["P1"])],
    )
    for row in read_output_table(spark, tmp_path / "load", "site/store/resources"):
        depth = int(row.resource_id)
        assert (
            '"note":[{' * depth + '"text":"é"' + "}]" * depth + ',"identifier"'
            in row.resource_json
        )
    assert [
        row.resource_count
        for row in patient_export.clinical_sync(spark, tables.folder).collect()
    ] == [2]


def test_raw_chart_preserves_all_fields_and_writes_empty_bundle_when_unmatched(
    spark, tmp_path
):
    resources = [
        patient("r", "P1", name=[{"family": "Made-up"}]),
        make_dependent_resource("Condition", "c", "r", note="100%"),
    ]
    tables = write_tables(
        tmp_path,
        site_resources=[("a", *stored(resource)) for resource in resources],
        **SINGLE_PATIENT_TABLES,
    )
    site_store.patient_raw_chart(spark, tables.folder, tmp_path)
    entries = [
        {"resource": resource, "search": {"mode": mode}}
        for resource, mode in zip(resources, ("match", "include"))
    ]
    assert {
        row.request_id: json.loads(row.bundle_json)
        for row in read_output_table(spark, tmp_path, "site/raw_charts")
    } == {
        1: {
            "resourceType": "Bundle",
            "type": "searchset",
            "total": 1,
            "entry": entries,
        },
        2: {"resourceType": "Bundle", "type": "searchset", "total": 0, "entry": []},
    }


def test_overwriting_resource_with_different_patient_reports_conflict(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        central_resources=[
            stored(make_dependent_resource("Condition", "c", "A")),
            stored(make_dependent_resource("Condition", "d", "B")),
        ],
        broker_tasks=[
            task(
                1,
                [
                    make_fhir_item(
                        make_dependent_resource("Condition", "c", "B"),
                        make_dependent_resource("Condition", "d", "B"),
                    )
                ],
            )
        ],
    )
    assert collect_tuples(
        central_store.central_write_conflicts(spark, tables.folder)
    ) == [("Condition", "c", 2, 1, 1, at())]


def test_incremental_loads_extend_history_with_out_of_order_deliveries(spark, tmp_path):
    writes = [
        (0, "a"),
        (10, "b"),
        (20, "b"),
        (4000, "b"),
        (8000, "b"),
        (8000, "a"),
        (8010, "a"),
        (20_000, "c"),
    ]
    tasks = [
        task(n, [make_fhir_item(patient("r", "X", gender=gender))], seconds)
        for n, (seconds, gender) in enumerate(writes)
    ]
    for run_index, received_tasks in enumerate([tasks[3:6], tasks, tasks]):
        initial_resources = [stored(patient("r", "X", gender="a"))]
        tables = write_tables(
            tmp_path / str(run_index),
            central_resources=initial_resources,
            broker_tasks=received_tasks,
        )
        history_df = central_store.central_resource_history(
            spark, tables.folder, tmp_path
        )
    assert sorted(
        collect_tuples(
            history_df.select(
                "version_no", "task_id", "valid_from", "valid_to", "repeat_count"
            )
        )
    ) == [
        (1, None, None, at(10), 1),
        (2, "task-1", at(10), at(8000), 3),
        (3, "task-5", at(8000), at(20_000), 1),
        (4, "task-7", at(20_000), None, 0),
    ]
    as_of_df = central_store.central_resource_history(
        spark, tables.folder, tmp_path, at(8000)
    )
    assert [row.version_no for row in as_of_df.collect()] == [3]
