"""Tests for site job outputs: outgoing data, site-local data and idempotency across restarts."""

import json
from collections import Counter

import pytest
import zstandard

from tests.brute_force import site
from tests.brute_force.formats import (
    exchange_json,
    group_by_key,
    is_valid_bundle,
    is_transaction,
    patient_of,
    sha,
)
from tests.builders import at
from tests.support import (
    assert_same_rows,
    read_folder_files,
    collect_tuples,
    write_tables,
    read_output_table,
)
from variantlake.plans import (
    patient_export,
    pseudonyms,
    search_pages,
    site_store,
    uploads,
)
from variantlake.sources.outputs import Outputs
from variantlake.sources.tables import SCHEMAS, read_table


def extract_bundle_resources(bundle_json):
    """Assert that a bundle is valid for the central store and return its resources as sorted exchange JSON."""
    bundle = json.loads(bundle_json)
    assert list(bundle) == ["resourceType", "type", "entry"]
    assert is_valid_bundle(bundle) and is_transaction(bundle)
    return tuple(
        sorted(
            json.dumps(e["resource"], ensure_ascii=False, separators=(",", ":"))
            for e in bundle["entry"]
        )
    )


def get_expected_chart_export(tables, key):
    pseudonym = site.pseudonyms(tables)[key]
    return tuple(
        sorted(
            exchange_json(resource.doc, key[1], pseudonym)
            for resource in site.charts(tables)[key]
        )
    )


def read_sent_bundles(spark, folder):
    return [
        (row.partner_id, extract_bundle_resources(row.bundle_json))
        for row in read_output_table(spark, folder, "outgoing/bundles")
    ]


@pytest.mark.parametrize("stopped_table", ["outgoing/bundles", "site/receipts"])
def test_ingest_writes_all_outputs_exactly_once_after_restart(
    spark, odd, tmp_path, stop_at, stopped_table
):
    stop_at(
        stopped_table, lambda: uploads.maf_upload_ingest(spark, odd.folder, tmp_path)
    )
    assert_same_rows(
        collect_tuples(uploads.maf_upload_ingest(spark, odd.folder, tmp_path)),
        site.maf_upload_ingest(odd),
    )

    files = read_folder_files(tmp_path / "outgoing/files")
    accepted = site.get_created_uploads(odd)
    for (partner_id, maf_id), maf_uploads in group_by_key(
        accepted, lambda u: (u.partner_id, u.maf_id)
    ).items():
        earliest = min(maf_uploads, key=lambda u: (u.uploaded_at, u.upload_id))
        level = site.get_site_setting(odd, partner_id, "zstd_level", 3)
        assert files.pop(f"{partner_id}/{maf_id}.maf.zstd") == zstandard.compress(
            earliest.sent.data, level
        )
        barcode_pairs = zip(earliest.maf.barcodes(), earliest.sent.barcodes())
        by_patient = group_by_key(
            barcode_pairs,
            lambda pair, partner=partner_id: site.pseudonyms(odd)[
                partner, patient_of(pair[0])
            ],
        )
        assert json.loads(files.pop(f"{partner_id}/meta/{maf_id}.json")) == {
            "maf_id": maf_id,
            "origin_maf_id": sha(earliest.body),
            "partner_id": partner_id,
            "checked_fhir": True,
            "patient_sample_suffix": True,
            "patient_to_sample": {
                pseudonym: sorted({sent for _, sent in pairs})
                for pseudonym, pairs in by_patient.items()
            },
        }
    assert not files

    patients = {
        (u.partner_id, patient_of(sample))
        for u in accepted
        for sample in u.maf.samples()
    }
    assert_same_rows(
        read_sent_bundles(spark, tmp_path),
        [(key[0], get_expected_chart_export(odd, key)) for key in patients],
    )

    receipts = sorted(
        read_output_table(spark, tmp_path, "site/receipts"),
        key=lambda row: row.upload_id,
    )
    for receipt, upload in zip(receipts, accepted, strict=True):
        assert (receipt.origin_maf_id, receipt.maf_id) == (
            sha(upload.body),
            upload.maf_id,
        )
        local_ids = map(patient_of, upload.maf.samples())
        assert receipt.pseudonyms == {
            local_id: site.pseudonyms(odd)[upload.partner_id, local_id]
            for local_id in local_ids
        }

    rejected = [
        (u.upload_id, u.status) for u in site.uploads(odd) if u.status != "Created"
    ]
    assert_same_rows(
        [
            (row.upload_id, row.status)
            for row in read_output_table(spark, tmp_path, "site/quarantine")
        ],
        rejected,
    )


def test_outbox_schemas_match_warehouse_inputs(spark, odd, tmp_path, stop_at):
    stop_at(
        "outgoing/file_transfers",
        lambda: uploads.upload_outbox(spark, odd.folder, tmp_path),
    )
    assert_same_rows(
        collect_tuples(uploads.upload_outbox(spark, odd.folder, tmp_path)),
        site.upload_outbox(odd),
    )
    for name, warehouse_table in (
        ("file_tasks", "broker_tasks"),
        ("file_transfers", "socket_transfers"),
    ):
        messages_df = Outputs(spark, tmp_path).table(f"outgoing/{name}").read()
        assert (
            messages_df.dtypes == read_table(spark, odd.folder, warehouse_table).dtypes
        )
    assert {
        row.ttl_seconds
        for row in read_output_table(spark, tmp_path, "outgoing/file_tasks")
    } == {60}


def test_switching_transport_does_not_resend_uploads(spark, odd, tmp_path):
    uploads.upload_outbox(spark, odd.folder, tmp_path / "out")
    toggled_sites = [
        vars(row) | {"enable_sockets": not row.enable_sockets}
        for row in odd.partner_sites
    ]
    settings = write_tables(tmp_path / "settings", partner_sites=toggled_sites)
    rerun_df = uploads.upload_outbox(
        spark, odd.folder, tmp_path / "out", settings.folder
    )
    assert_same_rows(collect_tuples(rerun_df), site.upload_outbox(odd))


def test_files_with_blank_barcodes_are_written_in_row_order(spark, odd, tmp_path):
    uploads.maf_rewrite_keep_blank(spark, odd.folder, tmp_path)
    held_back_ids = [u.upload_id for u in site.valid(odd) if u.status == "PseudoError"]
    assert read_folder_files(tmp_path / "outgoing/rewritten") == {
        f"{u.partner_id}/{u.upload_id}.maf": "".join(
            f"{record}\n" for record in u.records
        ).encode()
        for u in site.valid(odd)
        if u.upload_id not in held_back_ids
    }
    unmapped_by_upload = {
        row.upload_id: row.unmapped_ids
        for row in read_output_table(spark, tmp_path, "site/held_back")
    }
    assert unmapped_by_upload == dict(
        zip(held_back_ids, [["P9"], ["Matched", "Tumor"]], strict=True)
    )


def test_full_export_sends_each_chart_once_and_records_failures(
    spark, odd, tmp_path, stop_at
):
    stop_at(
        "site/export_summary",
        lambda: patient_export.patient_export_all(spark, odd.folder, tmp_path),
    )
    patient_export.patient_export_all(spark, odd.folder, tmp_path)
    statuses = {key: site.get_export_status(odd, [key]) for key in site.charts(odd)}
    exported = [key for key, status in statuses.items() if status == "Created"]
    assert_same_rows(
        read_sent_bundles(spark, tmp_path),
        [(key[0], get_expected_chart_export(odd, key)) for key in exported],
    )
    assert_same_rows(
        [row[:2] for row in read_output_table(spark, tmp_path, "site/exported_ids")],
        exported,
    )
    failures = [
        (*key, status) for key, status in statuses.items() if status != "Created"
    ]
    assert_same_rows(
        read_output_table(spark, tmp_path, "site/export_failures"), failures
    )
    summary = read_output_table(spark, tmp_path, "site/export_summary")
    assert Counter({row.partner_id: row.exported_count for row in summary}) == Counter(
        key[0] for key in exported
    )
    assert all(row.exported_all for row in summary)


def test_each_exportable_chart_is_posted_once_as_a_valid_task(spark, tables, tmp_path):
    patient_export.patient_outbox(spark, tables.folder, tmp_path)
    report_df = patient_export.patient_outbox(spark, tables.folder, tmp_path)
    keys = [
        key
        for key in site.charts(tables)
        if site.get_export_status(tables, [key]) == "Created"
    ]
    charts = [
        (
            site.get_site_setting(tables, key[0], "app_id", key[0]),
            get_expected_chart_export(tables, key),
        )
        for key in keys
    ]
    tasks = read_output_table(spark, tmp_path, "outgoing/bundle_tasks")
    assert_same_rows(
        [
            (
                row.sender,
                extract_bundle_resources(json.dumps(json.loads(row.body)[0]["bundle"])),
            )
            for row in tasks
        ],
        charts,
    )

    def get_patient_identifiers(chart):
        patients = [
            resource
            for resource in map(json.loads, chart)
            if resource["resourceType"] == "Patient"
        ]
        return sorted(
            {
                identifier["value"]
                for patient in patients
                for identifier in patient["identifier"]
            }
        )

    expected = [
        (sender, len(chart), get_patient_identifiers(chart), True)
        for sender, chart in charts
    ]
    assert_same_rows(collect_tuples(report_df.drop("task_id")), expected)


def test_export_by_id_writes_one_bundle_per_successful_request(spark, odd, tmp_path):
    request_rows = [
        (1, "a", None, "P2"),
        (2, "a", None, "P2"),
        (3, "a", None, "BROKEN"),
    ]
    requests_df = spark.createDataFrame(request_rows, SCHEMAS["export_requests"])
    for _ in range(2):
        patient_export.patient_export_by_id(spark, odd.folder, tmp_path, requests_df)
    bundles = read_output_table(spark, tmp_path, "outgoing/requested_bundles")
    chart = get_expected_chart_export(odd, ("a", "P2"))
    assert_same_rows(
        [
            (row.request_id, extract_bundle_resources(row.bundle_json))
            for row in bundles
        ],
        [(1, chart), (2, chart)],
    )
    assert "local_id" not in bundles[0]
    assert [
        row.exported_all
        for row in read_output_table(spark, tmp_path, "site/request_summary")
    ] == [False] * 3


def test_strict_export_sends_only_bundles_without_a_leak(spark, odd, tmp_path):
    patient_export.patient_export_strict(spark, odd.folder, tmp_path)
    statuses = {row[:2]: row[2] for row in site.patient_export_strict(odd)}
    expected = {
        (
            patient.partner_id,
            tuple(
                sorted(
                    map(exchange_json, site.pseudonymize_bundle_strict(odd, patient))
                )
            ),
        )
        for patient in site.patients(odd)
        if statuses[patient.partner_id, patient.resource_id] == "Created"
    }
    assert_same_rows(read_sent_bundles(spark, tmp_path), expected)
    quarantined = [
        (*key, status) for key, status in statuses.items() if status != "Created"
    ]
    assert_same_rows(
        [
            row[:3]
            for row in read_output_table(spark, tmp_path, "site/patient_quarantine")
        ],
        quarantined,
    )


def test_page_bundles_preserve_entry_order_and_drop_search_fields(spark, odd, tmp_path):
    search_pages.bundle_pseudonymise(spark, odd.folder, tmp_path)
    expected = group_by_key(site.bundle_pseudonymise(odd), lambda row: row[0])
    for row in read_output_table(spark, tmp_path, "outgoing/page_bundles"):
        entries = [
            {
                "resource": json.loads(resource_json),
                "request": {"method": method, "url": url},
            }
            | ({} if full_url is None else {"fullUrl": full_url})
            for _, _, full_url, method, url, resource_json, _ in expected.pop(
                row.page_id
            )
        ]
        assert json.loads(row.bundle_json) == {
            "resourceType": "Bundle",
            "type": "transaction",
            "entry": entries,
        }
    assert not expected
    assert read_output_table(spark, tmp_path, "site/dropped_entries") == [
        ("a", "Encounter", 2)
    ]
    failure_counts = Counter(
        row.failure for row in read_output_table(spark, tmp_path, "site/skipped_pages")
    )
    assert failure_counts == {
        "FhirParseError": 13,
        "FhirPatientNotFound": 2,
        "PseudoError": 1,
    }


def test_leak_gate_writes_only_released_bundles(spark, odd, tmp_path):
    search_pages.bundle_leak_gate(spark, odd.folder, tmp_path)
    statuses = {row[0]: row[1] for row in site.bundle_leak_gate(odd)}
    (released,) = read_output_table(spark, tmp_path, "outgoing/released_bundles")
    assert statuses.pop(released.page_id) == "Released"
    assert not any(
        sensitive_value in released.bundle_json
        for sensitive_value in ("P1", "Made-up", "private")
    )
    assert {
        row.page_id: row.status
        for row in read_output_table(spark, tmp_path, "site/page_quarantine")
    } == statuses


def test_bundle_entries_are_written_by_type(spark, odd, tmp_path):
    search_pages.fhir_bundle_entries(spark, odd.folder, tmp_path)
    for resource_type, entries in group_by_key(
        site.fhir_bundle_entries(odd), lambda row: row[2]
    ).items():
        if resource_type != "Unknown":
            rows = read_output_table(spark, tmp_path, f"site/entries/{resource_type}")
            assert_same_rows(
                [row[:4] for row in rows], [entry[:4] for entry in entries]
            )
    malformed = [
        (page.page_id, page.bundle_json)
        for page in site.pages(odd)
        if not page.is_sound
    ]
    assert_same_rows(
        read_output_table(spark, tmp_path, "site/bundle_quarantine"), malformed
    )


def test_whitelist_is_idempotent(spark, odd, tmp_path):
    site_store.fhir_whitelist(spark, odd.folder, tmp_path)
    whitelisted = read_output_table(spark, tmp_path, "site/exchange_resources")
    rerun_input = write_tables(
        tmp_path / "again",
        site_resources=[(*row[:3], at(), row.exchange_json) for row in whitelisted],
    )
    assert_same_rows(
        collect_tuples(
            site_store.fhir_whitelist(spark, rerun_input.folder).drop("status")
        ),
        whitelisted,
    )
    status_counts = Counter(row[3] for row in site.fhir_whitelist(odd))
    assert (
        len(read_output_table(spark, tmp_path, "site/resource_quarantine"))
        == status_counts["malformed"]
    )
    dropped_count = sum(
        row["count"]
        for row in read_output_table(spark, tmp_path, "site/dropped_resources")
    )
    assert dropped_count == status_counts["malformed"] + status_counts["unknown_type"]


def test_xml_load_is_idempotent(spark, odd, tmp_path):
    site_store.site_store_load(spark, odd.folder, tmp_path)
    assert_same_rows(
        collect_tuples(site_store.site_store_load(spark, odd.folder, tmp_path)),
        site.site_store_load(odd),
    )
    (condition,) = [
        row
        for row in read_output_table(spark, tmp_path, "site/store/resources")
        if row.source_id == 50
    ]
    assert json.loads(condition.resource_json) == {
        "resourceType": "Condition",
        "id": "c",
        "onsetAge": {"value": 4},
    }
    rejection_counts = Counter(
        row.refusal
        for row in read_output_table(spark, tmp_path, "site/push_quarantine")
    )
    assert rejection_counts == {"bad_xml": 3, "invalid_transaction": 5}


def test_pseudonym_map_contains_current_mappings(spark, odd, tmp_path):
    pseudonyms.linkage_pivot(spark, odd.folder, tmp_path)
    pseudonym_map = {
        (row.partner_id, row.local_id): row.crypto_id
        for row in read_output_table(spark, tmp_path, "site/pseudonym_map")
    }
    assert pseudonym_map == site.pseudonyms(odd)
    assert sorted(
        row.reply_id
        for row in read_output_table(spark, tmp_path, "site/reply_quarantine")
    ) == [4, 5, 6, 11]


def test_resolutions_are_partitioned_by_site(spark, odd, tmp_path):
    pseudonyms.pseudonym_resolution(spark, odd.folder, tmp_path)
    partitions = {
        path.parent.name for path in (tmp_path / "site/resolutions").rglob("*.parquet")
    }
    assert {"site=a", "site=b"} < partitions and len(partitions) == len(
        {row.partner_id for row in odd.variant_calls}
    )
