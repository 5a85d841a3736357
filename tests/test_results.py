"""Compare every job that has an exact result against its SQL or brute-force reference implementation."""

import pytest

from tests.brute_force import site, warehouse
from tests.support import assert_same_rows, collect_tuples
from variantlake.plans import (
    central_store,
    central_store_sql,
    cohort,
    cohort_sql,
    lake,
    lake_sql,
    migration,
    patient_export,
    portal,
    portal_sql,
    positions,
    positions_sql,
    pseudonyms,
    pseudonyms_sql,
    raw_zone,
    raw_zone_sql,
    search_pages,
    site_store,
    site_store_sql,
    transfer,
    transfer_sql,
    uploads,
    uploads_sql,
)
from variantlake.streaming import (
    arrival,
    duplicates,
    expiry,
    expiry_sql,
    gene_counts,
    lost_tasks,
    pairing,
    receive,
    resend,
)
from variantlake.streaming.lake import warehouse_lake_stream

SQL_REFERENCES = {
    uploads.upload_fingerprints: uploads_sql.UPLOAD_FINGERPRINTS,
    pseudonyms.linkage_pivot: pseudonyms_sql.LINKAGE_PIVOT,
    pseudonyms.linkage_conflicts: pseudonyms_sql.LINKAGE_CONFLICTS,
    pseudonyms.pseudonym_resolution: pseudonyms_sql.PSEUDONYM_RESOLUTION,
    site_store.patient_identifier_counts: site_store_sql.PATIENT_IDENTIFIER_COUNTS,
    site_store.patient_lookup: site_store_sql.PATIENT_LOOKUP,
    site_store.patient_everything: site_store_sql.PATIENT_EVERYTHING,
    site_store.patient_identity_clusters: site_store_sql.PATIENT_IDENTITY_CLUSTERS,
    transfer.sender_check: transfer_sql.SENDER_CHECK,
    central_store.central_dangling_references: central_store_sql.DANGLING_REFERENCES,
    central_store.observation_components: central_store_sql.OBSERVATION_COMPONENTS,
    central_store.condition_diagnoses: central_store_sql.CONDITION_DIAGNOSES,
    central_store.specimen_lineage: central_store_sql.SPECIMEN_LINEAGE,
    raw_zone.raw_zone_listing: raw_zone_sql.RAW_ZONE_LISTING,
    raw_zone.raw_zone_copy: raw_zone_sql.COPY_MANIFEST,
    lake.lake_samples_build: lake_sql.LAKE_SAMPLES,
    lake.lake_patients_build: lake_sql.LAKE_PATIENTS,
    lake.lake_sample_upsert: lake_sql.CURRENT_CALLS_BY_SAMPLE,
    lake.lake_as_of: lake_sql.LAKE_AS_OF,
    lake.lake_snapshot_history: lake_sql.LAKE_SNAPSHOT_HISTORY,
    lake.sample_redelivery_changes: lake_sql.SAMPLE_REDELIVERY_CHANGES,
    portal.portal_cohort_study: portal_sql.COHORT_STUDY_LINES,
    cohort.variant_consistency_checks: cohort_sql.VARIANT_CONSISTENCY_CHECKS,
    cohort.sample_mutation_burden: cohort_sql.SAMPLE_MUTATION_BURDEN,
    cohort.gene_frequency_by_diagnosis: cohort_sql.GENE_FREQUENCY_BY_DIAGNOSIS,
    cohort.recurrent_variants: cohort_sql.RECURRENT_VARIANTS,
    cohort.patient_gene_matrix: cohort_sql.PATIENT_GENE_MATRIX,
    cohort.gene_cooccurrence: cohort_sql.GENE_COOCCURRENCE,
    cohort.substitution_spectrum: cohort_sql.SUBSTITUTION_SPECTRUM,
    cohort.clustered_mutations: cohort_sql.CLUSTERED_MUTATIONS,
    cohort.cohort_count_cube: cohort_sql.COHORT_COUNT_CUBE,
    cohort.tumor_pair_comparison: cohort_sql.TUMOR_PAIR_COMPARISON,
    cohort.near_duplicate_samples: cohort_sql.NEAR_DUPLICATE_SAMPLES,
    expiry.task_expiry_stream: expiry_sql.TASK_EXPIRY,
    lost_tasks.lost_task_stream: expiry_sql.LOST_TASKS,
    site_store.columnar_identifier_counts: site_store_sql.PATIENT_IDENTIFIER_COUNTS,
    site_store.columnar_identifiers: site_store_sql.PATIENT_IDENTIFIERS,
    raw_zone.raw_zone_catalog: raw_zone_sql.RAW_ZONE_LISTING,
    positions.variant_overlaps: positions_sql.SPAN_OVERLAPS,
    positions.colliding_calls: positions_sql.COLLIDING_CALLS,
}

PYTHON_REFERENCES = {
    uploads.maf_upload_ingest: site.maf_upload_ingest,
    uploads.upload_outbox: site.upload_outbox,
    uploads.maf_rewrite_keep_blank: site.maf_rewrite_keep_blank,
    uploads.maf_file_verdict: site.maf_file_verdict,
    uploads.maf_scan: site.maf_scan,
    uploads.maf_header_report: site.maf_header_report,
    uploads.maf_row_errors: site.maf_row_errors,
    uploads.maf_column_profile: site.maf_column_profile,
    uploads.maf_leak_scan: site.maf_leak_scan,
    uploads.upload_clinical_completeness: site.upload_clinical_completeness,
    uploads.partner_quality_scorecard: site.partner_quality_scorecard,
    pseudonyms.sample_pseudonym_map: site.sample_pseudonym_map,
    pseudonyms.keyed_pseudonyms: site.keyed_pseudonyms,
    uploads.upload_receipts: site.upload_receipts,
    site_store.patient_raw_chart: site.patient_raw_chart,
    patient_export.patient_export_by_logical_id: site.patient_export_by_logical_id,
    patient_export.clinical_sync: site.clinical_sync,
    central_store.central_resource_history: warehouse.central_resource_history,
    patient_export.patient_export_all: site.patient_export_all,
    patient_export.patient_export_by_id: site.patient_export_by_id,
    patient_export.patient_export_strict: site.patient_export_strict,
    site_store.site_store_load: site.site_store_load,
    site_store.fhir_whitelist: site.fhir_whitelist,
    site_store.fhir_field_census: site.fhir_field_census,
    search_pages.fhir_bundle_entries: site.fhir_bundle_entries,
    search_pages.fhir_bundle_summary: site.fhir_bundle_summary,
    search_pages.bundle_pseudonymise: site.bundle_pseudonymise,
    search_pages.bundle_reference_rewrite: site.bundle_reference_rewrite,
    search_pages.bundle_leak_report: site.bundle_leak_report,
    search_pages.bundle_leak_gate: site.bundle_leak_gate,
    search_pages.fhir_page_chain: site.fhir_page_chain,
    search_pages.paged_identifiers: site.paged_identifiers,
    transfer.site_to_lake_round_trip: site.site_to_lake_round_trip,
    transfer.task_decode: warehouse.task_decode,
    transfer.task_outcomes: warehouse.task_outcomes,
    central_store.central_fhir_upsert: warehouse.central_fhir_upsert,
    central_store.central_write_conflicts: warehouse.central_write_conflicts,
    central_store.central_leak_audit: warehouse.central_leak_audit,
    raw_zone.raw_zone_both_lanes: warehouse.raw_zone_both_lanes,
    raw_zone.raw_zone_audit: warehouse.raw_zone_audit,
    raw_zone.sidecar_sample_index: warehouse.sidecar_sample_index,
    raw_zone.sidecar_reconciliation: warehouse.sidecar_reconciliation,
    lake.lake_variants_replay: warehouse.lake_variants_replay,
    lake.maf_to_parquet_wide: warehouse.maf_to_parquet_wide,
    lake.lake_incremental_load: warehouse.lake_incremental_load,
    portal.portal_package_export: warehouse.portal_package_export,
    portal.portal_meta_files: warehouse.portal_meta_files,
    receive.task_receive_stream: warehouse.task_receive_stream,
    receive.socket_receive_stream: warehouse.socket_receive_stream,
    duplicates.duplicate_delivery_stream: warehouse.duplicate_delivery_stream,
    arrival.clinical_arrival_stream: warehouse.clinical_arrival_stream,
    gene_counts.gene_counts_stream: warehouse.gene_counts_stream,
    pairing.sidecar_pairing_stream: warehouse.sidecar_pairing_stream,
    resend.resend_alert_stream: warehouse.resend_alert_stream,
    warehouse_lake_stream: warehouse.warehouse_lake_stream,
    migration.warehouse_pseudonym_migration: warehouse.warehouse_pseudonym_migration,
    raw_zone.raw_zone_probe: warehouse.raw_zone_probe,
    site_store.site_store_columnar: site.site_store_columnar,
    uploads.outgoing_leak_sweep: site.outgoing_leak_sweep,
    uploads.upload_chunk_changes: site.upload_chunk_changes,
}


@pytest.mark.parametrize("job", SQL_REFERENCES)
def test_job_matches_sql_reference(spark, tables, job):
    result_df = job(spark, tables.folder)
    expected = tables.sql(SQL_REFERENCES[job])
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_tuples(result_df), collect_tuples(expected))


@pytest.mark.parametrize("job", PYTHON_REFERENCES)
def test_job_matches_brute_force_reference(spark, tables, job):
    assert_same_rows(
        collect_tuples(job(spark, tables.folder)), PYTHON_REFERENCES[job](tables)
    )
