"""DuckDB SQL equivalents of the lake table jobs."""

from variantlake.plans.common_sql import CALLS_CTE, PROFILES_CTE, VARIANT_KEY

LAKE_SAMPLES = """
WITH roles AS (
    SELECT *, tumor_sample_barcode AS sample_id, true AS as_tumor FROM variant_calls
    UNION ALL
    SELECT *, matched_norm_sample_barcode, false FROM variant_calls
)
SELECT sample_id, split_part(sample_id, '_', 1) AS patient_id,
    bool_or(as_tumor) AS is_tumor, bool_or(NOT as_tumor) AS is_normal, count(*) FILTER (as_tumor) AS tumor_rows,
    count(DISTINCT (partner_id, maf_id)) AS file_count, min(received_at) AS first_received_at,
    first(partner_id ORDER BY received_at DESC, maf_id DESC, partner_id DESC) AS partner_id,
    first(maf_id ORDER BY received_at DESC, maf_id DESC) AS maf_id
FROM roles GROUP BY sample_id"""

LAKE_PATIENTS = f"""
WITH {PROFILES_CTE},
sequenced AS (
    SELECT split_part(barcode, '_', 1) AS patient_id, count(DISTINCT barcode) AS sample_count
    FROM (SELECT unnest([tumor_sample_barcode, matched_norm_sample_barcode]) AS barcode FROM variant_calls)
    GROUP BY ALL
),
charts AS (
    SELECT patient_id, 'Patient' AS resource_type FROM holders
    UNION ALL
    SELECT patient_id, resource_type FROM holders JOIN dependents ON subject = 'Patient/' || holders.resource_id
)
SELECT patient_id, sample_count,
    count(*) FILTER (resource_type = 'Patient') AS patient_records,
    count(*) FILTER (resource_type = 'Condition') AS conditions,
    count(*) FILTER (resource_type = 'Observation') AS observations,
    count(*) FILTER (resource_type = 'Specimen') AS specimens,
    gender, diagnosis, onset_age
FROM sequenced LEFT JOIN charts USING (patient_id) LEFT JOIN profiles USING (patient_id)
GROUP BY ALL"""

CURRENT_CALLS_BY_SAMPLE = f"""
WITH {CALLS_CTE},
marked AS (
    SELECT *, (partner_id, maf_id) = first_value((partner_id, maf_id)) OVER newest_first AS is_current
    FROM calls
    WINDOW newest_first AS (PARTITION BY sample_id ORDER BY received_at DESC, maf_id DESC, partner_id DESC)
)
SELECT sample_id,
    any_value(partner_id) FILTER (is_current) AS partner_id, any_value(maf_id) FILTER (is_current) AS maf_id,
    max(received_at) FILTER (is_current) AS received_at, count(*) FILTER (is_current) AS row_count,
    count(DISTINCT variant) FILTER (is_current) AS variant_count, count(*) FILTER (NOT is_current) AS superseded_rows
FROM marked GROUP BY sample_id"""

LAKE_AS_OF = f"""
WITH {CALLS_CTE},
known AS (
    SELECT *, loaded_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00' AS is_loaded FROM calls
    WHERE least(loaded_at, received_at) <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT partner_id, coalesce(variant_classification, '(none)') AS classification,
    count(*) FILTER (is_loaded) AS row_count, count(DISTINCT maf_id) FILTER (is_loaded) AS file_count,
    count(DISTINCT sample_id) FILTER (is_loaded) AS sample_count,
    count(DISTINCT patient_id) FILTER (is_loaded) AS patient_count, count(*) FILTER (NOT is_loaded) AS pending_rows
FROM known GROUP BY ALL"""

LAKE_SNAPSHOT_HISTORY = f"""
WITH {CALLS_CTE},
loads AS (SELECT ingest_id, max(loaded_at) AS loaded_at, count(*) AS added_rows FROM calls GROUP BY ALL)
SELECT loads.*, count(*) AS total_rows, count(DISTINCT (partner_id, maf_id)) AS total_files,
    count(DISTINCT sample_id) AS total_samples, count(DISTINCT patient_id) AS total_patients,
    count(DISTINCT variant) AS total_variants
FROM loads JOIN calls ON calls.ingest_id <= loads.ingest_id
GROUP BY ALL"""

SAMPLE_REDELIVERY_CHANGES = f"""
WITH {CALLS_CTE},
steps AS (
    SELECT sample_id, maf_id,
        lag(maf_id) OVER (PARTITION BY sample_id ORDER BY max(received_at), maf_id) AS previous_maf_id
    FROM calls GROUP BY sample_id, maf_id QUALIFY previous_maf_id IS NOT NULL
),
sets AS (SELECT sample_id, maf_id AS version, {VARIANT_KEY} FROM calls WHERE variant IS NOT NULL),
newer AS (
    SELECT sample_id, maf_id, {VARIANT_KEY}, previous_maf_id FROM steps JOIN sets USING (sample_id) WHERE version = maf_id
),
older AS (
    SELECT sample_id, maf_id, {VARIANT_KEY}, previous_maf_id FROM steps JOIN sets USING (sample_id)
    WHERE version = previous_maf_id
)
SELECT *, 'added' AS change FROM (FROM newer EXCEPT FROM older)
UNION ALL
SELECT *, 'removed' FROM (FROM older EXCEPT FROM newer)"""
