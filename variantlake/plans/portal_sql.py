"""DuckDB SQL that reproduces the lines of the exported study's clinical files."""

from variantlake.plans.common_sql import PROFILES_CTE

COHORT_STUDY_LINES = rf"""
WITH {PROFILES_CTE},
samples AS (
    SELECT DISTINCT barcode, split_part(barcode, '_', 1) AS patient_id
    FROM (SELECT unnest([tumor_sample_barcode, matched_norm_sample_barcode]) AS barcode FROM variant_calls)
    WHERE contains(barcode, '_') AND NOT regexp_matches(barcode, '[\t\r\n]')
),
lines(kind, header_no, first_field, second_field) AS (
    VALUES
        ('patient', 1, '#Patient Identifier', 'Diagnosis'), ('patient', 2, '#STRING', 'STRING'),
        ('patient', 3, '#1', '1'), ('patient', 4, 'PATIENT_ID', 'DIAGNOSIS'),
        ('sample', 1, '#Sample Identifier', 'Patient Identifier'), ('sample', 2, '#STRING', 'STRING'),
        ('sample', 3, '#1', '1'), ('sample', 4, 'SAMPLE_ID', 'PATIENT_ID')
    UNION ALL
    SELECT DISTINCT 'patient', 0, patient_id, coalesce(regexp_replace(diagnosis, '[\t\r\n]', ' ', 'g'), 'Other')
    FROM samples LEFT JOIN profiles USING (patient_id)
    UNION ALL
    SELECT 'sample', 0, barcode, patient_id FROM samples
)
SELECT 'data_clinical_' || kind || '.txt' AS file_name, header_no, first_field || chr(9) || second_field AS line
FROM lines"""
