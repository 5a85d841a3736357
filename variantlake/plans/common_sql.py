"""Shared CTEs and SQL fragments for the `*_sql` modules.

Those modules contain DuckDB reference queries over views named after the input tables. The queries aren't
optimised for scale. They define each job's expected output, and the tests compare each job against its query.
"""

VARIANT_KEY = (
    "ncbi_build, chromosome, start_position, reference_allele, tumor_seq_allele2"
)
STUDY_DIAGNOSES = "['AML', 'DSRCT', 'EPN', 'EWS', 'HGG', 'MB', 'NBL', 'NHL', 'Osteo', 'Other', 'Rhabdoid', 'STS']"
OUTER_WHITESPACE_PATTERN = r"'^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$'"

CALLS_CTE = f"""
plain_calls AS (
    SELECT * REPLACE (regexp_replace(chromosome, '^chr', '') AS chromosome) FROM variant_calls
),
calls AS (
    SELECT *,
        tumor_sample_barcode AS sample_id,
        split_part(tumor_sample_barcode, '_', 1) AS patient_id,
        nullif(hugo_symbol, 'Unknown') AS gene,
        CASE WHEN ncbi_build || chromosome || start_position || reference_allele || tumor_seq_allele2 IS NOT NULL
            THEN struct_pack({VARIANT_KEY}) END AS variant,
        variant IS NOT NULL AND reference_allele <> tumor_seq_allele2
            AND reference_allele IN ('A', 'C', 'G', 'T') AND tumor_seq_allele2 IN ('A', 'C', 'G', 'T')
            AS is_substitution,
        variant_classification IN (
            'Missense_Mutation', 'Nonsense_Mutation', 'Nonstop_Mutation', 'Splice_Site',
            'Translation_Start_Site', 'Frame_Shift_Del', 'Frame_Shift_Ins', 'In_Frame_Del', 'In_Frame_Ins'
        ) AS is_nonsynonymous
    FROM plain_calls
)"""


def build_resources_cte(table: str) -> str:
    """Build CTEs that select the resources in `table` with their parsed JSON, identifier values and subject."""
    return f"""
resources AS (
    SELECT *,
        try_cast(resource_json AS JSON) AS doc,
        list_filter(coalesce(doc ->> '$.identifier[*].value', []), lambda value: value IS NOT NULL) AS identifiers,
        doc ->> '$.subject.reference' AS subject
    FROM {table}
),
patients AS (SELECT * FROM resources WHERE resource_type = 'Patient'),
dependents AS (SELECT * FROM resources WHERE resource_type IN ('Condition', 'Observation', 'Specimen'))"""


CONDITIONS_CTE = f"""{build_resources_cte("central_resources")},
coded AS (
    SELECT resource_id, subject, (doc ->> '$.onsetAge.value')::DOUBLE AS onset_age,
        nullif(regexp_replace(doc ->> '$.code.coding[0].code', {OUTER_WHITESPACE_PATTERN}, '', 'g'), '') AS code
    FROM resources WHERE resource_type = 'Condition'
),
conditions AS (
    SELECT coded.*, coalesce(spelling, code) AS label, spelling
    FROM coded LEFT JOIN (SELECT unnest({STUDY_DIAGNOSES}) AS spelling)
        ON lower(spelling) = lower(code) AND regexp_full_match(code, '[A-Za-z]+')
)"""

PROFILES_CTE = f"""{CONDITIONS_CTE},
holders AS (SELECT DISTINCT unnest(identifiers) AS patient_id, resource_id, doc ->> '$.gender' AS gender FROM patients),
genders AS (SELECT patient_id, first(gender ORDER BY resource_id) AS gender FROM holders GROUP BY ALL),
diagnoses AS (
    SELECT patient_id, label AS diagnosis, onset_age
    FROM holders JOIN conditions ON subject = 'Patient/' || holders.resource_id
    WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY onset_age NULLS LAST, conditions.resource_id) = 1
),
profiles AS (SELECT * FROM genders LEFT JOIN diagnoses USING (patient_id))"""

REPLIES_CTE = """
replies AS (
    SELECT reply_id, partner_id, replied_at,
        list_filter(id_list, lambda i: i.id_type = 'localid' AND i.id_string IS NOT NULL)[1].id_string AS local_id,
        list_filter(id_list, lambda i: i.id_type = 'cryptoid' AND i.id_string IS NOT NULL)[1].id_string AS crypto_id
    FROM linkage_replies
),
complete AS (SELECT * FROM replies WHERE local_id IS NOT NULL AND crypto_id IS NOT NULL),
latest AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY partner_id, local_id ORDER BY replied_at DESC, reply_id DESC) = 1
)"""
