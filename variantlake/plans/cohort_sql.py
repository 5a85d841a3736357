"""DuckDB reference queries for the cohort analyses."""

from variantlake.plans.common_sql import CALLS_CTE, PROFILES_CTE, VARIANT_KEY

VARIANT_CONSISTENCY_CHECKS = f"""
WITH {CALLS_CTE},
distinct_rows AS (
    SELECT partner_id, maf_id, count(*) AS distinct_count FROM (SELECT DISTINCT * FROM variant_calls) GROUP BY ALL
)
SELECT partner_id, maf_id,
    count(*) AS row_count,
    count(*) - any_value(distinct_count) AS repeated_rows,
    count(*) FILTER (variant IS NULL) AS no_variant,
    count(*) FILTER (start_position < 1 OR end_position < start_position) AS bad_range,
    count(*) FILTER (reference_allele = tumor_seq_allele2) AS same_allele,
    count(*) FILTER (
        NOT regexp_full_match(reference_allele, '-|[ACGT]+') OR NOT regexp_full_match(tumor_seq_allele2, '-|[ACGT]+')
    ) AS bad_allele,
    count(*) FILTER (
        CASE variant_type
            WHEN 'INS' THEN reference_allele <> '-'
            WHEN 'DEL' THEN tumor_seq_allele2 <> '-'
            WHEN 'SNP' THEN NOT regexp_full_match(reference_allele, '[^-]')
                OR NOT regexp_full_match(tumor_seq_allele2, '[^-]')
        END
    ) AS type_mismatch,
    count(*) FILTER (patient_id <> split_part(matched_norm_sample_barcode, '_', 1)) AS foreign_normal
FROM calls JOIN distinct_rows USING (partner_id, maf_id)
GROUP BY ALL"""

SAMPLE_MUTATION_BURDEN = f"""
WITH {CALLS_CTE},
variants AS (
    SELECT sample_id, variant, bool_or(is_nonsynonymous) AS is_nonsynonymous,
        max(t_alt_count / (t_ref_count + t_alt_count))
            FILTER (variant IS NOT NULL AND t_ref_count >= 0 AND t_alt_count >= 0 AND t_ref_count + t_alt_count > 0)
            AS fraction
    FROM calls GROUP BY ALL
),
samples AS (
    SELECT sample_id, split_part(sample_id, '_', 1) AS patient_id, count(variant) AS variant_count,
        count(variant) FILTER (is_nonsynonymous) AS nonsynonymous_count, median(fraction) AS median_fraction
    FROM variants GROUP BY sample_id
)
SELECT *, cume_dist() OVER (ORDER BY nonsynonymous_count) AS burden_percentile FROM samples"""

GENE_FREQUENCY_BY_DIAGNOSIS = f"""
WITH {CALLS_CTE}, {PROFILES_CTE},
labelled AS (
    SELECT calls.*, coalesce(diagnosis, '(none)') AS diagnosis FROM calls LEFT JOIN profiles USING (patient_id)
),
cohorts AS (SELECT diagnosis, count(DISTINCT patient_id) AS cohort_patients FROM labelled GROUP BY ALL),
mutated AS (
    SELECT diagnosis, gene, count(DISTINCT patient_id) AS mutated_patients
    FROM labelled WHERE is_nonsynonymous AND gene IS NOT NULL GROUP BY ALL
)
SELECT *, mutated_patients / cohort_patients AS frequency,
    rank() OVER (PARTITION BY diagnosis ORDER BY mutated_patients DESC) AS gene_rank
FROM mutated JOIN cohorts USING (diagnosis)"""

RECURRENT_VARIANTS = f"""
WITH {CALLS_CTE},
totals AS (
    SELECT {VARIANT_KEY}, min(gene) AS gene, count(DISTINCT patient_id) AS patient_count,
        count(DISTINCT sample_id) AS sample_count, count(DISTINCT partner_id) AS partner_count
    FROM calls GROUP BY ALL
),
top_partners AS (
    SELECT {VARIANT_KEY}, partner_id, count(DISTINCT patient_id) AS patients
    FROM calls GROUP BY {VARIANT_KEY}, partner_id
    QUALIFY row_number() OVER (PARTITION BY {VARIANT_KEY} ORDER BY patients DESC, partner_id) = 1
)
SELECT totals.*, partner_id AS top_partner_id, patients / patient_count AS top_partner_share
FROM totals JOIN top_partners USING ({VARIANT_KEY})
WHERE patient_count >= 3"""

PATIENT_GENE_MATRIX = f"""
WITH {CALLS_CTE}
SELECT patient_id, gene, count(DISTINCT sample_id) AS sample_count, count(DISTINCT variant) AS variant_count,
    list_sort(list_distinct(list(variant_classification))) AS classifications,
    list_sort(list_distinct(list(hgvsp_short))) AS protein_changes
FROM calls WHERE is_nonsynonymous AND gene IS NOT NULL
GROUP BY ALL"""

GENE_COOCCURRENCE = f"""
WITH {CALLS_CTE},
top_genes AS (
    SELECT gene, list(DISTINCT patient_id) AS patients
    FROM calls WHERE is_nonsynonymous AND gene IS NOT NULL
    GROUP BY gene ORDER BY len(patients) DESC, gene LIMIT 50
)
SELECT a.gene AS gene_a, b.gene AS gene_b,
    len(list_intersect(a.patients, b.patients)) AS both_count,
    len(a.patients) - both_count AS only_a,
    len(b.patients) - both_count AS only_b,
    everyone - both_count - only_a - only_b AS neither,
    ((both_count + 0.5) * (neither + 0.5))::DOUBLE / ((only_a + 0.5) * (only_b + 0.5))::DOUBLE AS odds_ratio
FROM (SELECT *, (SELECT count(DISTINCT patient_id) FROM calls) AS everyone FROM top_genes) a
JOIN top_genes b ON a.gene < b.gene"""

SUBSTITUTION_SPECTRUM = f"""
WITH {CALLS_CTE},
oriented AS (
    SELECT sample_id, variant,
        if(reference_allele IN ('C', 'T'), ref_context, translate(reverse(ref_context), 'ACGT', 'TGCA')) AS context,
        if(reference_allele IN ('C', 'T'), tumor_seq_allele2, translate(tumor_seq_allele2, 'ACGT', 'TGCA')) AS base
    FROM calls
    WHERE is_substitution AND regexp_full_match(ref_context, '[ACGT][ACGT][ACGT]') AND ref_context[2] = reference_allele
),
counts AS (
    SELECT sample_id, context[1] || '[' || context[2] || '>' || base || ']' || context[3] AS channel,
        context[2] || '>' || base AS change, count(DISTINCT variant) AS variant_count
    FROM oriented GROUP BY ALL
)
SELECT *, variant_count / sum(variant_count) OVER (PARTITION BY sample_id) AS share FROM counts"""

CLUSTERED_MUTATIONS = f"""
WITH {CALLS_CTE},
positions AS (SELECT DISTINCT sample_id, ncbi_build, chromosome, start_position FROM calls WHERE is_substitution),
gaps AS (
    SELECT *, start_position::HUGEINT - lag(start_position) OVER along AS gap FROM positions
    WINDOW along AS (PARTITION BY sample_id, ncbi_build, chromosome ORDER BY start_position)
),
runs AS (
    SELECT *, count(*) FILTER (gap > 1000) OVER so_far AS run FROM gaps
    WINDOW so_far AS (PARTITION BY sample_id, ncbi_build, chromosome ORDER BY start_position)
)
SELECT sample_id, ncbi_build, chromosome, min(start_position) AS first_position,
    max(start_position) AS last_position, count(*) AS position_count,
    (last_position - first_position) / (position_count - 1) AS mean_gap
FROM runs GROUP BY sample_id, ncbi_build, chromosome, run HAVING count(*) >= 6"""

COHORT_COUNT_CUBE = f"""
WITH {CALLS_CTE}, {PROFILES_CTE},
described AS (
    SELECT partner_id AS site, coalesce(diagnosis, '(none)') AS label, coalesce(gender, '(none)') AS sex,
        patient_id, sample_id
    FROM calls LEFT JOIN profiles USING (patient_id)
)
SELECT coalesce(site, '(all)') AS partner_id, coalesce(label, '(all)') AS diagnosis, coalesce(sex, '(all)') AS gender,
    count(DISTINCT patient_id) AS patient_count, count(DISTINCT sample_id) AS sample_count
FROM described GROUP BY CUBE (site, label, sex) HAVING count(*) > 0"""

_SAMPLE_OVERLAPS_CTE = f"""{CALLS_CTE},
sets AS (SELECT DISTINCT patient_id, sample_id, variant FROM calls),
sizes AS (SELECT patient_id, sample_id, count(variant) AS size FROM sets GROUP BY ALL),
common AS (
    SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS overlap
    FROM sets a JOIN sets b ON a.variant = b.variant AND a.sample_id < b.sample_id GROUP BY ALL
)"""

TUMOR_PAIR_COMPARISON = f"""
WITH {_SAMPLE_OVERLAPS_CTE}
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, a.patient_id, coalesce(overlap, 0) AS shared,
    a.size - shared AS only_a, b.size - shared AS only_b, shared / nullif(shared + only_a + only_b, 0) AS jaccard
FROM sizes a JOIN sizes b ON a.patient_id = b.patient_id AND a.sample_id < b.sample_id
LEFT JOIN common ON common.sample_a = a.sample_id AND common.sample_b = b.sample_id"""

NEAR_DUPLICATE_SAMPLES = f"""
WITH {_SAMPLE_OVERLAPS_CTE}
SELECT sample_a, sample_b, a.size AS size_a, b.size AS size_b, overlap AS shared,
    overlap / (a.size + b.size - overlap) AS jaccard
FROM common JOIN sizes a ON a.sample_id = sample_a JOIN sizes b ON b.sample_id = sample_b
WHERE a.patient_id <> b.patient_id AND least(a.size, b.size) >= 10
    AND 10 * overlap >= 7 * (a.size + b.size - overlap)"""
