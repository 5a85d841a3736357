"""DuckDB reference queries for the analyses of the central clinical store."""

from variantlake.plans.common_sql import CONDITIONS_CTE, build_resources_cte

_STORE_CTE = build_resources_cte("central_resources")

DANGLING_REFERENCES = f"""
WITH {_STORE_CTE},
mentions AS (
    SELECT resource_type, resource_id, 'subject' AS field, subject AS reference FROM dependents
    UNION ALL
    SELECT resource_type, resource_id, 'focus', unnest(doc ->> '$.focus[*].reference')
    FROM resources WHERE resource_type = 'Observation'
    UNION ALL
    SELECT resource_type, resource_id, 'extension', unnest(doc ->> '$.extension[*].valueReference.reference')
    FROM resources WHERE resource_type IN ('Condition', 'Specimen')
)
SELECT *, count(*) AS occurrences FROM mentions
WHERE reference NOT IN (SELECT resource_type || '/' || resource_id FROM resources)
GROUP BY ALL"""

OBSERVATION_COMPONENTS = f"""
WITH {_STORE_CTE},
observations AS (SELECT *, doc -> '$.component[*]' AS components FROM resources WHERE resource_type = 'Observation'),
parts AS (
    SELECT resource_id, generate_subscripts(components, 1) AS position, unnest(components) AS part FROM observations
)
SELECT resource_id AS observation_id, coalesce(position, 0)::INT AS component_no, subject AS subject_reference,
    doc ->> '$.code.coding[0].code' AS observation_code,
    doc ->> '$.valueCodeableConcept.coding[0].code' AS observation_value,
    part ->> '$.code.coding[0].code' AS component_code,
    part ->> '$.valueCodeableConcept.coding[0].code' AS component_value,
    (part ->> '$.valueQuantity.value')::DOUBLE AS quantity,
    part ->> '$.valueQuantity.unit' AS unit
FROM observations LEFT JOIN parts USING (resource_id)"""

CONDITION_DIAGNOSES = f"""
WITH {CONDITIONS_CTE}
SELECT c.resource_id AS condition_id, label, CASE WHEN label IS NOT NULL THEN spelling IS NULL END AS is_custom,
    onset_age, p.resource_id AS patient_resource_id, p.doc ->> '$.gender' AS gender
FROM conditions c LEFT JOIN patients p ON c.subject = 'Patient/' || p.resource_id"""

SPECIMEN_LINEAGE = f"""
WITH RECURSIVE {_STORE_CTE},
specimens AS (
    SELECT resource_id AS specimen_id,
        list_filter(
            doc ->> '$.extension[*].valueReference.reference', lambda url: starts_with(url, 'Specimen/')
        )[1][10:] AS parent_id
    FROM resources WHERE resource_type = 'Specimen'
),
walks(specimen_id, parent_id, path, next_id) AS (
    SELECT specimen_id, parent_id, [specimen_id], parent_id FROM specimens
    UNION ALL
    SELECT walks.specimen_id, walks.parent_id, list_append(path, next_id), parent.parent_id
    FROM walks JOIN specimens parent ON parent.specimen_id = next_id
    WHERE NOT list_contains(path, next_id)
)
SELECT specimen_id, parent_id,
    CASE WHEN next_id IS NULL THEN 'rooted'
        WHEN list_contains(path, next_id) THEN 'cycle' ELSE 'dangling' END AS status,
    CASE WHEN next_id IS NULL THEN path[-1] END AS root_id,
    CASE WHEN next_id IS NULL THEN len(path)::INT - 1 END AS depth
FROM walks QUALIFY row_number() OVER (PARTITION BY specimen_id ORDER BY len(path) DESC) = 1"""
