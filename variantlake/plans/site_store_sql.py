"""DuckDB SQL equivalents of the jobs that query the sites' clinical stores."""

from variantlake.plans.common_sql import OUTER_WHITESPACE_PATTERN, build_resources_cte

_STORE_CTE = f"""{build_resources_cte("site_resources")},
held AS (SELECT partner_id, resource_id, unnest(identifiers) AS value FROM patients)"""

PATIENT_IDENTIFIER_COUNTS = f"""
WITH {_STORE_CTE},
holders AS (SELECT partner_id, value, count(DISTINCT resource_id) AS holder_count FROM held GROUP BY ALL)
SELECT partner_id, count(*) AS patients, count(*) FILTER (len(identifiers) > 0) AS with_identifier,
    sum(len(identifiers))::BIGINT AS identifier_entries,
    (SELECT count(*) FROM holders WHERE holders.partner_id = p.partner_id) AS distinct_identifiers,
    (SELECT count(*) FROM holders WHERE holders.partner_id = p.partner_id AND holder_count > 1) AS shared_identifiers
FROM patients p GROUP BY partner_id"""

PATIENT_IDENTIFIERS = f"""
WITH {_STORE_CTE}
SELECT DISTINCT partner_id, value AS local_id FROM held"""

PATIENT_LOOKUP = f"""
WITH {_STORE_CTE},
matches AS (
    SELECT partner_id, value AS local_id, resource_id, true AS as_identifier FROM held
    UNION ALL
    SELECT partner_id, resource_id, resource_id, false FROM patients
)
SELECT request_id,
    list_sort(list_distinct(list(CASE WHEN as_identifier THEN resource_id END))) AS by_identifier,
    count(*) FILTER (NOT as_identifier) > 0 AS by_logical_id,
    CASE count(DISTINCT resource_id) WHEN 0 THEN 'not_found' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS result
FROM export_requests LEFT JOIN matches USING (partner_id, local_id)
GROUP BY request_id"""

PATIENT_EVERYTHING = f"""
WITH {_STORE_CTE}
SELECT p.partner_id, p.resource_id AS patient_id,
    count(*) FILTER (d.resource_type = 'Condition') AS conditions,
    count(*) FILTER (d.resource_type = 'Observation') AS observations,
    count(*) FILTER (d.resource_type = 'Specimen') AS specimens,
    list_sort(list_distinct(list(d.resource_type || '/' || d.resource_id))) AS dependent_urls,
    max(greatest(p.last_updated, d.last_updated)) AS last_updated
FROM patients p LEFT JOIN dependents d ON d.partner_id = p.partner_id AND d.subject = 'Patient/' || p.resource_id
GROUP BY p.partner_id, p.resource_id"""

PATIENT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {_STORE_CTE},
named AS (SELECT * FROM held WHERE regexp_replace(value, {OUTER_WHITESPACE_PATTERN}, '', 'g') <> ''),
linked(partner_id, resource_id, other_id) AS (
    SELECT partner_id, resource_id, resource_id FROM patients
    UNION
    SELECT linked.partner_id, linked.resource_id, b.resource_id
    FROM linked
    JOIN named a ON a.partner_id = linked.partner_id AND a.resource_id = other_id
    JOIN named b ON b.partner_id = a.partner_id AND b.value = a.value
)
SELECT linked.partner_id, linked.resource_id, min(other_id) AS cluster_id, count(DISTINCT other_id) AS cluster_size,
    count(DISTINCT value) AS identifier_count
FROM linked LEFT JOIN named ON named.partner_id = linked.partner_id AND named.resource_id = other_id
GROUP BY ALL"""
