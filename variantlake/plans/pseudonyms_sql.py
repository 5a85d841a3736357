"""DuckDB SQL equivalents of the jobs that process pseudonym service replies."""

from variantlake.plans.common_sql import CALLS_CTE, REPLIES_CTE

LINKAGE_PIVOT = f"""
WITH {REPLIES_CTE}
SELECT reply_id, partner_id, local_id, crypto_id,
    if(reply_id IN (SELECT reply_id FROM complete), 'Ok', 'PseudoError') AS status,
    reply_id IN (SELECT reply_id FROM latest) AS is_current
FROM replies"""

LINKAGE_CONFLICTS = f"""
WITH {REPLIES_CTE},
roles AS (
    SELECT partner_id, replied_at, 'split' AS conflict, local_id AS id_value, crypto_id AS other FROM complete
    UNION ALL
    SELECT partner_id, replied_at, 'shared', crypto_id, local_id FROM complete
)
SELECT partner_id, conflict, id_value, list_sort(list(DISTINCT other)) AS counterparts, count(*) AS reply_count,
    max(replied_at) AS last_replied_at
FROM roles GROUP BY ALL HAVING count(DISTINCT other) > 1"""

PSEUDONYM_RESOLUTION = f"""
WITH {CALLS_CTE}, {REPLIES_CTE},
sequenced AS (SELECT partner_id, patient_id, count(DISTINCT sample_id) AS sample_count FROM calls GROUP BY ALL),
holders AS (
    SELECT partner_id, crypto_id AS patient_id, list_sort(list(DISTINCT local_id)) AS ids,
        bool_or(reply_id IN (SELECT reply_id FROM latest)) AS is_current
    FROM complete GROUP BY partner_id, crypto_id
)
SELECT partner_id, patient_id,
    CASE WHEN ids IS NULL THEN 'unknown' WHEN len(ids) > 1 THEN 'ambiguous'
        WHEN is_current THEN 'resolved' ELSE 'superseded' END AS status,
    coalesce(ids, []) AS local_ids, sample_count
FROM sequenced LEFT JOIN holders USING (partner_id, patient_id)"""
