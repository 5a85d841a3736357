"""DuckDB SQL equivalents of the variant span overlap jobs."""

from variantlake.plans.common_sql import CALLS_CTE

_SPAN_KEY = "ncbi_build, chromosome, start_position, end_position"
_CALLS_WITH_SPAN_CTE = f"""{CALLS_CTE},
placed AS (
    SELECT {_SPAN_KEY}, sample_id, patient_id FROM calls
    WHERE ncbi_build || chromosome IS NOT NULL AND start_position BETWEEN 1 AND end_position
)"""

SPAN_OVERLAPS = f"""
WITH {_CALLS_WITH_SPAN_CTE},
spans AS (SELECT {_SPAN_KEY}, count(*) AS row_count FROM placed GROUP BY ALL),
near AS (
    SELECT own.*, other.patient_id, (other.start_position, other.end_position) AS other_span,
        other.start_position <= own.end_position AND own.start_position <= other.end_position AS shares
    FROM spans own JOIN placed other USING (ncbi_build, chromosome)
    WHERE other.start_position - 100 <= own.end_position AND own.start_position - 100 <= other.end_position
)
SELECT {_SPAN_KEY}, row_count, count(*) FILTER (shares) AS overlapping_rows,
    count(DISTINCT other_span) FILTER (shares) AS overlapping_spans,
    count(DISTINCT patient_id) FILTER (shares) AS overlapping_patients, count(DISTINCT patient_id) AS nearby_patients
FROM near GROUP BY ALL"""

COLLIDING_CALLS = f"""
WITH {_CALLS_WITH_SPAN_CTE},
spans AS (SELECT DISTINCT sample_id, {_SPAN_KEY} FROM placed)
SELECT own.*, count(*) AS other_spans, min(least(own.start_position, other.start_position)) AS extent_start,
    max(greatest(own.end_position, other.end_position)) AS extent_end
FROM spans own JOIN spans other USING (sample_id, ncbi_build, chromosome)
WHERE other.start_position <= own.end_position AND own.start_position <= other.end_position
    AND (own.start_position, own.end_position) <> (other.start_position, other.end_position)
GROUP BY ALL"""
