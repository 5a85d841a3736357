"""DuckDB SQL equivalent of the `upload_fingerprints` job."""

UPLOAD_FINGERPRINTS = """
SELECT upload_id, sha256(body) AS origin_maf_id, octet_length(body) AS size_bytes,
    first_value(upload_id) OVER (PARTITION BY partner_id, body ORDER BY uploaded_at, upload_id) AS first_upload_id,
    first_upload_id <> upload_id AS is_repeat,
    count(DISTINCT partner_id) OVER (PARTITION BY body) AS site_count
FROM maf_uploads"""
