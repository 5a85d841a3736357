"""DuckDB SQL equivalents of the raw zone listing and copy manifest."""

RAW_ZONE_LISTING = """
SELECT object_key,
    CASE WHEN contains(object_key, '/') THEN split_part(object_key, '/', 1) END AS top_folder,
    CASE WHEN contains(split_part(object_key, '/', -1)[2:], '.') THEN split_part(object_key, '.', -1) END AS extension,
    CASE
        WHEN extension IN ('txt', 'tsv', 'maf') THEN 'text/plain; charset=utf-8'
        WHEN extension = 'json' THEN 'application/json'
        WHEN extension IN ('zst', 'zstd') THEN 'application/zstd'
        ELSE 'application/octet-stream'
    END AS content_type,
    octet_length(content) AS size_bytes
FROM raw_objects"""

COPY_MANIFEST = """
SELECT object_key AS source_key, 'archive/' || object_key AS dest_key, octet_length(content) AS size_bytes,
    sha256(content) AS content_hash
FROM raw_objects"""
