"""Input table schemas, and their batch and streaming readers.

Table `name` is stored at `<folder>/<name>.parquet`, as a single file or a directory of files. Batch
reads also support versioned tables written by an import job.
"""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from variantlake.sources.filesystem import get_content_summary
from variantlake.sources.outputs import Outputs, Table
from variantlake.sources.resource_store import open_central_store, open_site_store

# The input directory, optionally followed by the output directories of upstream jobs whose
# changes should be applied on top of the input tables.
DataDir = str | Sequence[str]

# Paths, relative to the output directory, where jobs append rows to an input table.
APPEND_TABLE_PATHS = {
    "raw_objects": "warehouse/raw_zone",
    "variant_calls": "lake/variant_calls",
}

SCHEMAS = {
    "partner_sites": """
        partner_id string, app_id string, enable_sockets boolean, required_columns string, zstd_level int,
        test_key string""",
    "maf_uploads": "upload_id bigint, partner_id string, uploaded_at timestamp, body binary",
    "site_resources": """
        partner_id string, resource_type string, resource_id string, last_updated timestamp,
        resource_json string""",
    "pushed_bundles": "file_id bigint, partner_id string, pushed_at timestamp, bundle_xml string",
    "search_pages": """
        page_id bigint, search_id bigint, partner_id string, local_id string, first_page boolean,
        page_url string, fetched_at timestamp, bundle_json string""",
    "linkage_replies": """
        reply_id bigint, partner_id string, replied_at timestamp,
        id_list array<struct<id_type: string, id_string: string, tentative: boolean, uri: string>>""",
    "export_requests": "request_id bigint, partner_id string, requested_at timestamp, local_id string",
    "broker_tasks": """
        delivery_id bigint, task_id string, sender string, sent_at timestamp, received_at timestamp,
        ttl_seconds int, body string""",
    "socket_transfers": """
        transfer_id bigint, sender string, received_at timestamp, envelope string, payload binary""",
    "raw_objects": "object_key string, stored_at timestamp, content binary",
    "central_resources": """
        resource_type string, resource_id string, last_updated timestamp, resource_json string""",
    "variant_calls": """
        maf_id string, partner_id string, ingest_id bigint, received_at timestamp, loaded_at timestamp,
        tumor_sample_barcode string, matched_norm_sample_barcode string, ncbi_build string,
        hugo_symbol string, chromosome string, start_position bigint, end_position bigint,
        variant_classification string, variant_type string, reference_allele string,
        tumor_seq_allele1 string, tumor_seq_allele2 string, hgvsp_short string, ref_context string,
        t_ref_count bigint, t_alt_count bigint""",
    "service_keysets": "partner_id string, keyset_json string, spelling string",
}
SCHEMAS |= {
    "service_replies": SCHEMAS["linkage_replies"],
    "backfill_tasks": SCHEMAS["broker_tasks"],
}

_STORE_OPENERS = {
    "central_resources": open_central_store,
    "site_resources": open_site_store,
}

# Repartition key for each table of documents, which are far more expensive to parse than to read.
_DOCUMENT_ID_COLUMNS = {
    "maf_uploads": "upload_id",
    "site_resources": "resource_id",
    "pushed_bundles": "file_id",
    "search_pages": "page_id",
    "broker_tasks": "delivery_id",
    "backfill_tasks": "delivery_id",
    "socket_transfers": "transfer_id",
    "raw_objects": "object_key",
    "central_resources": "resource_id",
}
_SMALL_TABLE_BYTES_PER_CORE = 32 << 20
_MIN_BYTES_PER_TASK = 48 << 10
# Settings tables have one row per site. Broadcasting them avoids a heavily skewed shuffle by site.
_BROADCAST_THRESHOLD_BYTES = 1 << 20


def _as_folder_list(data_dir: DataDir) -> Sequence[str]:
    return [data_dir] if isinstance(data_dir, (str, PathLike)) else data_dir


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    input_dir, *upstream_dirs = _as_folder_list(data_dir)
    path = f"{input_dir}/{name}.parquet"
    data_paths = Table(spark, path).current_folders() or [path]
    df = _optimise_small_table(
        spark.read.schema(SCHEMAS[name]).parquet(*data_paths), path, name
    )
    for out in (Outputs(spark, out_dir) for out_dir in upstream_dirs):
        if name in APPEND_TABLE_PATHS:
            df = out.table(APPEND_TABLE_PATHS[name], df).read()
        elif name in _STORE_OPENERS:
            df = _STORE_OPENERS[name](out, df).resources()
    return df


def read_tables(spark: SparkSession, data_dir: DataDir, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_stream(
    spark: SparkSession,
    data_dir: DataDir,
    name: str,
    files_per_batch: int | None = None,
    parsing: bool = True,
) -> DataFrame:
    """Read an input table as a file stream, oldest file first. `landed_in` holds each row's source file path.

    Set `parsing` to False if the documents won't be parsed, to skip repartitioning small inputs.
    """
    input_dir = _as_folder_list(data_dir)[0]
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single-file path, but accepts a glob that matches it.
    df = reader.parquet(f"{input_dir}/{{{name}.parquet}}").withColumn(
        "landed_in", col("_metadata.file_path")
    )
    return (
        _optimise_small_table(df, f"{input_dir}/{name}.parquet", name)
        if parsing
        else df
    )


def _optimise_small_table(df: DataFrame, path: str, name: str) -> DataFrame:
    """Broadcast or repartition a small table based on its size on disk. Large tables are returned unchanged."""
    spark = df.sparkSession
    if name in ("partner_sites", "service_keysets"):
        return (
            broadcast(df)
            if get_content_summary(spark, path)[1] <= _BROADCAST_THRESHOLD_BYTES
            else df
        )
    if name in _DOCUMENT_ID_COLUMNS:
        num_cores, (num_files, size_bytes) = (
            spark.sparkContext.defaultParallelism,
            get_content_summary(spark, path),
        )
        # Without repartitioning, a few small files would be parsed on only a few cores.
        num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
        if (
            num_files < num_partitions
            and size_bytes < num_cores * _SMALL_TABLE_BYTES_PER_CORE
        ):
            return df.repartition(num_partitions, _DOCUMENT_ID_COLUMNS[name])
    return df
