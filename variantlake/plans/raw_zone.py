"""Warehouse jobs that load, list, copy and audit the write-once raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    isnull,
    length,
    lit,
    when,
)

from variantlake.functions.text import content_hash
from variantlake.operators import raw_zone, receiving
from variantlake.operators.frames import repartition_by_key
from variantlake.operators.warehouse import Warehouse
from variantlake.operators.zone_table import ZoneTable
from variantlake.sources.files import copy_files, list_files, read_files, write_files
from variantlake.sources.filesystem import qualify_path
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job
from variantlake.sources.tables import DataDir, read_table, read_tables


def _read_objects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "raw_objects")


@job
def raw_zone_both_lanes(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Ingest task and socket deliveries into one raw zone, and list every object with its source delivery.

    New objects are written to `warehouse/raw_zone`. New sidecars are listed without a hash because they
    are regenerated rather than stored as received.
    """
    warehouse = Warehouse(Outputs(spark, out_dir), _read_objects(spark, data_dir))
    warehouse.receive_files(
        *read_tables(spark, data_dir, "broker_tasks", "socket_transfers")
    )
    stored_hash = when(~col("is_sidecar"), content_hash("content"))
    return warehouse.raw_zone.read().select(
        "object_key",
        "source",
        "source_id",
        "stored_at",
        stored_hash.alias("content_hash"),
    )


@job
def raw_zone_listing(
    spark: SparkSession, data_dir: DataDir, prefix: str | None = None
) -> DataFrame:
    """List objects with their folder, content type and size, optionally filtered by key prefix."""
    return raw_zone.list_objects(
        _read_objects(spark, data_dir).withColumn(
            "size_bytes", length("content").cast("bigint")
        ),
        prefix,
    )


def _load_catalogued_zone(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None
) -> ZoneTable:
    zone = Warehouse(Outputs(spark, out_dir), _read_objects(spark, data_dir)).raw_zone
    zone.update_catalog()
    return zone


@job
def raw_zone_catalog(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Return the `raw_zone_listing` result from `warehouse/raw_catalog`, without reading object content.

    Includes objects that the receiving loops have stored under `out_dir`. The catalog is refreshed first.
    Only its initial build reads content, from raw_objects, because that table doesn't record sizes.
    """
    return raw_zone.list_objects(
        _load_catalogued_zone(spark, data_dir, out_dir).entries(), prefix
    )


@job
def raw_zone_probe(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Check whether each delivery's file and sidecar keys already exist, without storing any objects.

    Keys are looked up in the catalog used by `raw_zone_catalog`. Returns each key with its number of put
    requests and, if it exists, the stored object's timestamp and size.
    """
    puts = receiving.extract_puts(
        *read_tables(spark, data_dir, "broker_tasks", "socket_transfers")
    )
    keys = puts.select(
        explode(array_distinct(array("object_key", "sidecar_key"))).alias("object_key")
    )
    return _load_catalogued_zone(spark, data_dir, out_dir).probe(
        keys.groupBy("object_key").agg(count("*").alias("puts"))
    )


@job
def folder_listing(
    spark: SparkSession, data_dir: str, prefix: str | None = None
) -> DataFrame:
    """List the raw zone in the bucket or folder `data_dir`, using only file metadata.

    No files are opened. Includes empty files and dotfiles, which Spark's readers skip.
    """
    return raw_zone.list_objects(list_files(spark, data_dir), prefix)


@job
def raw_zone_copy(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    prefix: str = "archive/",
) -> DataFrame:
    """Copy every object to the file `store/<prefix><key>`, and read each copy back for verification.

    A rerun writes only missing files. The sizes and hashes of the copies are written to `manifest`.
    """
    out = Outputs(spark, out_dir)
    objects = _read_objects(spark, data_dir).select(
        col("object_key").alias("source_key"),
        concat(lit(prefix), "object_key").alias("object_key"),
        "content",
    )
    write_files(objects, out.path("store"))
    manifest = read_files(objects.drop("content"), out.path("store")).select(
        "source_key",
        col("object_key").alias("dest_key"),
        length("content").cast("bigint").alias("size_bytes"),
        content_hash("content").alias("content_hash"),
    )
    return out.table("manifest").replace(manifest)


@job
def folder_copy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str = "archive/",
    proof: str = "hash",
) -> DataFrame:
    """Copy the raw zone in the bucket or folder `data_dir` to `store/<prefix><key>` at the storage layer.

    Only keys pass through Spark, so files can be any size. A rerun copies only missing files and never
    overwrites. `manifest` lists each copy and whether it matches its source (`is_equal`). `proof` selects the
    verification method: `hash` reads both files, while `size` reads neither.
    """
    if proof not in ("hash", "size"):
        raise ValueError("proof must be hash or size")
    out = Outputs(spark, out_dir)
    if f"{qualify_path(spark, out.path('store'))}/".startswith(
        f"{qualify_path(spark, data_dir).rstrip('/')}/"
    ):
        raise ValueError(
            "the copy must not lie inside data_dir, or a rerun would copy it again"
        )
    dest_key = concat(lit(prefix), "object_key").alias("dest_key")
    keys = list_files(spark, data_dir).select(
        col("object_key").alias("source_key"), dest_key
    )
    copies = copy_files(
        repartition_by_key(keys, "source_key"),
        data_dir,
        out.path("store"),
        read_back=proof == "hash",
    )
    return out.table("manifest").replace(copies)


@job
def raw_zone_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check that each file is readable, matches the hash in its name, has a sidecar and is loaded into the lake."""
    return raw_zone.audit_objects(
        *read_tables(spark, data_dir, "raw_objects", "variant_calls")
    )


@job
def sidecar_sample_index(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Index the patients and samples in each file, using only the sidecars.

    Writes the index to `lake/sample_index` and malformed sidecars to `quarantine/sidecars`.
    """
    sidecars = raw_zone.parse_sidecar_objects(_read_objects(spark, data_dir))
    index, _ = Outputs(spark, out_dir).replace_all(
        {
            "lake/sample_index": raw_zone.sample_index(sidecars),
            "quarantine/sidecars": sidecars.where(isnull("sidecar")).select(
                "object_key", "content"
            ),
        }
    )
    return index


@job
def sidecar_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile the samples declared in each sidecar with those found in its data file."""
    return raw_zone.reconcile_sidecar_samples(_read_objects(spark, data_dir))
