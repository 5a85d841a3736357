"""Jobs for site-to-warehouse transfers: processing deliveries, validating senders and reporting results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct, substring

from variantlake.functions.text import (
    coalesce_empty_array,
    coalesce_zero,
    collect_sorted_set,
)
from variantlake.functions.variants import TUMOR_BARCODE_COLUMN
from variantlake.operators import messages, receiving
from variantlake.operators.lake import parse_typed_variants
from variantlake.operators.raw_zone import (
    FILE_KEY,
    filter_maf_objects,
    read_stored_files,
)
from variantlake.operators.shipping import Shipment
from variantlake.operators.warehouse import Warehouse
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job, stage
from variantlake.sources.tables import DataDir, read_table, read_tables


@job
def site_to_lake_round_trip(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Run the upload pipeline end to end: validation, messages, raw zone, clinical store and variants table.

    Each stage reads only the previous stage's output, as if they ran on separate systems, and
    avoids duplicate writes: a payload is written only to its message and to the raw zone.
    Returns each stored file with a summary of its source uploads and its rows in the lake.
    """
    out = Outputs(spark, out_dir)
    site_tables = read_tables(
        spark,
        data_dir,
        "maf_uploads",
        "partner_sites",
        "linkage_replies",
        "site_resources",
    )
    shipment = Shipment.check(*site_tables)
    file_messages, bundle_tasks = run_concurrently(
        spark, lambda: shipment.post_files(out), lambda: shipment.post_bundles(out)
    )

    warehouse = Warehouse(out)

    def load_files() -> tuple[DataFrame, DataFrame]:
        deliveries = warehouse.receive_files(*file_messages)
        # This raw zone contains only rewritten files. They have no comment lines, but a data row can start with "#".
        received_files = read_stored_files(warehouse.raw_zone.read(), comments=False)
        return deliveries, out.table("lake/variants").replace(
            parse_typed_variants(received_files.frame())
        )

    (deliveries, variants), _ = run_concurrently(
        spark, load_files, lambda: warehouse.receive_bundles(bundle_tasks)
    )

    stored_files = filter_maf_objects(warehouse.raw_zone.read()).select(
        *FILE_KEY, "object_key"
    )
    # A file message has the same id and timestamp as its upload.
    upload_stats = deliveries.groupBy("object_key").agg(
        count("*").alias("upload_count"),
        min_by("source_id", struct("received_at", "source_id")).alias(
            "first_upload_id"
        ),
    )
    variant_stats = variants.groupBy(*FILE_KEY).agg(
        count("*").alias("row_count"),
        collect_sorted_set(TUMOR_BARCODE_COLUMN).alias("tumor_samples"),
    )
    return (
        stored_files.join(upload_stats, "object_key")
        .join(variant_stats, FILE_KEY, "left")
        .withColumns(
            {
                "row_count": coalesce_zero("row_count"),
                "tumor_samples": coalesce_empty_array("tumor_samples"),
            }
        )
    )


@job
def task_decode(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Decode all deliveries, including expired ones, and verify each file against its declared hash.

    Writes items that fail decoding or verification to `quarantine/items`.
    """
    items = messages.explode_task_items(
        read_table(spark, data_dir, "broker_tasks"), discard_expired=False
    )
    verified = stage(messages.verify_item_hashes(items))
    Outputs(spark, out_dir).table("quarantine/items").replace(
        verified.where(col("status") != "ok")
    )
    return verified


@job
def task_outcomes(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Compute the result returned to each task's sender, and whether all of the task's items succeeded.

    A task is marked Succeeded if it could be processed, even if items failed; `all_ok` distinguishes
    the two cases. Writes `outgoing/task_results`.
    """
    tasks, objects = read_tables(spark, data_dir, "broker_tasks", "raw_objects")
    # Truncate the payload: acknowledgements depend on whether it decodes, not on its contents.
    items = stage(
        messages.explode_task_items(tasks)
        .withColumn("payload", substring("payload", 1, 0))
        .drop("entries")
    )
    acks = receiving.task_acks(
        items, receiving.select_accepted_puts(receiving.task_puts(items), objects)
    )
    return (
        Outputs(spark, out_dir)
        .table("outgoing/task_results")
        .replace(messages.task_results(tasks, acks))
    )


@job
def sender_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate each sender id and map it to its proxy and site."""
    return messages.senders(
        *read_tables(
            spark, data_dir, "broker_tasks", "socket_transfers", "partner_sites"
        )
    )
