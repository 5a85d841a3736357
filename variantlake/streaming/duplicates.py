"""Detect duplicate deliveries of mutation files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from variantlake.functions.ids import SIDECAR_FOLDER, sidecar_key
from variantlake.operators.messages import parse_transfers, explode_task_items
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job
from variantlake.sources.tables import DataDir, read_stream, read_table
from variantlake.streaming.runner import drain
from variantlake.streaming.state import StatefulStream, deduplicate_within_partitions

_ANNOUNCEMENT_COUNTS_SCHEMA = """
    maf_id string, partner_id string, announcements bigint, task_announcements bigint,
    first_received_at timestamp, last_received_at timestamp"""
_LEDGER_SCHEMA = "maf_id string, received_at timestamp"


def _extract_announcements(tasks: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return one row per valid sidecar received in an unexpired task or a socket transfer."""
    columns = ["meta.maf_id", "meta.partner_id", "received_at"]
    task_announcements = explode_task_items(tasks, kind="Maf").select(
        *columns, lit(True).alias("by_task")
    )
    return task_announcements.union(
        parse_transfers(transfers).where(isnotnull("meta")).select(*columns, lit(False))
    )


def _count_announcements(announcements: DataFrame) -> DataFrame:
    return announcements.groupBy("maf_id", "partner_id").agg(
        count("*").alias("announcements"),
        count_if("by_task").alias("task_announcements"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


@job
def duplicate_delivery_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count each file's announcements across tasks and socket transfers, however far apart they arrive.

    Files not yet in the raw zone are appended to `monitor/file_ledger` exactly once, for downstream
    consumers. The deduplication state holds every file ID seen so far and never expires.
    """
    out = Outputs(spark, out_dir)
    counts_table = out.table("monitor/announcements", _ANNOUNCEMENT_COUNTS_SCHEMA)
    ledger_table = out.table("monitor/file_ledger", _LEDGER_SCHEMA)
    object_keys = read_table(spark, data_dir, "raw_objects").select("object_key")
    sidecar_keys = object_keys.where(col("object_key").startswith(SIDECAR_FOLDER))
    join_condition = col("object_key") == sidecar_key("maf_id")

    def append_new_files(batch_df: DataFrame, batch: str) -> None:
        # Semi-join to the batch's files first to avoid shuffling all of the raw zone's keys.
        existing_keys = sidecar_keys.join(batch_df, join_condition, "left_semi")
        ledger_table.append(
            batch_df.join(existing_keys, join_condition, "left_anti"), batch
        )

    input_streams = [
        read_stream(spark, data_dir, name, files_per_batch)
        for name in ("broker_tasks", "socket_transfers")
    ]
    announcements = _extract_announcements(*input_streams)
    distinct_files = deduplicate_within_partitions(
        announcements.select("maf_id", "received_at"), "maf_id", "received_at"
    ).dropDuplicates(["maf_id"])
    run_concurrently(
        spark,
        lambda: drain(
            announcements,
            out,
            "duplicates",
            lambda batch_df, batch: counts_table.append(
                _count_announcements(batch_df), batch
            ),
        ),
        lambda: StatefulStream(out, "new_files").drain(
            distinct_files, append_new_files
        ),
    )

    file_counts = (
        counts_table.read()
        .groupBy("maf_id")
        .agg(
            F.sum("announcements").alias("announcements"),
            F.sum("task_announcements").alias("task_announcements"),
            count_distinct("partner_id").alias("partner_count"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )
    is_new = isnull("object_key")
    return file_counts.join(sidecar_keys, join_condition, "left").select(
        *file_counts.columns,
        (~is_new).alias("already_stored"),
        (col("announcements") - is_new.cast("int")).alias("duplicates"),
    )
