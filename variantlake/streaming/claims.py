"""Claim each polled task once, using deduplication state that stays bounded however long the stream runs."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    lit,
    octet_length,
    struct,
)

from variantlake.functions.text import content_hash
from variantlake.operators.frames import stage_lookup
from variantlake.operators.messages import is_expired
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job
from variantlake.sources.tables import SCHEMAS, DataDir, read_stream
from variantlake.streaming.state import StatefulStream, deduplicate_within_partitions

_TASK_COUNTS_SCHEMA = "task_id string, deliveries bigint, first_received_at timestamp, last_received_at timestamp"
# Unlike delivery_id, the file path and row index distinguish a row from an exact duplicate.
_ROW_LOCATION_COLUMNS = ["landed_in", "row_index"]


def _filter_unexpired(tasks: DataFrame) -> DataFrame:
    location_columns = {
        "landed_in": col("_metadata.file_path"),
        "row_index": col("_metadata.row_index"),
    }
    return tasks.withColumns(location_columns).where(~is_expired())


def _deduplicate_polls(
    polls: DataFrame, min_event_time: Column, bound_seconds: int
) -> DataFrame:
    """Deduplicate polls by task ID within the watermark. State is retained for over twice `bound_seconds`."""
    events = deduplicate_within_partitions(polls, "task_id", "received_at").withColumn(
        "clock", greatest("received_at", min_event_time)
    )
    return events.withWatermark(
        "clock", f"{bound_seconds + 1} seconds"
    ).dropDuplicatesWithinWatermark(["task_id"])


def _read_claimed_deliveries(polls: DataFrame) -> DataFrame | None:
    """Re-read the full delivery rows for a batch's claims from its source files.

    Nearly all polls are claimed, so anti-joining the few duplicates avoids shuffling the task bodies.
    """
    if not (
        paths := [
            unquote(row.landed_in)
            for row in polls.select("landed_in").distinct().collect()
        ]
    ):
        return None
    tasks = polls.sparkSession.read.schema(SCHEMAS["broker_tasks"]).parquet(*paths)
    row_locations = polls.groupBy(*_ROW_LOCATION_COLUMNS).agg(
        bool_or("is_claim").alias("is_claimed")
    )
    duplicates = stage_lookup(
        row_locations.where(~col("is_claimed")),
        row_bytes=octet_length("landed_in") + 32,
    )
    return (
        _filter_unexpired(tasks)
        .join(duplicates, _ROW_LOCATION_COLUMNS, "left_anti")
        .select(*tasks.columns)
    )


def _merge_task_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("task_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )


@job
def task_claim_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    bound_seconds: int = 60,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Put each task that arrives in time into `warehouse/work_queue` once, and drop its repeated polls.

    A repeat within `bound_seconds` of a claim is always dropped. Later the task is forgotten, so a repeat
    may be claimed again, as may one that lands after its task was forgotten. No task is ever lost.
    `monitor/claims_state` tells how many tasks are remembered. Returns per task its unexpired deliveries,
    its claims, and the lowest queued delivery with the hash of its body.
    """
    out = Outputs(spark, out_dir)
    queue_table = out.table("warehouse/work_queue", SCHEMAS["broker_tasks"])
    counts_table = out.table("monitor/polls", _TASK_COUNTS_SCHEMA)
    tasks = read_stream(spark, data_dir, "broker_tasks", parsing=False)
    polls = _filter_unexpired(tasks).select(
        "task_id", "received_at", *_ROW_LOCATION_COLUMNS
    )

    def build_query(min_event_time: Column) -> DataFrame:
        claims = _deduplicate_polls(polls, min_event_time, bound_seconds).select(
            *polls.columns, lit(True).alias("is_claim")
        )
        return claims.union(polls.withColumn("is_claim", lit(False)))

    def enqueue_claims(batch_df: DataFrame, batch: str) -> None:
        if (claimed := _read_claimed_deliveries(batch_df)) is not None:
            received_at = col("received_at")
            count_columns = {
                "deliveries": lit(1),
                "first_received_at": received_at,
                "last_received_at": received_at,
            }
            batch_counts = _merge_task_counts(
                batch_df.where(~col("is_claim")).withColumns(count_columns)
            )
            run_concurrently(
                spark,
                lambda: queue_table.append(claimed, batch),
                lambda: counts_table.append(batch_counts, batch),
            )

    StatefulStream(out, "claims").drain_timed(build_query, enqueue_claims, poll_seconds)
    first_delivery = F.min(
        struct("delivery_id", content_hash("body").alias("body_hash"))
    )
    claim_summary = (
        queue_table.read()
        .groupBy("task_id")
        .agg(count("*").alias("claims"), first_delivery.alias("first"))
    )
    return (
        _merge_task_counts(counts_table.read())
        .join(claim_summary, "task_id", "left")
        .select("*", "first.*")
        .drop("first")
    )
