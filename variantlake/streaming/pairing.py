"""Pair mutation files in the raw zone with their sidecars using a stream-stream join."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, unix_micros, when

from variantlake.operators.raw_zone import filter_maf_objects, parse_sidecar_objects
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job, stage
from variantlake.sources.tables import DataDir, read_stream
from variantlake.streaming.state import StatefulStream

_OUTCOMES_SCHEMA = "object_key string, maf_id string, status string, lag_us bigint, announced_partner_id string"


def _join_files_and_sidecars(
    raw_objects: DataFrame,
    min_event_time: Column,
    max_wait: timedelta,
    watermark_delay: timedelta,
) -> DataFrame:
    """Full outer join files and sidecars. The time range condition lets Spark evict state and emit unmatched rows."""

    def prepare_join_side(
        df: DataFrame, prefix: str, *extra_columns: Column
    ) -> DataFrame:
        key = col("object_key").alias(f"{prefix}_key")
        stored_at = col("stored_at").alias(f"{prefix}_at")
        event_time = greatest("stored_at", min_event_time).alias(f"{prefix}_clock")
        prefixed = df.select(
            col("maf_id").alias(f"{prefix}_id"),
            key,
            stored_at,
            event_time,
            *extra_columns,
        )
        return prefixed.withWatermark(
            f"{prefix}_clock", f"{watermark_delay.total_seconds()} seconds"
        )

    files = prepare_join_side(filter_maf_objects(raw_objects), "file")
    sidecars = prepare_join_side(
        parse_sidecar_objects(raw_objects),
        "sidecar",
        col("sidecar.partner_id").alias("announced_partner_id"),
    )
    in_stored_time_range = F.abs(
        unix_micros("sidecar_at") - unix_micros("file_at")
    ) <= max_wait // timedelta(microseconds=1)
    in_event_time_range = col("sidecar_clock").between(
        col("file_clock") - max_wait, col("file_clock") + max_wait
    )
    return files.join(
        sidecars,
        (col("file_id") == col("sidecar_id"))
        & in_event_time_range
        & in_stored_time_range,
        "full",
    )


def _classify_pairs(joined: DataFrame) -> DataFrame:
    status = (
        when(isnull("file_key"), "no_file")
        .when(isnull("sidecar_key"), "no_sidecar")
        .otherwise("paired")
    )
    return joined.select(
        coalesce("file_key", "sidecar_key").alias("object_key"),
        coalesce("file_id", "sidecar_id").alias("maf_id"),
        status.alias("status"),
        (unix_micros("sidecar_at") - unix_micros("file_at")).alias("lag_us"),
        "announced_partner_id",
    )


@job
def sidecar_pairing_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    wait_seconds: int = 3600,
    lateness_seconds: int = 60,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Pair each file in the raw zone with the sidecar stored up to `wait_seconds` before or after it.

    Pairs are appended to `monitor/pairings` immediately. Unmatched objects are appended when they time out,
    then evicted from state. Objects may arrive up to `lateness_seconds` out of order. Later ones are reported
    too, but can only match objects still in state. Returns every file, as paired or no_sidecar, and every
    unmatched sidecar, as no_file. Pending objects are returned as unmatched, and may pair in a later run.
    """
    out = Outputs(spark, out_dir)
    outcomes_table = out.table("monitor/pairings", _OUTCOMES_SCHEMA)
    stream = StatefulStream(out, "pairing")
    raw_objects = read_stream(spark, data_dir, "raw_objects", parsing=False)
    # Add a millisecond so an object exactly at the lateness threshold is not treated as late.
    max_wait = timedelta(seconds=wait_seconds)
    watermark_delay = timedelta(seconds=lateness_seconds, milliseconds=1)
    stream.drain_timed(
        lambda min_event_time: _classify_pairs(
            _join_files_and_sidecars(
                raw_objects, min_event_time, max_wait, watermark_delay
            )
        ),
        outcomes_table.append,
        poll_seconds,
    )
    join_states = [
        stream.state(storeName=f"{side}-keyWithIndexToValue")
        for side in ("left", "right")
    ]
    if join_states[0] is None:
        return outcomes_table.read()
    unmatched_files, unmatched_sidecars = (
        state.select("value.*").where(~col("matched")) for state in join_states
    )
    return outcomes_table.read().union(
        stage(
            _classify_pairs(
                unmatched_files.unionByName(
                    unmatched_sidecars, allowMissingColumns=True
                )
            )
        )
    )
