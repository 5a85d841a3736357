"""Streaming query runners that process all available input, either once or continuously."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, row_number, unix_micros

from variantlake.sources.filesystem import claim, list_claim_markers
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import cleaning_up, stage
from variantlake.sources.tables import DataDir, read_stream


def drain(
    stream_df: DataFrame,
    out: Outputs,
    name: str,
    process_batch: Callable[[DataFrame, str], object],
    poll_seconds: float | None = None,
    mode: str = "append",
) -> list[dict]:
    """Call `process_batch` on each new micro-batch, with a label that is stable across retries.

    If `poll_seconds` is set, poll for new files at that interval until the query is stopped.
    Returns the query's recent progress updates.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cleaning_up(batch_df.sparkSession):
            process_batch(batch_df, f"{name}-{batch_id}")

    trigger = (
        {"processingTime": f"{poll_seconds:f} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(run_batch)
        .outputMode(mode)
        .option("checkpointLocation", out.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query.recentProgress


def drain_in_order(
    data_dir: DataDir,
    tables_by_lane: Mapping[str, str],
    out: Outputs,
    name: str,
    process_span: Callable[..., object],
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> None:
    """Like `drain`, but process input in `received_at` order, even if the files' time ranges overlap.

    `process_span` receives a label and one DataFrame per table, as keyword arguments named by the keys
    of `tables_by_lane`. Each micro-batch reads all available files and is split into time spans, each
    containing the latest timestamps of about `files_per_batch` files. An interruption loses only the
    span in progress. Late records, timestamped at or before the end of an earlier batch, can only be
    processed out of order and are logged to `late/<lane>`.
    """
    streams = {
        lane: read_stream(out.spark, data_dir, table)
        for lane, table in tables_by_lane.items()
    }
    columns_by_lane = {
        lane: stream_df.drop("landed_in").columns for lane, stream_df in streams.items()
    }
    spans_table = out.table(f"checkpoints/{name}_spans", "until bigint")
    received_us = unix_micros("received_at")

    def split_by_lane(df: DataFrame) -> dict[str, DataFrame]:
        return {
            lane: df.where(col("lane") == lane).select(*columns)
            for lane, columns in columns_by_lane.items()
        }

    def process_batch(df: DataFrame, batch_label: str) -> None:
        file_end_times_df = df.groupBy("landed_in").agg(
            F.max(received_us).alias("until")
        )
        span = (
            ceil(row_number().over(Window.orderBy("until")) / files_per_batch)
            if files_per_batch
            else lit(0)
        )
        spans_df = (
            file_end_times_df.withColumn("span", span)
            .groupBy("span")
            .agg(F.max("until").alias("until"))
            .drop("span")
        )
        upper_bounds = sorted(
            {row.until for row in spans_table.append(spans_df, batch_label).collect()}
        )
        df = stage(df) if len(upper_bounds) > 1 else df
        if len(spans_table.versions()) > 1:
            (high_watermark,) = (
                spans_table.read(before=batch_label).agg(F.max("until")).first()
            )
            for lane, late_df in split_by_lane(
                df.where(received_us <= high_watermark)
            ).items():
                out.table(f"late/{lane}").append(
                    late_df.select(late_df.columns[0], "received_at"), batch_label
                )
        for span_index, (start, end) in enumerate(
            pairwise([-(1 << 63), *upper_bounds])
        ):
            span_label = f"{batch_label}-{span_index}"
            marker_path = out.path(f"checkpoints/{name}_done/{span_label}")
            if not list_claim_markers(out.spark, marker_path):
                with cleaning_up(out.spark):
                    process_span(
                        span_label,
                        **split_by_lane(
                            df.where((received_us > start) & (received_us <= end))
                        ),
                    )
                claim(out.spark, marker_path, span_label)

    tagged_dfs = (
        stream_df.withColumn("lane", lit(lane)) for lane, stream_df in streams.items()
    )
    drain(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs),
        out,
        name,
        process_batch,
        poll_seconds,
    )
