"""Stateful streaming queries that retain rows in Spark's state store indefinitely or until watermark eviction."""

from collections.abc import Callable, Iterator
from time import sleep

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, timestamp_millis

from variantlake.session import by_default, set_defaults
from variantlake.sources.filesystem import glob_names
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import stage
from variantlake.streaming.runner import drain

_STATE_STORE_SETTINGS = {
    # State may outgrow executor memory, and each batch should upload only its own state changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_EVENT_TIME_SETTINGS = {
    # All branches of a stream share one source, so an idle branch must not hold back the watermark.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class StatefulStream:
    """A stateful streaming query, checkpointed under the job's output directory."""

    def __init__(self, out: Outputs, name: str):
        self.out = out
        self.name = name
        self.checkpoint = out.path(f"checkpoints/{name}")
        set_defaults(out.spark, _STATE_STORE_SETTINGS)

    def drain(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> list[dict]:
        """Like `runner.drain`, but stage each micro-batch before processing it.

        Spark commits state only when the whole batch is evaluated. Without staging, a retried idempotent
        write would skip that evaluation if its label already exists.
        """
        # Each partition opens and commits its own state stores in every batch, and Spark never coalesces them.
        num_cores = self.out.spark.sparkContext.defaultParallelism
        with by_default(
            self.out.spark, {"spark.sql.shuffle.partitions": str(num_cores)}
        ):
            return drain(
                stream_df,
                self.out,
                self.name,
                lambda df, label: process_batch(stage(df), label),
                mode=mode,
            )

    def drain_timed(
        self,
        build_stream: Callable[[Column], DataFrame],
        process_batch: Callable[[DataFrame, str], object],
        poll_seconds: float | None = None,
    ) -> None:
        """Run a watermarked stream over all available input, repeating until stopped if `poll_seconds` is set.

        Spark silently drops rows behind the watermark. To avoid this, all available input is read as one batch,
        and `build_stream` receives the earliest on-time timestamp, to which it must clamp older event times.
        After each pass, the watermark and state row count (`remembered`) are appended to `monitor/<name>_state`.
        """
        while True:
            with by_default(self.out.spark, _EVENT_TIME_SETTINGS):
                recent_progress = self.drain(
                    build_stream(timestamp_millis(lit(self._watermark() + 1))),
                    process_batch,
                )
            if executed_batches := [
                progress
                for progress in recent_progress
                if "addBatch" in progress["durationMs"]
            ]:
                self._report(executed_batches[-1])
            if not poll_seconds:
                return
            sleep(poll_seconds)

    def state(self, **options: str) -> DataFrame | None:
        """Return the `key` and `value` of each state store row, or None if no batch has been committed."""
        if self._last_batch() is None:
            return None
        return (
            self.out.spark.read.format("statestore")
            .options(**options)
            .load(self.checkpoint)
        )

    def _last_batch(self) -> int | None:
        commit_files = glob_names(self.out.spark, f"{self.checkpoint}/commits/*")
        return max((int(name) for name in commit_files if name.isdigit()), default=None)

    def _watermark(self) -> int:
        """Return the watermark for the next batch, in epoch milliseconds."""
        if (batch_id := self._last_batch()) is None:
            return 0
        commit_df = self.out.spark.read.schema("nextBatchWatermarkMs long").json(
            f"{self.checkpoint}/commits/{batch_id}"
        )
        return commit_df.dropna().first()[0]

    def _report(self, progress: dict) -> None:
        metrics_df = self.out.spark.range(1, numPartitions=1).select(
            lit(progress["batchId"]).cast("bigint").alias("batch_no"),
            lit(progress["eventTime"]["watermark"])
            .cast("timestamp")
            .alias("watermark"),
            lit(sum(op["numRowsTotal"] for op in progress["stateOperators"]))
            .cast("bigint")
            .alias("remembered"),
        )
        self.out.table(f"monitor/{self.name}_state").append(
            metrics_df, f"batch-{progress['batchId']}"
        )


def deduplicate_within_partitions(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Keep the first row per `key`, sorted by `order`, in each Arrow batch of a partition. Intended for narrow rows.

    Streaming deduplication has no map-side combine, so it would otherwise shuffle all of a hot key's rows to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([(column, "ascending") for column in order])
            yield sorted_batch.take(
                pc.index_in(sorted_batch[key].unique(), sorted_batch[key])
            )

    return rows.mapInArrow(deduplicate_batches, rows.schema.toNullable())
