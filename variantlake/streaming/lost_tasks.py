"""Report each task that never arrived within its TTL once, using event-time timeouts.

If a task's first delivery has expired, so have all later ones. Each task's state uses two timeouts. The first
fires when the watermark passes that delivery, so no earlier one can arrive, and reports the task as lost.
The second evicts the state. Until then, redeliveries are neither reported again nor mistaken for a lost task.
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    greatest,
    instr,
    substr,
    substring_index,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from variantlake.operators.messages import is_expired
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job, stage
from variantlake.sources.tables import DataDir, read_stream
from variantlake.streaming.state import StatefulStream, deduplicate_within_partitions

_DELIVERY_FIELDS = {
    "received": "bigint",
    "delivery_id": "bigint",
    "sender": "string",
    "expired": "boolean",
}
_STATE_FIELDS = _DELIVERY_FIELDS | {"is_settled": "boolean"}
_OUTPUT_FIELDS = {"sending": "string"} | _DELIVERY_FIELDS
_LOST_TASKS_SCHEMA = "task_id string, sent_at timestamp, sender string, delivery_id bigint, received_at timestamp"


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(map(" ".join, columns.items()))


def _update_task_state(
    memory_ms: int, key: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    *first_delivery, is_final = state.getOption or (False,)
    for delivery in (
        list(row)
        for pdf in deliveries
        for row in zip(*(pdf[name].tolist() for name in _DELIVERY_FIELDS))
    ):
        first_delivery = (
            first_delivery if is_final else min(first_delivery or delivery, delivery)
        )
    first_ms = first_delivery[0] // 1000 + 1
    watermark_ms = state.getCurrentWatermarkMs()
    if first_ms <= watermark_ms and first_delivery[-1] and not is_final:
        yield pd.DataFrame([[*key, *first_delivery]], columns=list(_OUTPUT_FIELDS))
    if first_ms + memory_ms <= watermark_ms:
        state.remove()
    else:
        state.update((*first_delivery, first_ms <= watermark_ms))
        state.setTimeoutTimestamp(
            first_ms
            if first_ms > watermark_ms and first_delivery[-1]
            else first_ms + memory_ms
        )


def _format_lost_tasks(lost_tasks: DataFrame) -> DataFrame:
    return lost_tasks.select(
        substr("sending", instr("sending", " ") + 1).alias("task_id"),
        timestamp_micros(substring_index("sending", " ", 1).cast("bigint")).alias(
            "sent_at"
        ),
        "sender",
        "delivery_id",
        timestamp_micros("received").alias("received_at"),
    )


@job
def lost_task_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    memory_seconds: int = 7 * 86_400,
    lateness_seconds: int = 60,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Report tasks whose first delivery had already expired, once per task ID and send time, regardless of body.

    A task is appended to `monitor/lost_tasks` once event time is `lateness_seconds` past that delivery. State
    is retained for `memory_seconds` from the delivery, after which a redelivery counts as a new task. Returns
    the lost tasks with their first deliveries, including those whose timeout has not fired yet.
    """
    out = Outputs(spark, out_dir)
    lost_tasks_table = out.table("monitor/lost_tasks", _LOST_TASKS_SCHEMA)
    stream = StatefulStream(out, "lost_tasks")
    deliveries = read_stream(spark, data_dir, "broker_tasks", parsing=False).select(
        concat_ws(" ", unix_micros("sent_at"), "task_id").alias("sending"),
        unix_micros("received_at").alias("received"),
        "delivery_id",
        "sender",
        is_expired().alias("expired"),
    )
    first_deliveries = deduplicate_within_partitions(
        deliveries, "sending", "received", "delivery_id"
    )

    def build_query(min_event_time: Column) -> DataFrame:
        events = first_deliveries.withColumn(
            "clock", greatest(timestamp_micros("received"), min_event_time)
        )
        by_task = events.withWatermark(
            "clock", f"{lateness_seconds}.001 seconds"
        ).groupBy("sending")
        update_state = partial(_update_task_state, 1000 * memory_seconds)
        schemas = map(_schema, (_OUTPUT_FIELDS, _STATE_FIELDS))
        return _format_lost_tasks(
            by_task.applyInPandasWithState(
                update_state, *schemas, "append", GroupStateTimeout.EventTimeTimeout
            )
        )

    stream.drain_timed(build_query, lost_tasks_table.append, poll_seconds)
    if (state := stream.state()) is None:
        return lost_tasks_table.read()
    pending_tasks = state.select("key.sending", "value.groupState.*").where(
        "expired AND NOT is_settled"
    )
    return lost_tasks_table.read().union(stage(_format_lost_tasks(pending_tasks)))
