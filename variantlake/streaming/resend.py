"""Alert senders to data that must be resent because it arrived only in expired tasks.

A *subject* is a file or a patient's chart. A *session* is a sequence of deliveries of one subject with no
long gap. It is implemented as a session window, whose state is three numbers regardless of delivery count.
Spark closes the window when the watermark passes it, even if the subject is never delivered again.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    session_window,
    timestamp_micros,
    unix_micros,
)

from variantlake.functions.text import collect_sorted_set
from variantlake.operators.messages import is_expired, extract_task_subjects
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job, stage_with_metrics
from variantlake.sources.tables import DataDir, read_stream
from variantlake.streaming.state import StatefulStream

_SUBJECT_KEY = ["kind", "subject"]
_SESSION_COLUMNS = [*_SUBJECT_KEY, "first", "last", "timely"]
_EXPIRED_DELIVERIES_SCHEMA = "kind string, subject string, clock timestamp, received_at timestamp, task_id string, sender string"
_ALERTS_SCHEMA = """
    kind string, subject string, first_received_at timestamp, last_received_at timestamp, deliveries bigint,
    task_ids array<string>, senders array<string>"""


def _sessionise_deliveries(
    deliveries: DataFrame, wait_seconds: int, lateness_seconds: int
) -> DataFrame:
    # Add a millisecond so a delivery exactly at the lateness threshold is not treated as late.
    watermarked = deliveries.withWatermark("clock", f"{lateness_seconds}.001 seconds")
    sessions = watermarked.groupBy(
        *_SUBJECT_KEY, session_window("clock", f"{wait_seconds} seconds")
    )
    time_bounds = (agg_func(unix_micros("clock")) for agg_func in (F.min, F.max))
    return (
        sessions.agg(*time_bounds, count_if(~is_expired()))
        .drop("session_window")
        .toDF(*_SESSION_COLUMNS)
    )


def _build_alerts(
    sessions: DataFrame, expired_deliveries: DataFrame, wait_seconds: int
) -> DataFrame:
    """Build one alert per session with no on-time delivery, enriched with details of its expired deliveries.

    The range join uses time buckets of `wait_seconds`. Each bucket overlaps at most one session per subject.
    """
    expired_sessions = sessions.where(col("timely") == 0).select(*_SESSION_COLUMNS)
    expired_sessions, time_range = stage_with_metrics(
        expired_sessions, first=F.min("first"), last=F.max("last")
    )
    event_micros = unix_micros("clock")

    def to_bucket(micros: Column) -> Column:
        return call_function("div", micros, lit(wait_seconds * 1_000_000))

    session_buckets = expired_sessions.withColumn(
        "slot", explode(sequence(to_bucket(col("first")), to_bucket(col("last"))))
    )
    time_bounds = (
        timestamp_micros(lit(time_range[bound]).cast("bigint"))
        for bound in ("first", "last")
    )
    candidates = expired_deliveries.where(
        col("clock").between(*time_bounds)
    ).withColumn("slot", to_bucket(event_micros))
    deliveries = candidates.join(session_buckets, [*_SUBJECT_KEY, "slot"]).where(
        event_micros.between(col("first"), col("last"))
    )
    alerts = deliveries.groupBy(*_SUBJECT_KEY, "first").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        count("*").alias("deliveries"),
        collect_sorted_set("task_id").alias("task_ids"),
        collect_sorted_set("sender").alias("senders"),
    )
    return alerts.drop("first")


@job
def resend_alert_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    wait_seconds: int = 3600,
    lateness_seconds: int = 60,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Emit one alert per file or chart session whose deliveries all expired. `wait_seconds` is the session gap.

    An alert is appended to `monitor/resend_alerts` when its session closes, and the state is then evicted.
    Deliveries may arrive up to `lateness_seconds` out of order. Later ones are clamped to the stream's
    current event time. Returns the alerts with their tasks and senders, including pending alerts for open
    sessions, which a later delivery may still cancel.
    """
    out = Outputs(spark, out_dir)
    alerts_table = out.table("monitor/resend_alerts", _ALERTS_SCHEMA)
    expired_table = out.table("monitor/expired_subjects", _EXPIRED_DELIVERIES_SCHEMA)
    tasks = read_stream(spark, data_dir, "broker_tasks")
    stream = StatefulStream(out, "resend")

    def build_query(min_event_time: Column) -> DataFrame:
        events = tasks.withColumn("clock", greatest("received_at", min_event_time))
        expired_deliveries = extract_task_subjects(events.where(is_expired())).select(
            *expired_table.start.columns
        )
        expired_sessions = _sessionise_deliveries(
            extract_task_subjects(events), wait_seconds, lateness_seconds
        ).where(col("timely") == 0)
        return expired_sessions.unionByName(
            expired_deliveries, allowMissingColumns=True
        )

    def write_alerts(batch_df: DataFrame, batch: str) -> None:
        expired_table.append(
            batch_df.where(isnotnull("task_id")).select(*expired_table.start.columns),
            batch,
        )
        alerts_table.append(
            _build_alerts(batch_df, expired_table.read(), wait_seconds), batch
        )

    stream.drain_timed(build_query, write_alerts, poll_seconds)
    if (state := stream.state()) is None:
        return alerts_table.read()
    open_sessions = (
        state.select("value.*").drop("session_window").toDF(*_SESSION_COLUMNS)
    )
    return alerts_table.read().union(
        _build_alerts(open_sessions, expired_table.read(), wait_seconds)
    )
