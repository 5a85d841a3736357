"""Monitor tasks that are delivered after their TTL has expired."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from variantlake.operators.messages import delivery_delay_micros, is_expired
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job
from variantlake.sources.tables import DataDir, read_stream
from variantlake.streaming.runner import drain

_TASK_HOUR_KEY = ["sender", "hour_start", "task_id"]
_COUNTS_SCHEMA = "sender string, hour_start timestamp, task_id string, deliveries bigint, expired bigint, max_delay_us bigint"


def _merged(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_TASK_HOUR_KEY).agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("expired").alias("expired"),
        F.max("max_delay_us").alias("max_delay_us"),
    )


def _count_deliveries(tasks: DataFrame) -> DataFrame:
    sent_seconds = unix_seconds("sent_at")
    deliveries = tasks.select(
        "sender",
        timestamp_seconds(sent_seconds - pmod(sent_seconds, 3600)).alias("hour_start"),
        "task_id",
        lit(1).alias("deliveries"),
        is_expired().cast("int").alias("expired"),
        delivery_delay_micros().alias("max_delay_us"),
    )
    return _merged(deliveries)


@job
def task_expiry_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count expired deliveries and lost tasks (all deliveries expired) per sender and hour sent.

    Each batch appends partial counts per task to `monitor/task_deliveries`. The counts are additive, so a
    delivery that arrives days late is still attributed to the correct hour.
    """
    out = Outputs(spark, out_dir)
    counts_table = out.table("monitor/task_deliveries", _COUNTS_SCHEMA)
    tasks = read_stream(spark, data_dir, "broker_tasks", files_per_batch).drop("body")
    drain(
        tasks,
        out,
        "expiry",
        lambda batch_df, batch: counts_table.append(_count_deliveries(batch_df), batch),
    )
    return (
        _merged(counts_table.read())
        .groupBy("sender", "hour_start")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("expired").alias("expired"),
            count("*").alias("tasks"),
            count_if(col("expired") == col("deliveries")).alias("lost_tasks"),
            F.max("max_delay_us").alias("max_delay_us"),
        )
    )
