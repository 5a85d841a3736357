"""Check that clinical data for a mutation file's patients arrives at about the same time as the file."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from variantlake.functions.fhir import patient_identifiers
from variantlake.functions.text import coalesce_zero
from variantlake.operators.frames import last_per_key
from variantlake.operators.messages import explode_task_items
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job
from variantlake.sources.tables import DataDir, read_stream
from variantlake.streaming.runner import drain

# How long before or after a file a bundle may arrive, in microseconds.
_MATCH_WINDOW_MICROS = 3600 * 1_000_000
_MENTION_KEY = ["delivery_id", "item_no", "patient_id", "maf_id"]
_MENTIONS_SCHEMA = (
    "delivery_id bigint, item_no int, patient_id string, maf_id string, at bigint"
)
_MATCH_RESULTS_SCHEMA = """
    delivery_id bigint, item_no int, patient_id string, maf_id string, bundle_count bigint,
    first_bundle_at timestamp, status string"""


def _extract_patient_mentions(tasks: DataFrame) -> DataFrame:
    """Return one row per task item and referenced patient. `maf_id` is null for bundles."""
    bundle_patient_ids = when(
        col("is_transaction"), patient_identifiers(col("entries"))
    )
    file_patient_ids = map_keys(
        map_filter("meta.patient_to_sample", lambda _, samples: isnotnull(samples))
    )
    return explode_task_items(tasks, ["identifiers"]).select(
        "delivery_id",
        "item_no",
        explode(array_distinct(coalesce(file_patient_ids, bundle_patient_ids))).alias(
            "patient_id"
        ),
        "meta.maf_id",
        unix_micros("received_at").alias("at"),
    )


def _count_bundles_in_window(files: DataFrame, bundles: DataFrame) -> DataFrame:
    """Count the bundles within the match window of each file and patient, without a range join.

    Time is bucketed by `_MATCH_WINDOW_MICROS`. A file's window covers the end of the previous bucket,
    all of its own, and the start of the next. Each part is computed as a running count within one bucket.
    """
    event_time = col("at")
    bucket_start = event_time - pmod(event_time, _MATCH_WINDOW_MICROS)

    def build_window_key(start: Column, direction: int, bound: Column) -> Column:
        return struct(
            start.alias("slot"),
            lit(direction).alias("direction"),
            (bound * direction).alias("bound"),
        )

    window_keys = [
        build_window_key(
            bucket_start - _MATCH_WINDOW_MICROS, -1, event_time - _MATCH_WINDOW_MICROS
        ),
        build_window_key(bucket_start, 1, bucket_start + _MATCH_WINDOW_MICROS),
        build_window_key(
            bucket_start + _MATCH_WINDOW_MICROS, 1, event_time + _MATCH_WINDOW_MICROS
        ),
    ]
    file_ranges = files.select("*", inline(array(*window_keys)))
    bundle_arrivals = (
        bundles.groupBy("patient_id", "at")
        .agg(count("*").alias("bundles"))
        .select(
            "*",
            event_time.alias("bundle_at"),
            inline(
                array(
                    build_window_key(bucket_start, -1, event_time),
                    build_window_key(bucket_start, 1, event_time),
                )
            ),
        )
    )
    running_window = Window.partitionBy("patient_id", "slot", "direction").orderBy(
        "bound"
    )
    bundle_counts = (
        file_ranges.unionByName(bundle_arrivals, allowMissingColumns=True)
        .withColumns(
            {
                "count": F.sum("bundles").over(running_window),
                "first": F.min("bundle_at").over(running_window),
            }
        )
        .where(isnotnull("maf_id"))
        .groupBy(*_MENTION_KEY, "at")
        .agg(
            coalesce_zero(F.sum("count")).alias("bundle_count"),
            F.min("first").alias("first"),
        )
    )
    status = (
        when(isnull("first"), "missing")
        .when(col("first") > event_time, "late")
        .otherwise("on_time")
    )
    return bundle_counts.select(
        *_MENTION_KEY,
        "bundle_count",
        timestamp_micros("first").alias("first_bundle_at"),
        status.alias("status"),
    )


@job
def clinical_arrival_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Report, per delivered file and patient, whether a clinical bundle arrived within an hour of the file.

    Each batch evaluates the files within the match window of its time range and appends the results to
    `monitor/arrivals`. Late data therefore corrects earlier results, and only the relevant time range of
    `monitor/mentions` is read. Returns the latest results for each file.
    """
    out = Outputs(spark, out_dir)
    results_table = out.table("monitor/arrivals", _MATCH_RESULTS_SCHEMA)
    mentions_table = out.table("monitor/mentions", _MENTIONS_SCHEMA)
    is_file = isnotnull("maf_id")

    def process_batch(tasks: DataFrame, batch: str) -> None:
        min_time, max_time = (
            mentions_table.append(_extract_patient_mentions(tasks), batch)
            .agg(F.min("at"), F.max("at"))
            .first()
        )
        if min_time is not None:
            files, bundles = (
                mentions_table.read().where(
                    kind_filter
                    & col("at").between(min_time - margin, max_time + margin)
                )
                for kind_filter, margin in (
                    (is_file, _MATCH_WINDOW_MICROS),
                    (~is_file, 2 * _MATCH_WINDOW_MICROS),
                )
            )
            results_table.append(_count_bundles_in_window(files, bundles), batch)

    drain(
        read_stream(spark, data_dir, "broker_tasks", files_per_batch),
        out,
        "arrival",
        process_batch,
    )
    # Corrections can only add bundles, so the highest count is the latest result.
    return last_per_key(results_table.read(), _MENTION_KEY, ["bundle_count"])
