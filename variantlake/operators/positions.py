"""Index the lake's calls by genomic position for region queries, and compute overlaps between their spans.

A call's *span* is its build, its chromosome without the `chr` prefix, and its inclusive start and end positions.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    shiftright,
    struct,
    substring_index,
    when,
    xxhash64,
)

from variantlake.functions.text import coalesce_false
from variantlake.functions.variants import patient_id, normalize_chromosome, sample_id
from variantlake.operators.frames import (
    PARTS_PER_TASK,
    get_rows_per_task,
    repartition_by_row_count,
    with_running_aggregates,
)
from variantlake.operators.intervals import (
    BLOCK_BITS,
    overlap_join,
    sum_overlap_weights,
    stage_spans,
)
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import stage
from variantlake.sources.tables import SCHEMAS

CONTIG_KEY = ["ncbi_build", "chromosome"]

_POSITION_TO_INTERVAL_COLUMNS = {"start_position": "start", "end_position": "end"}
_INTERVAL_TO_POSITION_COLUMNS = {
    interval_column: position_column
    for position_column, interval_column in _POSITION_TO_INTERVAL_COLUMNS.items()
}
_EXTENTS_SCHEMA = "file string, ncbi_build string, chromosome string, start_position bigint, end_position bigint"
_OVERLAP_COUNT_COLUMNS = [
    "overlapping_rows",
    "overlapping_spans",
    "overlapping_patients",
    "nearby_patients",
]
_SHORT_SPAN_THRESHOLD = 10_000
_MAX_POSITION = 2**63 - 1


def invalid_span_reason() -> Column:
    """Return the reason a call's span is invalid, or null if it is valid."""
    is_complete = (
        isnotnull(concat(*CONTIG_KEY))
        & isnotnull("start_position")
        & isnotnull("end_position")
    )
    return (
        when(~is_complete, "incomplete")
        .when(col("start_position") < 1, "start_below_one")
        .when(col("end_position") < col("start_position"), "end_before_start")
    )


def filter_calls_with_span(calls: DataFrame) -> DataFrame:
    """Return the calls that have a valid span, with normalized chromosome names."""
    return calls.where(isnull(invalid_span_reason())).withColumn(
        "chromosome", normalize_chromosome()
    )


def compute_call_counts(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count calls with a valid span by patient_id, and the rest by partner_id and reason, in a single pass."""
    has_valid_span = isnull("reason")
    patient = when(has_valid_span, patient_id())
    site = when(~has_valid_span, col("partner_id"))
    with_reason = calls.withColumn("reason", invalid_span_reason())
    counts = stage(
        with_reason.groupBy(
            patient.alias("patient_id"), site.alias("partner_id"), "reason"
        ).count()
    )
    return counts.where(has_valid_span).select("patient_id", "count"), counts.where(
        ~has_valid_span
    ).drop("patient_id")


class PositionIndex:
    """The `lake/calls_by_position` table, with per-file position ranges in `lake/position_extents` for data skipping.

    A region query reads only the files whose extent it overlaps, and Parquet statistics prune the scan further.
    """

    def __init__(self, out: Outputs):
        self.calls = out.table("lake/calls_by_position", SCHEMAS["variant_calls"])
        self.extents = out.table("lake/position_extents", _EXTENTS_SCHEMA)

    def replace(self, calls: DataFrame) -> DataFrame:
        """Overwrite the index with the calls that have a valid span, sorted by position, and return them as written."""
        # Sort long spans separately: among short calls, one long deletion would widen the file and page extents.
        sort_keys = (
            col("end_position") - col("start_position") > _SHORT_SPAN_THRESHOLD,
            *CONTIG_KEY,
            "start_position",
        )
        # Salt the range key with a row hash to spread a hotspot across several tasks.
        partitioned = filter_calls_with_span(calls).repartitionByRange(
            *sort_keys, xxhash64(*calls.columns)
        )
        written = self.calls.replace(partitioned.sortWithinPartitions(*sort_keys))
        by_file = written.groupBy(
            substring_index("_metadata.file_path", "/", -2).alias("file"), *CONTIG_KEY
        )
        extents = by_file.agg(F.min("start_position"), F.max("end_position"))
        self.extents.replace(extents.toDF(*self.extents.start.columns))
        return written

    def calls_in(self, build: str, chromosome: str, start: int, end: int) -> DataFrame:
        """Return all calls that overlap a region. The chromosome's `chr` prefix is optional."""
        overlaps = (
            (col("ncbi_build") == build)
            & (col("chromosome") == chromosome.removeprefix("chr"))
            & (col("start_position") <= end)
            & (col("end_position") >= start)
            & lit(start <= end)
        )
        paths = [
            f"{self.calls.path}/{row.file}"
            for row in self.extents.read().where(overlaps).collect()
        ]
        return (
            self.calls.spark.read.schema(self.calls.start.schema)
            .parquet(*paths)
            .where(overlaps)
        )

    def calls_in_regions(self, regions: DataFrame) -> DataFrame:
        """Join regions (ncbi_build, chromosome, start, end, ...), such as a gene panel, to their overlapping calls."""
        regions = regions.where(coalesce_false(col("start") <= col("end"))).withColumn(
            "chromosome", normalize_chromosome()
        )
        pairs = overlap_join(
            regions,
            self.calls.read().withColumnsRenamed(_POSITION_TO_INTERVAL_COLUMNS),
            CONTIG_KEY,
        )
        return pairs.withColumnsRenamed(
            {
                f"other_{interval_column}": position_column
                for interval_column, position_column in _INTERVAL_TO_POSITION_COLUMNS.items()
            }
        )


def count_span_overlaps(
    valid_calls: DataFrame, distance: int, patient_counts: DataFrame | None = None
) -> DataFrame:
    """For each distinct span, count its own rows, the overlapping rows, spans and patients, and nearby patients.

    Distinct patient counts are also computed as weighted sums. Each of a patient's calls has weight 1, and its
    link interval to the maximum end of that patient's earlier calls has weight -1. A span overlaps a link
    if and only if it overlaps the calls on both sides, so each patient is counted once.
    Pass `patient_counts` from `compute_call_counts` to avoid an extra pass over the calls.
    """
    start = col("start")
    end = col("end")
    count = col("row_count")
    calls = valid_calls.withColumnsRenamed(_POSITION_TO_INTERVAL_COLUMNS).select(
        *CONTIG_KEY, "start", "end", patient_id()
    )
    if patient_counts is None:
        patient_counts = stage(calls.groupBy("patient_id").count())
    spans = calls.groupBy(*CONTIG_KEY, "start", "end").agg(
        F.count("*").alias("row_count")
    )
    observation = Observation()
    spans = stage_spans(
        spans.observe(
            observation,
            F.max(end - start).alias("longest"),
            F.sum(count).alias("calls"),
        )
    )
    max_span_length = observation.get["longest"] or 0
    links = _build_patient_link_intervals(
        calls, observation.get["calls"] or 0, patient_counts
    )
    # Prune links between calls so far apart that no span can be near both. This removes most links.
    links = links.where(greatest(start - end, lit(0)) - 2 * distance <= max_span_length)
    links = stage(
        links.groupBy(*CONTIG_KEY, "start", "end").agg(F.count("*").alias("row_count"))
    )

    def build_interval(margin: int, **weights: Column | int) -> Column:
        bounds = (start - margin).alias("start"), (
            least(end, lit(_MAX_POSITION - margin)) + margin
        ).alias("end")
        return struct(
            *bounds,
            *(
                lit(weights.get(name, 0)).cast("bigint").alias(name)
                for name in _OVERLAP_COUNT_COLUMNS
            ),
        )

    span_intervals = [
        build_interval(
            0, overlapping_rows=count, overlapping_spans=1, overlapping_patients=count
        ),
        build_interval(distance, nearby_patients=count),
    ]
    link_intervals = array(
        build_interval(0, overlapping_patients=-count),
        build_interval(distance, nearby_patients=-count),
    )
    weighted_links = links.select(*CONTIG_KEY, inline(link_intervals))
    return sum_overlap_weights(
        spans, span_intervals, weighted_links, CONTIG_KEY, max_span_length
    ).withColumnsRenamed(_INTERVAL_TO_POSITION_COLUMNS)


def _build_patient_link_intervals(
    calls: DataFrame, n_calls: int, patient_counts: DataFrame
) -> DataFrame:
    """Build intervals from each call's start to the maximum end of its patient's earlier calls, capped at its own end.

    A patient's first call on a chromosome has no link. Duplicate calls and calls without a patient are
    cancelled out by their links. To handle skew, only patients with very many calls are split into blocks.
    """
    partition_keys = ["patient_id", *CONTIG_KEY]
    sort_keys = ["start", "end"]
    is_skewed = isnotnull("patient_id") & (
        col("count") > get_rows_per_task(calls.sparkSession) / PARTS_PER_TASK
    )
    skewed_patients = broadcast(patient_counts.where(is_skewed).select("patient_id"))
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    regular_calls = repartition_by_row_count(
        calls.join(skewed_patients, "patient_id", "left_anti"), n_calls, "patient_id"
    )
    regular_calls = regular_calls.withColumn(
        "reach", F.max("end").over(preceding_window)
    )
    skewed_calls = stage(calls.join(skewed_patients, "patient_id", "left_semi"))
    block = shiftright("start", BLOCK_BITS)
    skewed_with_max_end = with_running_aggregates(
        skewed_calls, partition_keys, sort_keys, block, F.max, greatest, reach="end"
    )
    preceding_max_end = when(isnull("patient_id"), col("end")).otherwise(col("reach"))
    linked_calls = regular_calls.unionByName(skewed_with_max_end).where(
        isnotnull(preceding_max_end)
    )
    return linked_calls.select(
        *CONTIG_KEY, "start", least(preceding_max_end, "end").alias("end")
    )


def find_overlapping_calls(valid_calls: DataFrame) -> DataFrame:
    """Return each span that overlaps others in the same tumor sample, with the overlap count and combined extent."""
    spans = stage(
        valid_calls.select(sample_id(), *CONTIG_KEY, *_POSITION_TO_INTERVAL_COLUMNS)
        .withColumnsRenamed(_POSITION_TO_INTERVAL_COLUMNS)
        .distinct()
    )
    pairs = overlap_join(spans, spans, ["sample_id", *CONTIG_KEY]).where(
        "start != other_start OR end != other_end"
    )
    overlaps = pairs.groupBy(*spans.columns).agg(
        F.count("*").alias("other_spans"),
        F.min(least("start", "other_start")).alias("extent_start"),
        F.max(greatest("end", "other_end")).alias("extent_end"),
    )
    return overlaps.withColumnsRenamed(_INTERVAL_TO_POSITION_COLUMNS)
