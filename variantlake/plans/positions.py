"""Warehouse jobs that query the lake by genomic position."""

from pyspark.sql import DataFrame, SparkSession

from variantlake.operators import positions
from variantlake.operators.positions import PositionIndex
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job
from variantlake.sources.tables import DataDir, read_table


@job
def variant_overlaps(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    distance: int = 100,
) -> DataFrame:
    """Index the lake by position, and compute overlap and proximity counts for each variant span.

    Writes `lake/calls_by_position` for `region_calls`, and counts of rows without a valid span, by site and
    reason, to `lake/unplaced_calls`. Two spans are nearby if neither starts more than `distance` bases after
    the other ends. Deletions count over their full span, regardless of length.
    """
    out = Outputs(spark, out_dir)
    calls = read_table(spark, data_dir, "variant_calls")
    patient_counts, invalid_span_counts = positions.compute_call_counts(calls)
    overlaps, *_ = run_concurrently(
        spark,
        lambda: positions.count_span_overlaps(
            positions.filter_calls_with_span(calls), distance, patient_counts
        ),
        lambda: PositionIndex(out).replace(calls),
        lambda: out.table("lake/unplaced_calls").replace(invalid_span_counts),
    )
    return overlaps


@job
def region_calls(
    spark: SparkSession,
    data_dir: str,
    build: str,
    chromosome: str,
    start: int,
    end: int,
) -> DataFrame:
    """Return the calls that overlap a region, skipping files that can't contain a match.

    `data_dir` is the output folder of `variant_overlaps`. Both `start` and `end` are inclusive.
    """
    return PositionIndex(Outputs(spark, data_dir)).calls_in(
        build, chromosome, start, end
    )


@job
def colliding_calls(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find overlapping calls within the same tumor, such as a substitution inside a deletion.

    These usually represent one complex event split across several calls, which would be double-counted.
    """
    return positions.find_overlapping_calls(
        positions.filter_calls_with_span(read_table(spark, data_dir, "variant_calls"))
    )
