"""Test interval overlaps in dense genomic regions with deletions of varying length, and region query file pruning."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.builders import make_variant_call
from tests.support import (
    assert_same_rows,
    stages_run,
    collect_tuples,
    write_tables,
    read_output_table,
)
from variantlake.operators.positions import PositionIndex, count_span_overlaps
from variantlake.plans import positions, positions_sql
from variantlake.sources.outputs import Outputs
from variantlake.sources.tables import read_table

BIN_BOUNDARY = 1 << 20


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    rng, calls = random.Random(1), []
    for _ in range(1500):
        start = rng.choice([1, BIN_BOUNDARY - 1500, 5 * BIN_BOUNDARY]) + rng.randrange(
            3000
        )
        length = rng.choice([0, 0, 0, 1, 100, 101, int(2 ** rng.uniform(0, 24))])
        sample = f"p{rng.randrange(25)}_T{rng.randrange(2)}"
        contig = rng.choice(["1", "chr1", "chrchr1"])
        calls.append(
            make_variant_call(
                sample, start, end_position=start + length, chromosome=contig
            )
        )
    calls += [
        *calls[:50],
        make_variant_call("p1_T0", 7, ncbi_build="GRCh37"),
        make_variant_call("p2_T0", 2**63 - 1),
    ]
    calls += [
        make_variant_call("p2_T0", 1, end_position=2**63 - 1),
        make_variant_call("p1_T0", 0),
        make_variant_call("p1_T0", 9, end_position=8),
    ]
    calls += [
        make_variant_call("p1_T0", None),
        make_variant_call("p1_T0", 5, chromosome=None),
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), variant_calls=calls)


def find_overlapping_spans(tables, start, end):
    chr1_calls = (
        row
        for row in tables.variant_calls
        if row.ncbi_build == "GRCh38" and row.chromosome in ("1", "chr1")
    )
    spans = (
        (row.start_position, row.end_position)
        for row in chr1_calls
        if row.start_position
    )
    return [span for span in spans if max(start, span[0]) <= min(end, span[1])]


def test_overlap_counts_match_pairwise_reference(spark, crowded, tmp_path):
    result_df = positions.variant_overlaps(spark, crowded.folder, tmp_path)
    assert_same_rows(
        collect_tuples(result_df),
        collect_tuples(crowded.sql(positions_sql.SPAN_OVERLAPS)),
    )
    expected_unplaced = [
        ("a", "incomplete", 2),
        ("a", "start_below_one", 1),
        ("a", "end_before_start", 1),
    ]
    assert_same_rows(
        read_output_table(spark, tmp_path, "lake/unplaced_calls"), expected_unplaced
    )


def test_overlap_counts_match_reference_with_skewed_and_null_patients(spark, tmp_path):
    rng = random.Random(2)
    calls = []
    session = spark.newSession()
    for _ in range(900):
        start = rng.choice(
            [1, BIN_BOUNDARY - 2000, 3 * BIN_BOUNDARY - 50]
        ) + rng.randrange(4000)
        sample = rng.choice(["big_T", "big_T", None, f"p{rng.randrange(60)}_T"])
        length = rng.choice([0, 0, 0, 1, 3, rng.choice([2, 30, 255])])
        calls.append(
            make_variant_call("p_T", start, end_position=start + length)
            | {"tumor_sample_barcode": sample}
        )
    tables = write_tables(tmp_path, variant_calls=calls + calls[:40])
    session.conf.set("spark.variantlake.taskRows", 400)
    result_df = count_span_overlaps(
        read_table(session, tables.folder, "variant_calls"), 100
    )
    assert_same_rows(
        collect_tuples(result_df),
        collect_tuples(tables.sql(positions_sql.SPAN_OVERLAPS)),
    )


def test_isolated_calls_are_shuffled_three_times_and_staged_twice(spark):
    calls_df = spark.range(50_000).selectExpr(
        "'b' AS ncbi_build",
        "'1' AS chromosome",
        "1 + 1000 * id AS start_position",
        "1 + 1000 * id AS end_position",
        "concat(id % 100, '_T') AS tumor_sample_barcode",
    )
    with stages_run(spark) as stages:
        assert (
            count_span_overlaps(calls_df, 100).where("nearby_patients = 1").count()
            == 50_000
        )
    assert (
        50_000
        < sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)
        < 5.5 * 50_000
    )


def test_variant_overlaps_reads_fewer_than_eleven_rows_per_call(spark, tmp_path):
    calls = [
        make_variant_call(f"p{n % 50}_T" if n % 5 else "big_T", 1 + 1000 * n)
        for n in range(5000)
    ]
    calls += [
        make_variant_call("p1_T", 1 + 1000 * n, end_position=9 + 1000 * n)
        for n in range(50)
    ]
    tables = write_tables(tmp_path, variant_calls=calls)
    session = spark.newSession()
    session.conf.set("spark.variantlake.taskRows", 4000)
    with stages_run(session) as stages:
        assert len(
            collect_tuples(positions.variant_overlaps(session, tables.folder))
        ) == len(calls)
    assert len(calls) < sum(stage.inputRecords() for stage in stages) < 11 * len(calls)


def test_unplaced_call_counts_include_duplicates_and_null_site_or_patient(
    spark, tmp_path
):
    null_ids = {"partner_id": None, "tumor_sample_barcode": None}
    calls = [
        make_variant_call("p_T", 0),
        make_variant_call("q_T", 0),
        make_variant_call("p_T", None) | null_ids,
        make_variant_call("p_T", 5),
        make_variant_call("p_T", 5) | null_ids,
    ]
    result_df = positions.variant_overlaps(
        spark, write_tables(tmp_path, variant_calls=calls * 2).folder, tmp_path
    )
    assert [row[2:] for row in collect_tuples(result_df)] == [(5, 5, 4, 4, 1, 1, 1)]
    expected_unplaced = [("a", "start_below_one", 4), (None, "incomplete", 2)]
    assert_same_rows(
        read_output_table(spark, tmp_path, "lake/unplaced_calls"), expected_unplaced
    )


def test_overlapping_calls_match_pairwise_reference(spark, crowded):
    result_df = positions.colliding_calls(spark, crowded.folder)
    assert_same_rows(
        collect_tuples(result_df),
        collect_tuples(crowded.sql(positions_sql.COLLIDING_CALLS)),
    )


def test_counts_many_mutually_overlapping_spans_without_pairwise_join(spark):
    calls_df = spark.range(60_000).selectExpr(
        "'b' AS ncbi_build",
        "'1' AS chromosome",
        "1 + id AS start_position",
        "900000 - id AS end_position",
        "concat(id % 20000, '_T') AS tumor_sample_barcode",
    )
    counts_df = count_span_overlaps(calls_df, 100).drop(
        "start_position", "end_position"
    )
    assert collect_tuples(counts_df.groupBy(*counts_df.columns).count()) == [
        ("b", "1", 1, 60_000, 60_000, 20_000, 20_000, 60_000)
    ]


def test_single_and_bulk_region_queries_return_overlapping_calls(
    spark, crowded, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 30)
    index = PositionIndex(Outputs(session, tmp_path))
    n_files = len(
        index.replace(read_table(session, crowded.folder, "variant_calls")).inputFiles()
    )
    regions = [
        (BIN_BOUNDARY, BIN_BOUNDARY),
        (3 * BIN_BOUNDARY, 3 * BIN_BOUNDARY + 70),
        (10, 90),
        (-5, 0),
        (50, 40),
    ]
    expected = []
    for region in regions:
        result_df = positions.region_calls(
            session, str(tmp_path), "GRCh38", "chr1", *region
        )
        assert_same_rows(
            collect_tuples(result_df.select("start_position", "end_position")),
            find_overlapping_spans(crowded, *region),
        )
        assert len(result_df.inputFiles()) <= n_files / 4
    for region in [*regions, (1, 2**40)]:
        expected += [
            (*region, *span) for span in find_overlapping_spans(crowded, *region)
        ]
    regions_df = session.createDataFrame([*regions, (1, 2**40)], "start long, end long")
    result_df = index.calls_in_regions(
        regions_df.withColumns({"ncbi_build": lit("GRCh38"), "chromosome": lit("chr1")})
    )
    assert_same_rows(
        collect_tuples(
            result_df.select("start", "end", "start_position", "end_position")
        ),
        expected,
    )
