"""Tests that duplicate counts are exact while only a few full rows are shuffled."""

import pytest
from pyspark.sql.functions import xxhash64

from tests.builders import make_variant_call
from tests.support import assert_same_rows, stages_run, collect_tuples, write_tables
from variantlake.operators.cohort import check_consistency
from variantlake.operators.lookups import LOOKUP_BYTES_SETTING
from variantlake.plans import cohort, cohort_sql
from variantlake.sources.tables import read_table


def test_consistency_check_shuffles_less_than_distinct(spark, tmp_path):
    rows = [
        make_variant_call(
            f"p{n % 97}_T", n * n, hgvsp_short=f"p.A{n * 7919}T", t_alt_count=n % 89
        )
        for n in range(20_000)
    ]
    calls_df = read_table(
        spark,
        write_tables(tmp_path, variant_calls=rows + rows[:100]).folder,
        "variant_calls",
    )
    with stages_run(spark) as distinct_stages:
        assert calls_df.distinct().count() == 20_000
    with stages_run(spark) as check_stages:
        assert [row[:4] for row in collect_tuples(check_consistency(calls_df))] == [
            ("a", "file-1", 20_100, 100)
        ]
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in check_stages)
        < sum(stage.shuffleWriteBytes() for stage in distinct_stages) / 2
    )


def test_duplicate_count_ignores_hash_collisions_and_is_null_safe(spark, tmp_path):
    colliding_rows = [
        make_variant_call("p_T", 1, t_ref_count=None, t_alt_count=5),
        make_variant_call("p_T", 1, t_ref_count=5, t_alt_count=None),
    ]
    rows = [
        *colliding_rows,
        *[make_variant_call("p_T", 0, maf_id=None)] * 3,
        make_variant_call("p_T", 0),
        {},
        {},
    ]
    calls_df = read_table(
        spark, write_tables(tmp_path, variant_calls=rows).folder, "variant_calls"
    )
    assert (
        calls_df.where("start_position = 1")
        .select(xxhash64(*calls_df.columns))
        .distinct()
        .count()
        == 1
    )
    expected = [
        ("a", "file-1", 3, 0, 0, 1),
        ("a", None, 3, 2, 0, 3),
        (None, None, 2, 1, 2, 0),
    ]
    assert_same_rows(
        collect_tuples(check_consistency(calls_df)),
        [(*row, 0, 0, 0, 0) for row in expected],
    )


@pytest.mark.parametrize("lookup_bytes", [1, 1 << 20], ids=["overfull", "roomy"])
def test_duplicate_count_is_independent_of_lookup_size_limit(
    spark, tmp_path, lookup_bytes
):
    rows = [make_variant_call("p_T", n, maf_id=f"file-{n % 7}") for n in range(3000)]
    tables = write_tables(tmp_path, variant_calls=rows + rows[::3] + rows[:1] * 1000)
    session = spark.newSession()
    session.conf.set(LOOKUP_BYTES_SETTING, lookup_bytes)
    result_df = cohort.variant_consistency_checks(session, tables.folder)
    assert_same_rows(
        collect_tuples(result_df),
        collect_tuples(tables.sql(cohort_sql.VARIANT_CONSISTENCY_CHECKS)),
    )
