"""Skew tests for merging and summarising current calls: no task may hold all rows of an ultra-mutated sample."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_variant_call
from tests.support import assert_same_rows, collect_tuples, write_tables
from variantlake.operators import current_calls
from variantlake.plans import lake, lake_sql


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    calls = [make_variant_call("big_T", 1 + i % 3000) for i in range(4000)] + [
        make_variant_call("big_T", None)
    ] * 3
    calls += [make_variant_call(f"p{i % 40}_T", 1 + i % 90) for i in range(400)]
    return write_tables(tmp_path_factory.mktemp("lopsided"), variant_calls=calls)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_upsert_does_not_sort_calls(
    spark, lopsided, tmp_path, monkeypatch, broadcast_bytes
):
    session = spark.newSession()
    write_parquet = DataFrameWriter.parquet
    plans = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def capture_plan_and_write(writer, path, **options):
        if "/current_calls/rows/" in path:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(
        current_calls, "BROADCAST_BYTES", broadcast_bytes, raising=False
    )
    result_df = lake.lake_sample_upsert(session, lopsided.folder, tmp_path)
    assert_same_rows(
        collect_tuples(result_df),
        collect_tuples(lopsided.sql(lake_sql.CURRENT_CALLS_BY_SAMPLE)),
    )
    assert plans and not any("Sort" in plan for plan in plans)


def test_large_sample_is_counted_across_multiple_partitions(
    spark, lopsided, tmp_path, monkeypatch
):
    session = spark.newSession()
    repartition = current_calls._in_parts
    partitioned_dfs = []
    session.conf.set("spark.variantlake.taskRows", 200)
    monkeypatch.setattr(
        current_calls,
        "_in_parts",
        lambda *dfs: partitioned_dfs.append(repartition(*dfs)) or partitioned_dfs[-1],
    )
    result_df = lake.lake_sample_upsert(session, lopsided.folder, tmp_path)
    assert_same_rows(
        collect_tuples(result_df),
        collect_tuples(lopsided.sql(lake_sql.CURRENT_CALLS_BY_SAMPLE)),
    )
    assert (
        max(
            count
            for _, count in collect_tuples(
                partitioned_dfs[0].groupBy(spark_partition_id()).count()
            )
        )
        <= 500
    )
