"""Warehouse jobs that build and maintain the lake's columnar tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from variantlake.operators import lake
from variantlake.operators.clinical import build_patient_profiles
from variantlake.operators.current_calls import CurrentCalls
from variantlake.operators.raw_zone import (
    FILE_KEY,
    filter_maf_objects,
    read_stored_files,
    find_unreadable_files,
)
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job, stage, stage_with_metrics
from variantlake.sources.tables import APPEND_TABLE_PATHS, DataDir, read_table

_QUARANTINE_TABLE = "quarantine/files"


def _read_calls(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "variant_calls")


@job
def lake_variants_replay(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed variants table using only the raw zone.

    Overwrites `lake/variants`, partitioned by `site`, and lists unreadable files in `quarantine/files`.
    """
    out = Outputs(spark, out_dir)
    objects = read_table(spark, data_dir, "raw_objects")
    # Partition directory names can't represent every value, so keep partner_id as a data column too.
    by_site = lake.parse_typed_variants(read_stored_files(objects).frame()).withColumn(
        "site", col("partner_id")
    )
    variants = (
        out.table("lake/variants").replace(by_site, partition_by="site").drop("site")
    )
    out.table(_QUARANTINE_TABLE).replace(find_unreadable_files(objects, variants))
    return variants


@job
def maf_to_parquet_wide(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Convert the raw files into one wide table with the union of all sites' columns, and profile it.

    Overwrites `lake/variants_wide` and lists unreadable files in `quarantine/files`.
    """
    out = Outputs(spark, out_dir)
    objects = read_table(spark, data_dir, "raw_objects")
    files = read_stored_files(objects).frame()
    wide = out.table("lake/variants_wide").replace(
        lake.build_wide_table(files, lake.collect_delivered_columns(files))
    )
    out.table(_QUARANTINE_TABLE).replace(find_unreadable_files(objects, wide))
    return lake.profile_wide_table(wide)


@job
def lake_incremental_load(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append new raw files to the variants table as a single load, and return a summary of every file.

    The table consists of variant_calls, read in place, plus the loads in `lake/variant_calls`.
    Previously loaded files are skipped without being opened. Unreadable files are listed in `quarantine/files`.
    """
    out = Outputs(spark, out_dir)
    calls = _read_calls(spark, data_dir)
    table = out.table(APPEND_TABLE_PATHS["variant_calls"], calls)
    loaded_files, metrics = stage_with_metrics(
        lake.compute_file_totals(table.read()), ingest_id=F.max("ingest_id")
    )
    ingest_id = 1 if metrics["ingest_id"] is None else metrics["ingest_id"] + 1
    raw_objects = read_table(spark, data_dir, "raw_objects")
    new_keys = stage(
        filter_maf_objects(raw_objects)
        .join(loaded_files, FILE_KEY, "left_anti")
        .select("object_key")
    )
    new_objects = raw_objects.join(new_keys, "object_key", "left_semi")
    new_calls = table.append(
        lake.build_next_load(
            read_stored_files(new_objects).frame(), ingest_id, loaded_at
        ).select(*calls.columns)
    )
    out.table(_QUARANTINE_TABLE).replace(find_unreadable_files(new_objects, new_calls))
    files = loaded_files.union(lake.compute_file_totals(new_calls)).withColumn(
        "appended", col("ingest_id") == ingest_id
    )
    return files.select(
        *FILE_KEY,
        "appended",
        "ingest_id",
        "row_count",
        "sample_count",
        "positioned_rows"
    )


@job
def lake_samples_build(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Build `lake/samples`: every tumor and normal sample with its patient and source files."""
    return (
        Outputs(spark, out_dir)
        .table("lake/samples")
        .replace(lake.build_samples_table(_read_calls(spark, data_dir)))
    )


@job
def lake_patients_build(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Build `lake/patients`: every sequenced patient with gender, diagnosis and clinical record counts."""
    profiles = build_patient_profiles(read_table(spark, data_dir, "central_resources"))
    return (
        Outputs(spark, out_dir)
        .table("lake/patients")
        .replace(lake.build_patients_table(_read_calls(spark, data_dir), profiles))
    )


@job
def lake_sample_upsert(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    through: int | None = None,
) -> DataFrame:
    """Upsert loads up to `through` (default: the latest) into `lake/current_calls`, and summarise each sample.

    A sample's latest file replaces its earlier ones. The last load is merged separately, as in the
    weekly run; any earlier backlog is applied in a single merge, which produces the same table.
    """
    calls = _read_calls(spark, data_dir)
    current_calls = CurrentCalls(Outputs(spark, out_dir), "lake/current_calls", calls)
    loads = calls.select("ingest_id").distinct()
    if through is not None:
        loads = loads.where(col("ingest_id") <= through)
    for load in reversed(loads.orderBy(desc("ingest_id")).take(2)):
        current_calls.merge(load.ingest_id)
    return current_calls.summary()


@job
def lake_as_of(
    spark: SparkSession,
    data_dir: DataDir,
    moment: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Summarise the variants table as of a past timestamp, to reproduce an earlier analysis.

    A timezone-naive `moment` is interpreted as UTC.
    """
    return lake.summarize_as_of(
        _read_calls(spark, data_dir),
        moment if moment.tzinfo else moment.replace(tzinfo=UTC),
    )


@job
def lake_snapshot_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each load of the variants table with its added row count and the table's cumulative totals."""
    return lake.build_snapshot_history(_read_calls(spark, data_dir))


@job
def sample_redelivery_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the variants added or removed between consecutive deliveries of each sample."""
    return lake.diff_redeliveries(_read_calls(spark, data_dir))
