"""The lake's variants, samples and patients tables, and their history."""

from datetime import datetime
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    unix_seconds,
    when,
)

from variantlake.functions.ids import patient_of
from variantlake.functions.maf import LAKE_COLUMNS, NUMERIC_COLUMNS, number_of
from variantlake.functions.text import (
    ascii_lower,
    string_array_literal,
    non_empty,
    coalesce_none_label,
    coalesce_zero,
)
from variantlake.functions.variants import (
    NORMAL_BARCODE_COLUMN,
    TUMOR_BARCODE_COLUMN,
    VARIANT_COLUMNS,
    has_variant,
    sample_id,
    variant,
)
from variantlake.operators.charts import chart_count_columns
from variantlake.operators.frames import with_lag
from variantlake.operators.maf_files import select_columns
from variantlake.operators.raw_zone import FILE_KEY
from variantlake.sources.scratch import stage

_WIDE_KEY = [*FILE_KEY, "row_no"]


def parse_typed_variants(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse opened files into the lake schema, converting empty fields to null and casting numeric columns."""
    rows = select_columns(
        files, [*FILE_KEY, *extra_cols], [name.lower() for name in LAKE_COLUMNS]
    )
    return rows.withColumns(
        {
            name.lower(): (number_of if name in NUMERIC_COLUMNS else non_empty)(
                name.lower()
            )
            for name in LAKE_COLUMNS
        }
    )


def build_next_load(
    files: DataFrame, ingest_id: int, loaded_at: datetime | None = None
) -> DataFrame:
    """Build a new load for the variants table from the rows of opened files."""
    return (
        parse_typed_variants(files, "stored_at")
        .withColumnRenamed("stored_at", "received_at")
        .withColumn("ingest_id", lit(ingest_id).cast("bigint"))
        .withColumn("loaded_at", lit(loaded_at) if loaded_at else current_timestamp())
        .drop("row_no")
    )


def compute_file_totals(calls: DataFrame) -> DataFrame:
    """Return each file's latest ingest ID and its counts of rows, tumor samples and rows with a position."""
    return calls.groupBy(*FILE_KEY).agg(
        F.max("ingest_id").alias("ingest_id"),
        count("*").alias("row_count"),
        count_distinct(TUMOR_BARCODE_COLUMN).alias("sample_count"),
        count("start_position").alias("positioned_rows"),
    )


def collect_delivered_columns(files: DataFrame) -> list[str]:
    """Collect the opened files' distinct column names, in ASCII lowercase, to the driver for use as a schema."""
    names = (
        files.select(explode("names").alias("name"))
        .distinct()
        .select(ascii_lower("name").alias("name"))
    )
    return sorted(
        row.name for row in names.where(col("name") != "").distinct().collect()
    )


def build_wide_table(files: DataFrame, columns: list[str]) -> DataFrame:
    """Return all rows of the opened files with the given columns as strings.

    Column names that would be invalid or ambiguous in Parquet are percent-encoded.
    """
    return select_columns(
        files,
        FILE_KEY,
        columns,
        [_escape_column_name(name) for name in columns],
        empty_as_null=True,
    )


def _escape_column_name(name: str) -> str:
    escaped = quote(name, safe="").replace(".", "%2E")
    return escaped.replace("_", "%5F") if name in _WIDE_KEY else escaped


def profile_wide_table(table: DataFrame) -> DataFrame:
    """Compute the non-null count, distinct count and maximum per file and data column of `build_wide_table` output."""
    columns = table.drop(*_WIDE_KEY).columns
    values = expr(f"array({', '.join(f'`{name}`' for name in columns)})").cast(
        "array<string>"
    )
    # Only non-null cells are grouped. A sentinel cell appended to every row provides the row count.
    cells = table.select(
        *FILE_KEY, posexplode(array_append(values, "")).alias("at", "value")
    ).dropna(subset="value")
    profile = struct(
        F.sum("count").alias("filled"),
        count("*").alias("distinct"),
        F.max("value").alias("max"),
    )
    profiles = (
        cells.groupBy(*FILE_KEY, "at", "value")
        .count()
        .groupBy(*FILE_KEY, "at")
        .agg(profile.alias("profile"))
    )
    files = profiles.groupBy(*FILE_KEY).agg(
        map_from_entries(collect_list(struct("at", "profile"))).alias("profiles")
    )
    names = posexplode(string_array_literal([unquote(name) for name in columns])).alias(
        "at", "column_name"
    )
    column_profile = try_element_at("profiles", "at")
    return files.select("*", names).select(
        *FILE_KEY,
        "column_name",
        col("profiles")[len(columns)]["filled"].alias("row_count"),
        coalesce_zero(column_profile["filled"]).alias("filled_count"),
        coalesce_zero(column_profile["distinct"]).alias("distinct_count"),
        column_profile["max"].alias("max_value"),
    )


def barcodes(calls: DataFrame) -> DataFrame:
    """Return the distinct tumor and normal barcodes as `sample_id`."""
    return calls.select(
        explode(array(TUMOR_BARCODE_COLUMN, NORMAL_BARCODE_COLUMN)).alias("sample_id")
    ).distinct()


def build_samples_table(calls: DataFrame) -> DataFrame:
    """Build one row per tumor or normal sample, with its patient, roles and latest source file."""
    pairs = calls.groupBy(TUMOR_BARCODE_COLUMN, NORMAL_BARCODE_COLUMN, *FILE_KEY).agg(
        count("*").alias("rows"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    roles = pairs.select(
        "*",
        posexplode(array(TUMOR_BARCODE_COLUMN, NORMAL_BARCODE_COLUMN)).alias(
            "role", "sample_id"
        ),
    )
    is_tumor = col("role") == 0
    samples = roles.groupBy("sample_id").agg(
        bool_or(is_tumor).alias("is_tumor"),
        bool_or(~is_tumor).alias("is_normal"),
        F.sum(when(is_tumor, col("rows")).otherwise(0)).alias("tumor_rows"),
        count_distinct(*FILE_KEY).alias("file_count"),
        F.min("first").alias("first_received_at"),
        F.max(struct("last", "maf_id", "partner_id")).alias("latest"),
    )
    return samples.select(
        "sample_id",
        patient_of("sample_id").alias("patient_id"),
        "is_tumor",
        "is_normal",
        "tumor_rows",
        "file_count",
        "first_received_at",
        "latest.partner_id",
        "latest.maf_id",
    )


def build_patients_table(calls: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one row per sequenced patient, enriched with the output of `build_patient_profiles`."""
    samples = barcodes(calls).withColumn("patient_id", patient_of("sample_id"))
    patients = samples.groupBy("patient_id").agg(count("*").alias("sample_count"))
    return patients.join(profiles, "patient_id", "left").select(
        "patient_id",
        "sample_count",
        *chart_count_columns(),
        "gender",
        "diagnosis",
        "onset_age",
    )


def summarize_as_of(calls: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize loaded and pending (received but not loaded) data per site and classification as of a timestamp."""
    is_loaded = col("loaded_at") <= lit(as_of)
    deliveries = (
        calls.where(is_loaded | (col("received_at") <= lit(as_of)))
        .groupBy(
            "partner_id",
            coalesce_none_label("variant_classification").alias("classification"),
            when(is_loaded, col("maf_id")).alias("loaded_file"),
            when(is_loaded, col(TUMOR_BARCODE_COLUMN)).alias("loaded_sample"),
        )
        .agg(count_if(is_loaded).alias("loaded"), count_if(~is_loaded).alias("pending"))
    )
    return deliveries.groupBy("partner_id", "classification").agg(
        F.sum("loaded").alias("row_count"),
        count_distinct("loaded_file").alias("file_count"),
        count_distinct("loaded_sample").alias("sample_count"),
        count_distinct(patient_of("loaded_sample")).alias("patient_count"),
        F.sum("pending").alias("pending_rows"),
    )


def build_snapshot_history(calls: DataFrame) -> DataFrame:
    """Return the number of rows added by each load and the table's exact cumulative totals after it.

    Each file, sample, patient and variant is counted in the load where it first appeared, so the
    running totals are sums over one row per load.
    """
    deliveries = stage(
        calls.groupBy("ingest_id", *FILE_KEY, TUMOR_BARCODE_COLUMN).agg(
            count("*").alias("rows"), F.max("loaded_at").alias("loaded_at")
        )
    )
    entities = {
        "files": (deliveries, FILE_KEY),
        "samples": (deliveries, [TUMOR_BARCODE_COLUMN]),
        "patients": (deliveries, [patient_of(TUMOR_BARCODE_COLUMN)]),
        "variants": (variant_rows(calls, "ingest_id"), VARIANT_COLUMNS),
    }
    additions = deliveries.select("ingest_id", "loaded_at", "rows")
    for name, (df, keys) in entities.items():
        first_seen = df.groupBy(*keys).agg(F.min("ingest_id").alias("ingest_id"))
        increments = first_seen.select("ingest_id", lit(1).alias(name))
        additions = additions.unionByName(increments, allowMissingColumns=True)
    loads = additions.groupBy("ingest_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        *(coalesce_zero(F.sum(name)).alias(name) for name in ("rows", *entities)),
    )
    running_window = Window.orderBy("ingest_id")
    totals = [
        F.sum(name).over(running_window).alias(f"total_{name}")
        for name in ("rows", *entities)
    ]
    return loads.select(
        "ingest_id", "loaded_at", col("rows").alias("added_rows"), *totals
    )


def variant_rows(calls: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `extra_cols` and the five variant key columns from the rows that have a variant."""
    rows = calls.where(has_variant()).select(*extra_cols, variant().alias("variant"))
    return rows.select(*rows.columns[:-1], "variant.*")


def diff_redeliveries(calls: DataFrame) -> DataFrame:
    """Return the variants added or removed between consecutive files for each sample."""
    version = struct(F.max("received_at").alias("at"), "maf_id")
    versions = stage(calls.groupBy(sample_id(), "maf_id").agg(version.alias("version")))
    day = floor(unix_seconds("version.at") / 86_400)
    version_pairs = with_lag(versions, "previous", ["sample_id"], "version", day).where(
        isnotnull("previous")
    )
    # Explode each pair of consecutive versions so that it joins to the rows of both files.
    pair_files = stage(
        version_pairs.select(
            "sample_id",
            col("maf_id").alias("next_maf_id"),
            col("previous.maf_id").alias("previous_maf_id"),
            explode(array("maf_id", "previous.maf_id")).alias("maf_id"),
        )
    )
    is_next = col("maf_id") == col("next_maf_id")
    return (
        variant_rows(calls, sample_id(), "maf_id")
        .join(pair_files, ["sample_id", "maf_id"])
        .groupBy("sample_id", "next_maf_id", *VARIANT_COLUMNS, "previous_maf_id")
        .agg(bool_or(is_next).alias("in_next"), bool_or(~is_next).alias("in_previous"))
        .where(col("in_next") != col("in_previous"))
        .select(
            "sample_id",
            col("next_maf_id").alias("maf_id"),
            *VARIANT_COLUMNS,
            "previous_maf_id",
            when(col("in_next"), "added").otherwise("removed").alias("change"),
        )
    )
