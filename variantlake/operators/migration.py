"""Migrate warehouse data from pseudonyms that a site's service has superseded to the current ones.

An *id mapping* has rows of (partner_id, old_id, new_id). A new id is a current pseudonym and is never remapped.
Mappings therefore never chain, and applying them is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    length,
    map_from_entries,
    octet_length,
    posexplode,
    struct,
    substr,
    to_json,
    when,
)

from variantlake.functions.ids import patient_of
from variantlake.functions.json_tokens import with_identifier_values
from variantlake.functions.text import coalesce_zero, collect_sorted_set
from variantlake.functions.variants import NORMAL_BARCODE_COLUMN, TUMOR_BARCODE_COLUMN
from variantlake.operators.charts import is_patient, read_resources
from variantlake.operators.frames import lookup_side, stage_lookup
from variantlake.operators.pseudonyms import (
    LOCAL_ID_KEY,
    is_complete_reply,
    pivot_replies,
    pseudonym_map,
)


def pseudonym_moves(replies: DataFrame) -> DataFrame:
    """Build the id mapping at the sites, covering superseded crypto ids that were issued to exactly one patient."""
    owner = struct(*LOCAL_ID_KEY)
    by_crypto_id = (
        pivot_replies(replies)
        .where(is_complete_reply())
        .groupBy(col("crypto_id").alias("old_id"))
    )
    single_owner_ids = by_crypto_id.agg(
        F.min(owner).alias("owner"), F.max(owner).alias("last")
    ).where("owner = last")
    id_mapping = single_owner_ids.select("old_id", "owner.*").join(
        pseudonym_map(replies), LOCAL_ID_KEY
    )
    return id_mapping.select(
        "partner_id", "old_id", col("pseudonym").alias("new_id")
    ).where("old_id != new_id")


def find_pseudonym_usages(calls: DataFrame, store: DataFrame) -> DataFrame:
    """Return each usage of a pseudonym (`id`): a `barcode` with its count of `rows`, or a Patient `resource_id`.

    A row whose barcodes both belong to the same patient is counted only for the tumor barcode.
    """
    pair_counts = calls.groupBy(TUMOR_BARCODE_COLUMN, NORMAL_BARCODE_COLUMN).count()
    exploded = pair_counts.select(
        "*",
        posexplode(array(TUMOR_BARCODE_COLUMN, NORMAL_BARCODE_COLUMN)).alias(
            "role", "barcode"
        ),
    )
    row_count = when(
        (col("role") == 0)
        | ~patient_of(TUMOR_BARCODE_COLUMN).eqNullSafe(
            patient_of(NORMAL_BARCODE_COLUMN)
        ),
        col("count"),
    )
    call_usages = exploded.select(
        patient_of("barcode").alias("id"), "barcode", row_count.alias("rows")
    )
    patients = read_resources(store, ["identifiers"], ["Patient"])
    store_usages = patients.select(
        explode(array_distinct("identifiers")).alias("id"), "resource_id"
    )
    return call_usages.unionByName(store_usages, allowMissingColumns=True)


def _join_id_mapping(usages: DataFrame, id_mapping: DataFrame) -> DataFrame:
    return usages.withColumnRenamed("id", "old_id").join(id_mapping, "old_id")


def _remap_barcode(barcode: str) -> Column:
    return concat("new_id", substr(barcode, length("old_id") + 1))


def migrate_calls(
    calls: DataFrame, usages: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Return all calls, with the tumor and normal barcodes remapped to the new patient ids."""
    barcode_mapping = (
        _join_id_mapping(usages, id_mapping)
        .select("barcode", _remap_barcode("barcode").alias("moved"))
        .dropna()
        .distinct()
    )
    barcode_mapping = stage_lookup(
        barcode_mapping, row_bytes=octet_length(concat("barcode", "moved")) + 48
    )
    migrated = calls
    for barcode_column in TUMOR_BARCODE_COLUMN, NORMAL_BARCODE_COLUMN:
        joined = migrated.join(
            barcode_mapping.withColumnRenamed("barcode", barcode_column),
            barcode_column,
            "left",
        )
        migrated = joined.withColumn(
            barcode_column, coalesce("moved", barcode_column)
        ).select(*calls.columns)
    return migrated


def migrate_store(
    store: DataFrame, usages: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Return all resources, with Patient identifiers remapped. Only affected Patients' JSON is edited, in place."""
    id_pairs = collect_set(struct("old_id", "new_id"))
    affected = (
        _join_id_mapping(usages, id_mapping)
        .dropna(subset="resource_id")
        .groupBy("resource_id")
    )
    affected = affected.agg(map_from_entries(id_pairs).alias("renaming"))
    affected = stage_lookup(
        affected,
        row_bytes=octet_length(concat("resource_id", to_json("renaming"))) + 96,
    )
    patients = store.where(is_patient())
    updated = patients.join(affected, "resource_id")
    updated = updated.withColumn(
        "resource_json", with_identifier_values("resource_json", "renaming")
    ).drop("renaming")
    unchanged = store.where(~is_patient()).unionByName(
        patients.join(affected, "resource_id", "left_anti")
    )
    return unchanged.unionByName(updated)


def build_migration_report(usages: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Summarize the changes for each remapped id in use. `merged` is true if the new id was already in use."""
    changes = (
        _join_id_mapping(usages, id_mapping)
        .groupBy("old_id", "new_id", "partner_id")
        .agg(
            coalesce_zero(F.sum("rows")).alias("variant_rows"),
            collect_sorted_set(_remap_barcode("barcode")).alias("samples"),
            collect_sorted_set("resource_id").alias("patient_resource_ids"),
        )
    )
    joined = changes.join(
        lookup_side(usages.select("id").distinct()), col("new_id") == col("id"), "left"
    )
    return joined.select(*changes.columns, isnotnull("id").alias("merged"))
