"""Site pseudonymisation jobs. Everything they return or write links local ids to pseudonyms and must stay on site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from variantlake.functions.text import coalesce_false
from variantlake.operators import pseudonyms
from variantlake.operators.charts import get_site_identifiers
from variantlake.operators.upload_checks import (
    prepare_upload_files,
    explode_upload_samples,
    validate_uploads,
)
from variantlake.session import run_concurrently
from variantlake.sources.keysets import extract_primary_keys
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job
from variantlake.sources.tables import DataDir, read_table, read_tables


def _read_secrets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "partner_sites").select(
        "partner_id", col("test_key").alias("secret")
    )


def _read_local_ids(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return get_site_identifiers(read_table(spark, data_dir, "site_resources"))


@job
def linkage_pivot(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Pivot each pseudonym service reply into an id mapping, and flag the current mapping for each local id.

    Writes the current mappings to `site/pseudonym_map` and incomplete replies to `site/reply_quarantine`.
    """
    out = Outputs(spark, out_dir)
    mappings = pseudonyms.pivot_replies(read_table(spark, data_dir, "linkage_replies"))
    is_complete = pseudonyms.is_complete_reply()
    current_mappings, _ = run_concurrently(
        spark,
        lambda: out.table("site/pseudonym_map").replace(
            pseudonyms.get_latest_mappings(mappings)
        ),
        lambda: out.table("site/reply_quarantine").replace(
            mappings.where(~is_complete)
        ),
    )
    return mappings.join(
        current_mappings.select("reply_id", lit(True).alias("is_current")),
        "reply_id",
        "left",
    ).select(
        "reply_id",
        "partner_id",
        "local_id",
        "crypto_id",
        when(is_complete, "Ok").otherwise("PseudoError").alias("status"),
        coalesce_false("is_current").alias("is_current"),
    )


@job
def linkage_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find mappings that aren't one-to-one: patients with several pseudonyms, and pseudonyms shared by patients."""
    return pseudonyms.find_mapping_conflicts(
        read_table(spark, data_dir, "linkage_replies")
    )


@job
def sample_pseudonym_map(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map every sample in a site's valid uploads to its pseudonymous id, and report unmatched samples."""
    uploads, sites, replies = read_tables(
        spark, data_dir, "maf_uploads", "partner_sites", "linkage_replies"
    )
    samples = explode_upload_samples(
        validate_uploads(prepare_upload_files(uploads, is_stored=True), sites)
    )
    return pseudonyms.pseudonymise_sample_ids(
        samples, pseudonyms.pseudonym_map(replies)
    )


@job
def keyed_pseudonyms(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Pseudonymise every patient identifier with an HMAC keyed by the site's secret, without calling a service.

    Writes the mappings to `site/keyed_pseudonyms`.
    """
    mappings = pseudonyms.keyed(
        _read_local_ids(spark, data_dir), _read_secrets(spark, data_dir)
    )
    return Outputs(spark, out_dir).table("site/keyed_pseudonyms").replace(mappings)


@job
def reversible_pseudonyms(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Encrypt every patient identifier with the site's secret, then decrypt it using only that secret."""
    secrets = _read_secrets(spark, data_dir)
    return pseudonyms.recover_local_ids(
        pseudonyms.encrypt(_read_local_ids(spark, data_dir), secrets), secrets
    )


@job
def service_compatible_pseudonyms(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Assign every patient identifier the pseudonym that its site's service has issued or would issue.

    New pseudonyms are computed with the service's AES-SIV key from service_keysets, after verifying that
    the key reproduces the pseudonyms in service_replies. Without a verified key, new ids are left unassigned
    and reported as pending.
    """
    keysets, replies = read_tables(
        spark, data_dir, "service_keysets", "service_replies"
    )
    mappings = pseudonyms.pseudonym_map(replies)
    return pseudonyms.assign_service_pseudonyms(
        _read_local_ids(spark, data_dir), mappings, extract_primary_keys(keysets)
    )


@job
def pseudonym_resolution(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Resolve the warehouse's patient pseudonyms to local ids, so that findings can be reported to the clinic.

    Writes `site/resolutions` partitioned by site, so each site can be given only its own partition.
    """
    resolutions = pseudonyms.resolve_local_ids(
        *read_tables(spark, data_dir, "variant_calls", "linkage_replies")
    )
    # Partition directory names can't represent every value, so keep partner_id as a data column too.
    by_site = resolutions.withColumn("site", col("partner_id"))
    return (
        Outputs(spark, out_dir)
        .table("site/resolutions")
        .replace(by_site, partition_by="site")
        .drop("site")
    )
