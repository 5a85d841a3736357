"""Site jobs that process captured FHIR search results: patient bundles and paginated listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, isnotnull, isnull

from variantlake.functions.fhir import SHAPES
from variantlake.operators import paging, search_pages
from variantlake.operators.pseudonyms import pseudonym_map
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job, stage
from variantlake.sources.tables import DataDir, read_table


def _pages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def _read_pseudonyms(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return pseudonym_map(read_table(spark, data_dir, "linkage_replies"))


@job
def fhir_bundle_entries(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Explode well-formed bundles into one row per entry.

    Writes one typed table per resource type to `site/entries/<type>`, and malformed bundles to
    `site/bundle_quarantine`.
    """
    entries = stage(search_pages.list_entries(_pages(spark, data_dir)))
    outputs = {
        "site/bundle_quarantine": entries.where(isnull("entry_no")).select(
            "page_id", "malformed_json"
        )
    }
    for resource_type, schema in SHAPES.items():
        resource = inline(array(from_json("exchange_json", schema.toNullable())))
        entries_of_type = entries.where(col("resource_type") == resource_type)
        outputs[f"site/entries/{resource_type}"] = entries_of_type.select(
            "page_id", "entry_no", resource
        )
    Outputs(spark, out_dir).replace_all(outputs)
    return entries.where(isnotnull("entry_no")).drop("exchange_json", "malformed_json")


@job
def fhir_bundle_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise each bundle: whether it parses, its patient, and the subjects of its Conditions."""
    return search_pages.summarise_pages(_pages(spark, data_dir))


@job
def bundle_pseudonymise(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Convert each patient's search result to a pseudonymised transaction bundle and return its entries.

    Writes the bundles to `outgoing/page_bundles`, skipped pages to `site/skipped_pages`, and counts of
    entries with unsupported resource types to `site/dropped_entries`.
    """
    out = Outputs(spark, out_dir)
    validated_pages = stage(
        search_pages.validate_patient_pages(
            _pages(spark, data_dir), _read_pseudonyms(spark, data_dir)
        )
    )
    accepted_pages = validated_pages.where(isnull("failure"))
    bundles = accepted_pages.select(
        "page_id",
        "partner_id",
        search_pages.build_page_transaction().alias("bundle_json"),
    )
    reports = {
        "site/skipped_pages": validated_pages.where(isnotnull("failure")).select(
            "page_id", "partner_id", "local_id", "failure"
        ),
        "site/dropped_entries": search_pages.dropped_entries(validated_pages),
    }
    run_concurrently(
        spark,
        lambda: out.table("outgoing/page_bundles").append_unseen(bundles, ["page_id"]),
        lambda: out.replace_all(reports),
    )
    return search_pages.pseudonymise_entries(validated_pages)


@job
def bundle_reference_rewrite(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replace local patient ids with pseudonyms in subject references."""
    return search_pages.rewrite_subjects(
        _pages(spark, data_dir), _read_pseudonyms(spark, data_dir)
    )


@job
def bundle_leak_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report every occurrence of a patient's local id in their captured bundle."""
    return search_pages.leak_findings(_pages(spark, data_dir))


@job
def bundle_leak_gate(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Release a bundle only if it contains the patient's local id before pseudonymisation but not after.

    Writes released bundles to `outgoing/released_bundles`, and other pages with their status to `site/page_quarantine`.
    """
    out = Outputs(spark, out_dir)
    decisions = stage(
        search_pages.decide_page_release(
            _pages(spark, data_dir), _read_pseudonyms(spark, data_dir)
        )
    )
    released = decisions.where("checked_fhir").select(
        "page_id", "partner_id", "bundle_json"
    )
    run_concurrently(
        spark,
        lambda: out.table("outgoing/released_bundles").append_unseen(
            released, ["page_id"]
        ),
        lambda: out.table("site/page_quarantine").replace(
            decisions.where(~col("checked_fhir")).drop("bundle_json")
        ),
    )
    return decisions.drop("partner_id", "bundle_json")


@job
def fhir_page_chain(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Follow each paginated listing's `next` links and report whether every page was captured."""
    return paging.chain_status(_pages(spark, data_dir))


@job
def paged_identifiers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Collect the identifiers from each fully captured listing as the input for a full export."""
    return paging.listed_identifiers(_pages(spark, data_dir))
