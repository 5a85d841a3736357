"""Parse, pseudonymise and validate the bundles in search responses captured from the sites' FHIR stores.

Each page is one row with its entries nested in it, so only the pseudonym lookup can cause a shuffle.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    contains,
    count,
    exists,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
)

from variantlake.functions.fhir import (
    BUNDLE_SCHEMA,
    DEPENDENT_TYPES,
    filter_exchange_entries,
    parse_bundle_resources,
    build_patient_url,
    build_put_entry,
    replace_identifier,
    replace_subject,
    build_resource_url,
)
from variantlake.functions.json_shapes import parse_outer
from variantlake.functions.text import find_first, let
from variantlake.operators.frames import evaluate_once
from variantlake.operators.pseudonyms import LOCAL_ID_KEY
from variantlake.operators.transactions import transaction

_LEAK_CHECK_FIELDS = ["identifiers", "subject", "extension", "focus"]


def parse_pages(pages: DataFrame, facts: Sequence[str] = ()) -> DataFrame:
    """Add each page's parsed `bundle`, which is null if it is malformed."""
    return evaluate_once(pages, bundle=_parse_page_bundle(tuple(facts)))


@cache
def _parse_page_bundle(facts: tuple[str, ...]) -> Column:
    return let(
        parse_outer("bundle_json", BUNDLE_SCHEMA),
        lambda bundle: parse_bundle_resources(bundle, facts),
    )


def filter_patient_pages(pages: DataFrame) -> DataFrame:
    """Keep the pages returned by a search for a single patient identifier."""
    return pages.where(isnotnull("local_id"))


def _explode_entries(parsed_pages: DataFrame, *extra_cols: str) -> DataFrame:
    entries = parsed_pages.select(
        "page_id", *extra_cols, posexplode("bundle.entries").alias("position", "entry")
    )
    return entries.select(
        "page_id", *extra_cols, (col("position") + 1).alias("entry_no"), "entry"
    )


def _is_patient(entry: Column) -> Column:
    return entry["resource_type"] == "Patient"


def _type_or_unknown(entry: Column) -> Column:
    return when(isnull(entry["resource"]), "Unknown").otherwise(entry["resource_type"])


def _request_url(entry: Column) -> Column:
    return build_resource_url(entry["resource_type"], entry["resource"]["id"])


def list_entries(pages: DataFrame) -> DataFrame:
    """Return one row per entry of each well-formed bundle, and one with a null `entry_no` per malformed bundle."""
    parsed_pages = parse_pages(pages, ["subject", "code", "exchange_json"])
    entries = parsed_pages.where(
        isnull("bundle") | (size("bundle.entries") > 0)
    ).select(
        "page_id",
        when(isnull("bundle"), col("bundle_json")).alias("malformed_json"),
        posexplode_outer("bundle.entries").alias("position", "entry"),
    )
    return entries.select(
        "page_id",
        (col("position") + 1).alias("entry_no"),
        _type_or_unknown(col("entry")).alias("resource_type"),
        coalesce("entry.resource.id", lit("unknown")).alias("resource_id"),
        "entry.full_url",
        "entry.search_mode",
        col("entry.resource.subject").alias("subject_reference"),
        col("entry.resource.code").alias("first_code"),
        "entry.resource.exchange_json",
        "malformed_json",
    )


def summarise_pages(pages: DataFrame) -> DataFrame:
    """Summarise each page: whether its bundle is well-formed, its first Patient, and its Condition subjects."""
    entries = col("bundle.entries")
    patient_with_url = find_first(
        entries, lambda entry: _is_patient(entry) & isnotnull(entry["full_url"])
    )
    conditions = F.filter(entries, lambda entry: entry["resource_type"] == "Condition")
    return parse_pages(pages, ["subject"]).select(
        "page_id",
        isnotnull("bundle").alias("well_formed"),
        "bundle.total",
        array_size(entries).alias("entry_count"),
        (array_size(entries) - array_size(filter_exchange_entries(entries))).alias(
            "unknown_count"
        ),
        find_first(entries, _is_patient)["resource"]["id"].alias("first_patient_id"),
        patient_with_url["resource"]["id"].alias("located_patient_id"),
        patient_with_url["full_url"].alias("located_patient_url"),
        array_compact(conditions["resource"]["subject"]).alias("condition_subjects"),
    )


def _violated_leak_rules(entry: Column) -> Column:
    """Return the names of the leak rules that an entry violates by exposing the page's `local_id`."""
    local_id = col("local_id")
    reference = build_patient_url("local_id")
    resource_type = entry["resource_type"]
    resource = entry["resource"]
    rules = {
        "full_url": contains(entry["full_url"], local_id),
        "patient_identifier": (resource_type == "Patient")
        & array_contains(resource["identifiers"], local_id),
        "resource_id": (resource_type != "Patient") & (resource["id"] == local_id),
        "subject": resource["subject"] == reference,
        "condition_extension": (resource_type == "Condition")
        & array_contains(resource["extension"], reference),
        "observation_focus": array_contains(resource["focus"], reference),
        "specimen_identifier": (resource_type == "Specimen")
        & array_contains(resource["identifiers"], local_id),
    }
    return array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )


def leak_findings(pages: DataFrame) -> DataFrame:
    """Find local id leaks in patient pages, returning one row per entry and violated rule."""
    entries = _explode_entries(
        parse_pages(filter_patient_pages(pages), _LEAK_CHECK_FIELDS), "local_id"
    )
    entry = col("entry")
    return entries.select(
        "page_id",
        "entry_no",
        explode(_violated_leak_rules(entry)).alias("rule"),
        _type_or_unknown(entry).alias("resource_type"),
    )


def _pseudonymised_json(entry: Column) -> Column:
    exchange_json = entry["resource"]["exchange_json"]
    pseudonymised = replace_identifier(exchange_json, "local_id", "pseudonym")
    return when(_is_patient(entry), pseudonymised).otherwise(exchange_json)


def build_page_transaction() -> Column:
    """Build a pseudonymised transaction bundle from a parsed page's entries of the exchanged resource types."""

    def to_put_entry(entry: Column) -> Column:
        return build_put_entry(
            _pseudonymised_json(entry), _request_url(entry), entry["full_url"]
        )

    return transaction(
        transform(filter_exchange_entries(col("bundle.entries")), to_put_entry)
    )


def validate_patient_pages(
    pages: DataFrame, pseudonyms: DataFrame, facts: Sequence[str] = ("identifiers",)
) -> DataFrame:
    """Parse each patient page, and add its `pseudonym` and the `failure` that blocks its export, if any."""
    parsed_pages = parse_pages(
        filter_patient_pages(pages).join(pseudonyms, LOCAL_ID_KEY, "left"),
        [*facts, "exchange_json"],
    )
    failure = (
        when(isnull("pseudonym"), "PseudoError")
        .when(isnull("bundle"), "FhirParseError")
        .when(~exists("bundle.entries", _is_patient), "FhirPatientNotFound")
    )
    return parsed_pages.select(
        "page_id", *LOCAL_ID_KEY, "pseudonym", "bundle", failure.alias("failure")
    )


def pseudonymise_entries(validated_pages: DataFrame) -> DataFrame:
    """Build transaction entries for pages that passed `validate_patient_pages`, counting replaced identifiers."""
    entries = _explode_entries(
        validated_pages.where(isnull("failure")), "local_id", "pseudonym"
    )
    entry = col("entry")
    identifiers = col("entry.resource.identifiers")
    replaced_count = when(
        _is_patient(entry),
        size(identifiers) - size(array_remove(identifiers, col("local_id"))),
    )
    return entries.where(isnotnull("entry.resource")).select(
        "page_id",
        "entry_no",
        "entry.full_url",
        lit("PUT").alias("request_method"),
        _request_url(entry).alias("request_url"),
        _pseudonymised_json(entry).alias("resource_json"),
        replaced_count.otherwise(0).alias("replaced"),
    )


def dropped_entries(validated_pages: DataFrame) -> DataFrame:
    """Count entries dropped from pages that passed `validate_patient_pages`, by partner and non-exchanged type."""
    entries = validated_pages.where(isnull("failure")).select(
        "partner_id", inline("bundle.entries")
    )
    return (
        entries.where(isnull("resource"))
        .groupBy("partner_id", "resource_type")
        .agg(count("*").alias("dropped"))
    )


def decide_page_release(pages: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """Assign a release status to each patient page. Released pages include the `bundle_json` that may be sent."""
    validated_pages = validate_patient_pages(pages, pseudonyms, _LEAK_CHECK_FIELDS)
    with_findings = evaluate_once(
        validated_pages,
        findings=flatten(transform("bundle.entries", _violated_leak_rules)),
    )
    # Pseudonymisation resolves Patient identifier findings, unless the service returned the local id unchanged.
    resolved_rule = when(
        col("pseudonym") != col("local_id"), "patient_identifier"
    ).otherwise("")
    failure = coalesce("failure", when(size("findings") == 0, "FhirCheckError"))
    remaining_findings = when(isnull(failure), array_remove("findings", resolved_rule))
    status = coalesce(
        failure, when(size(remaining_findings) > 0, "Blocked").otherwise("Released")
    )
    return with_findings.select(
        "page_id",
        "partner_id",
        status.alias("status"),
        sort_array(array_distinct(remaining_findings)).alias("remaining_rules"),
        array_size(remaining_findings).cast("bigint").alias("remaining_findings"),
        (status == "Released").alias("checked_fhir"),
        when(status == "Released", build_page_transaction()).alias("bundle_json"),
    )


def rewrite_subjects(pages: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """Return each patient page's dependent resources, pseudonymising subjects that reference the local id."""
    parsed_pages = parse_pages(
        filter_patient_pages(pages).join(pseudonyms, LOCAL_ID_KEY),
        ["subject", "exchange_json"],
    )
    entries = _explode_entries(parsed_pages, "local_id", "pseudonym")
    subject = col("entry.resource.subject")
    old_ref = build_patient_url("local_id")
    new_ref = build_patient_url("pseudonym")
    return entries.where(col("entry.resource_type").isin(*DEPENDENT_TYPES)).select(
        "page_id",
        "entry_no",
        "entry.resource_type",
        col("entry.resource.id").alias("resource_id"),
        when(subject == old_ref, new_ref).otherwise(subject).alias("subject_reference"),
        subject.eqNullSafe(old_ref).alias("rewritten"),
        replace_subject("entry.resource.exchange_json", old_ref, new_ref).alias(
            "resource_json"
        ),
    )
