"""XML ingestion and export filtering for the sites' FHIR stores, which hold identifiable data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    when,
)

from variantlake.functions.fhir import (
    IDENTIFIER,
    REFERENCE,
    SHAPES,
    is_transaction,
    stored_facts,
)
from variantlake.functions.fhir_xml import read_xml_bundle
from variantlake.functions.json_shapes import (
    TEXT,
    list_of,
    parse_strict,
    get_leaf_paths,
    record,
)
from variantlake.functions.text import coalesce_empty_array, coalesce_false
from variantlake.operators.frames import evaluate_once
from variantlake.operators.json_leaves import with_leaves

_GENERIC_RESOURCE_SCHEMA = record(
    gender=TEXT, subject=REFERENCE, identifier=list_of(IDENTIFIER)
)


def parse_pushed_bundles(pushed_files: DataFrame) -> DataFrame:
    """Parse each pushed XML file into `entries`, or reject the whole file with the reason in `refusal`."""
    parsed = evaluate_once(
        pushed_files, bundle=read_xml_bundle("bundle_xml")
    ).withColumn("entries", col("bundle.entries"))
    rejection_reason = when(isnull("bundle"), "bad_xml").when(
        ~is_transaction(col("bundle.type"), col("entries")), "invalid_transaction"
    )
    return parsed.select(
        "file_id",
        "partner_id",
        "pushed_at",
        rejection_reason.alias("refusal"),
        when(isnull(rejection_reason), col("entries")).alias("entries"),
        when(isnotnull(rejection_reason), col("bundle_xml")).alias("bundle_xml"),
    )


def extract_pushed_writes(parsed_bundles: DataFrame) -> DataFrame:
    """Explode the entries of accepted bundles into writes for a `ResourceStore`."""
    return parsed_bundles.select("*", inline("entries")).select(
        "partner_id",
        "resource_type",
        col("resource.id").alias("resource_id"),
        col("pushed_at").alias("last_updated"),
        col("resource.json").alias("resource_json"),
        col("file_id").alias("source_id"),
        lit(1).alias("item_no"),
    )


def describe_resources(resources: DataFrame) -> DataFrame:
    """Return the source file and patient-linking fields of each resource in a site's `ResourceStore`."""
    parsed = evaluate_once(
        resources, resource=parse_strict("resource_json", _GENERIC_RESOURCE_SCHEMA)
    )
    return parsed.select(
        "partner_id",
        "resource_type",
        "resource_id",
        "write_count",
        col("source_id").alias("file_id"),
        "resource.gender",
        col("resource.subject.reference").alias("subject_reference"),
        coalesce_empty_array(array_compact("resource.identifier.value")).alias(
            "identifier_values"
        ),
    )


def apply_whitelist(resources: DataFrame) -> DataFrame:
    """Return each resource's `status`, with its `exchange_json` if kept or its `resource_json` if malformed."""
    parsed = evaluate_once(
        resources, facts=stored_facts(("well_formed", "exchange_json"))
    )
    well_formed = col("facts.well_formed")
    return parsed.select(
        "partner_id",
        "resource_type",
        "resource_id",
        when(well_formed, "kept")
        .when(~well_formed, "malformed")
        .otherwise("unknown_type")
        .alias("status"),
        when(well_formed, col("facts.exchange_json")).alias("exchange_json"),
        when(~well_formed, col("resource_json")).alias("resource_json"),
    )


def profile_json_paths(resources: DataFrame) -> DataFrame:
    """Count occurrences of each leaf path in the raw JSON and flag the paths included in the exchange format."""
    json_objects = resources.where(col("resource_json").rlike(r"\A\s*+\{"))
    path_arrays = evaluate_once(
        with_leaves(json_objects, "resource_json"), paths=sort_array("leaves.path")
    )
    paths = path_arrays.select(
        "partner_id", "resource_type", "paths", posexplode("paths").alias("at", "path")
    )
    is_first = ~col("path").eqNullSafe(get("paths", col("at") - 1))
    is_exported = coalesce(
        *(
            when(col("resource_type") == name, col("path").isin(get_leaf_paths(schema)))
            for name, schema in SHAPES.items()
        )
    )
    return (
        paths.groupBy("partner_id", "resource_type", "path")
        .agg(
            count_if(is_first).alias("resource_count"), count("*").alias("value_count")
        )
        .withColumn("exported", coalesce_false(is_exported))
    )
