"""Query Patients and their charts in a FHIR resource store.

A Patient's dependents are the Conditions, Observations and Specimens that reference it as their subject.
An id's chart consists of every Patient with that identifier value, plus their dependents. `scope_columns`
lists the columns that identify a store: partner_id for site stores, none for the central store.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_union,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    format_string,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    struct,
    when,
)

from variantlake.functions.fhir import (
    DEPENDENT_TYPES,
    EXCHANGE_TYPES,
    extract_referenced_id,
    stored_facts,
    build_resource_url,
)
from variantlake.functions.text import (
    coalesce_empty_array,
    coalesce_false,
    coalesce_zero,
    collect_sorted_list,
    trimmed,
)
from variantlake.operators.frames import evaluate_once, lookup_side, stage_lookup
from variantlake.operators.graphs import LOCAL_LIMIT, components
from variantlake.sources.scratch import stage

SITE_KEY = ["partner_id"]
DEPENDENT_COUNTS = {
    "conditions": "Condition",
    "observations": "Observation",
    "specimens": "Specimen",
}


def is_patient() -> Column:
    return col("resource_type") == "Patient"


def read_resources(
    store: DataFrame,
    attributes: Sequence[str],
    resource_types: Sequence[str] = EXCHANGE_TYPES,
) -> DataFrame:
    """Read resources of the given types, replacing their JSON with the named `extract_resource_attributes` fields."""
    filtered = store.where(col("resource_type").isin(*resource_types))
    parsed = evaluate_once(
        filtered, facts=stored_facts(tuple(attributes), tuple(resource_types))
    )
    return parsed.select(
        *(name for name in store.columns if name != "resource_json"), "facts.*"
    )


def with_patient_key(store: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Return Patients and dependents with the requested attributes and the columns that link them to a chart.

    `patient_key` is a Patient's own logical id, or the id of the Patient a dependent has as its subject, if any.
    `identifiers` contains a Patient's identifier values and is null for dependents.
    """
    resources = read_resources(store, ["identifiers", "subject", *attributes])
    patient_key = when(is_patient(), col("resource_id")).otherwise(
        extract_referenced_id("subject", "Patient")
    )
    link_columns = {
        "patient_key": patient_key,
        "identifiers": when(is_patient(), coalesce_empty_array("identifiers")),
    }
    return resources.withColumns(link_columns).drop("subject")


def chart_members(store: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Return the `with_patient_key` rows that have a patient key and can therefore belong to a chart."""
    return with_patient_key(store, attributes).where(isnotnull("patient_key"))


def aggregate_by_patient(
    members: DataFrame, scope_columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per stored Patient with its identifiers, dependent counts by type, and any extra aggregates.

    Grouping Patients together with their dependents avoids a join, and partial aggregation reduces
    skewed patient keys before the shuffle.
    """
    counts = [
        count_if(col("resource_type") == resource_type).alias(name)
        for name, resource_type in DEPENDENT_COUNTS.items()
    ]
    patients = members.groupBy(*scope_columns, "patient_key").agg(
        first("identifiers", ignorenulls=True).alias("identifiers"),
        *counts,
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return patients.where(isnotnull("identifiers"))


def aggregate_by_chart(
    patients: DataFrame, scope_columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Roll up `aggregate_by_patient` output to one row per identifier value (`local_id`)."""
    exploded = patients.withColumn("local_id", explode(array_distinct("identifiers")))
    return exploded.groupBy(*scope_columns, "local_id").agg(
        count("*").alias("patient_records"),
        *(F.sum(name).alias(name) for name in DEPENDENT_COUNTS),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def chart_count_columns() -> list[Column]:
    """Return the four `aggregate_by_chart` count columns, with nulls from an outer join replaced by zero."""
    return [
        coalesce_zero(name).alias(name)
        for name in ("patient_records", *DEPENDENT_COUNTS)
    ]


def get_site_patients(store: DataFrame) -> DataFrame:
    """Return each site's Patients with their identifier values, preserving order and duplicates."""
    patients = read_resources(store, ["identifiers"], ["Patient"])
    return patients.select(
        "partner_id",
        "resource_id",
        coalesce_empty_array("identifiers").alias("identifiers"),
    )


def get_site_identifiers(store: DataFrame) -> DataFrame:
    """Return the distinct Patient identifier values (`local_id`) for each site."""
    return (
        get_site_patients(store)
        .select("partner_id", explode("identifiers").alias("local_id"))
        .distinct()
    )


def get_patient_everything(store: DataFrame) -> DataFrame:
    """Return each site Patient with its dependents' URLs and the latest update time across it and its dependents."""
    patients = aggregate_by_patient(
        chart_members(store),
        SITE_KEY,
        dependent_urls=collect_sorted_list(
            when(~is_patient(), build_resource_url("resource_type", "resource_id"))
        ),
        last_updated=F.max("last_updated"),
    )
    return patients.drop("identifiers").withColumnRenamed("patient_key", "patient_id")


def check_chart_completeness(samples: DataFrame, store: DataFrame) -> DataFrame:
    """Report whether the site has a chart for each patient in each upload, along with its resource counts."""
    patients = samples.groupBy("upload_id", "partner_id", "local_id").agg(
        count("*").alias("sample_count")
    )
    charts = aggregate_by_chart(
        aggregate_by_patient(chart_members(store), SITE_KEY), SITE_KEY
    )
    return patients.join(lookup_side(charts), [*SITE_KEY, "local_id"], "left").select(
        "upload_id",
        "local_id",
        "sample_count",
        isnotnull("patient_records").alias("found"),
        *chart_count_columns(),
    )


def count_identifiers(patients: DataFrame) -> DataFrame:
    """Count Patients, identifiers and values shared between Patients per site, given `get_site_patients` output."""
    entries = patients.select("*", posexplode_outer("identifiers").alias("at", "value"))
    is_first_occurrence = array_position("identifiers", col("value")) == col("at") + 1
    value_counts = entries.groupBy("partner_id", "value").agg(
        count_if(coalesce_zero("at") == 0).alias("patients"),
        count("value").alias("entries"),
        count_if(is_first_occurrence).alias("holders"),
    )
    return value_counts.groupBy("partner_id").agg(
        F.sum("patients").alias("patients"),
        F.sum(when(isnull("value"), 0).otherwise(col("patients"))).alias(
            "with_identifier"
        ),
        F.sum("entries").alias("identifier_entries"),
        count("value").alias("distinct_identifiers"),
        count_if(col("holders") > 1).alias("shared_identifiers"),
    )


def look_up_patients(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Match each requested id against its site's Patients, both by identifier value and by logical id."""
    lookup_ids = array_union("identifiers", array("resource_id"))
    candidates = get_site_patients(store).withColumn("local_id", explode(lookup_ids))
    by_identifier = when(
        array_contains("identifiers", col("local_id")), col("resource_id")
    )
    matches = (
        candidates.select(
            *SITE_KEY, "local_id", "resource_id", by_identifier.alias("by_identifier")
        )
        .join(
            lookup_side(requests.select(*SITE_KEY, "local_id").distinct()),
            [*SITE_KEY, "local_id"],
            "left_semi",
        )
        .groupBy(*SITE_KEY, "local_id")
        .agg(
            collect_sorted_list("by_identifier").alias("by_identifier"),
            bool_or(col("resource_id") == col("local_id")).alias("by_logical_id"),
            when(count("*") == 1, "unique").otherwise("ambiguous").alias("result"),
        )
    )
    return requests.join(lookup_side(matches), [*SITE_KEY, "local_id"], "left").select(
        "request_id",
        coalesce_empty_array("by_identifier").alias("by_identifier"),
        coalesce_false("by_logical_id").alias("by_logical_id"),
        coalesce("result", lit("not_found")).alias("result"),
    )


def get_patient_resources(patients: DataFrame, store: DataFrame) -> DataFrame:
    """Return the stored rows of the given Patients (partner_id, resource_id) and their dependents, with `patient_key`.

    Only subject references are parsed, and no shuffle is needed for a moderate number of Patients.
    """
    patient_keys = patients.select(
        "partner_id", col("resource_id").alias("patient_key")
    ).distinct()
    patient_keys = stage_lookup(
        patient_keys, row_bytes=octet_length(concat("partner_id", "patient_key")) + 48
    )
    subject_id = extract_referenced_id(
        stored_facts(("subject",), DEPENDENT_TYPES)["subject"], "Patient"
    )
    members = store.where(col("resource_type").isin(*EXCHANGE_TYPES))
    members = evaluate_once(
        members,
        patient_key=when(is_patient(), col("resource_id")).otherwise(subject_id),
    )
    return members.join(patient_keys, [*SITE_KEY, "patient_key"], "left_semi")


def find_patients_by_identifier(ids: DataFrame, store: DataFrame) -> DataFrame:
    """Return `partner_id`, `resource_id` and `local_id` for every Patient with an identifier value in `ids`."""
    patient_identifiers = (
        get_site_patients(store)
        .withColumn("local_id", explode(array_distinct("identifiers")))
        .drop("identifiers")
    )
    return patient_identifiers.join(
        lookup_side(ids.select(*SITE_KEY, "local_id").distinct()),
        [*SITE_KEY, "local_id"],
        "left_semi",
    )


def raw_charts(ids: DataFrame, store: DataFrame) -> DataFrame:
    """Return the raw JSON of each resource in each distinct id's chart, with its `search_mode` and match `total`."""
    matched_patients = stage(find_patients_by_identifier(ids, store).distinct())
    totals = lookup_side(
        matched_patients.groupBy(*SITE_KEY, "local_id").agg(count("*").alias("total"))
    )
    charts = matched_patients.withColumnRenamed("resource_id", "patient_key").join(
        totals, [*SITE_KEY, "local_id"]
    )
    resources = get_patient_resources(matched_patients, store).dropDuplicates(
        [*SITE_KEY, "resource_type", "resource_id"]
    )
    search_mode = when(is_patient(), "match").otherwise("include").alias("search_mode")
    return resources.join(charts, [*SITE_KEY, "patient_key"]).select(
        *SITE_KEY,
        "local_id",
        "resource_type",
        "resource_id",
        search_mode,
        "total",
        "resource_json",
    )


def build_searchset_bundles(requests: DataFrame, charts: DataFrame) -> DataFrame:
    """Build one searchset bundle per request from its `raw_charts` rows, Patients first. Bundles may be empty."""
    entry = format_string(
        '{"resource":%s,"search":{"mode":"%s"}}', "resource_json", "search_mode"
    )
    entries = collect_sorted_list(
        struct(~is_patient(), "resource_type", "resource_id", entry.alias("entry"))
    )["entry"]
    chart_entries = charts.groupBy(*SITE_KEY, "local_id", "total").agg(
        entries.alias("entries")
    )
    bundle_template = (
        '{"resourceType":"Bundle","type":"searchset","total":%d,"entry":[%s]}'
    )
    bundle = format_string(
        bundle_template, coalesce_zero("total"), concat_ws(",", "entries")
    )
    return requests.join(chart_entries, [*SITE_KEY, "local_id"], "left").select(
        "request_id", *SITE_KEY, "local_id", bundle.alias("bundle_json")
    )


def cluster_patient_identities(
    store: DataFrame, local_limit: int = LOCAL_LIMIT
) -> DataFrame:
    """Cluster each site's Patients that share identifier values, directly or transitively."""
    non_blank_identifiers = F.filter(
        array_distinct("identifiers"), lambda value: trimmed(value) != ""
    )
    patients = stage(
        get_site_patients(store).withColumn("identifiers", non_blank_identifiers)
    )
    patient_identifiers = patients.select(
        "partner_id", "resource_id", explode("identifiers").alias("value")
    )
    # Link each Patient to the minimum resource id sharing the value, so the edge count is linear, not quadratic.
    min_ids = lookup_side(
        patient_identifiers.groupBy("partner_id", "value").agg(
            F.min("resource_id").alias("lowest")
        )
    )
    edges = stage(
        patient_identifiers.join(min_ids, ["partner_id", "value"]).select(
            "partner_id", "resource_id", "lowest"
        )
    )
    roots = components(edges.toDF("scope", "a", "b"), local_limit).toDF(
        "partner_id", "resource_id", "root"
    )

    # Attribute each value to its minimum resource id, so it is counted once per cluster.
    join_keys = ["partner_id", "resource_id"]
    identifier_counts = edges.groupBy(*join_keys).agg(
        count_if(col("resource_id") == col("lowest")).alias("values")
    )
    members = (
        patients.join(roots, join_keys, "left")
        .join(identifier_counts, join_keys, "left")
        .select(
            *join_keys,
            coalesce("root", "resource_id").alias("cluster_id"),
            coalesce_zero("values").alias("values"),
        )
    )
    clusters = members.groupBy("partner_id", "cluster_id").agg(
        count("*").alias("cluster_size"), F.sum("values").alias("identifier_count")
    )
    return members.join(lookup_side(clusters), ["partner_id", "cluster_id"]).select(
        *join_keys, "cluster_id", "cluster_size", "identifier_count"
    )
