"""Export charts from the site stores as pseudonymised FHIR transaction bundles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_union,
    bool_and,
    coalesce,
    col,
    collect_list,
    contains,
    exists,
    explode,
    flatten,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from variantlake.functions.fhir import (
    SHAPES,
    build_patient_url,
    build_put_entry,
    replace_identifier,
    replace_references,
    extract_string_values,
    build_resource_url,
)
from variantlake.functions.text import (
    let,
    coalesce_empty_array,
    collect_sorted_list,
    collect_sorted_set,
)
from variantlake.operators.charts import (
    DEPENDENT_COUNTS,
    SITE_KEY,
    chart_members,
    is_patient,
    aggregate_by_chart,
    aggregate_by_patient,
)
from variantlake.operators.frames import lookup_side
from variantlake.operators.pseudonyms import LOCAL_ID_KEY
from variantlake.operators.transactions import build_transaction_bundles, transaction

# Export failure reasons in order of precedence. If several apply, the first is reported.
EXPORT_FAILURES = ["PseudoError", "FhirPatientNotFound", "FhirParseError"]
PATIENT = [*SITE_KEY, "patient_key"]


def is_created() -> Column:
    return col("status") == "Created"


def build_exchange_members(store: DataFrame) -> DataFrame:
    """Return `chart_members` with their exchange JSON. Stage the result, as exports read it several times."""
    return chart_members(store, ["well_formed", "exchange_json"]).drop("last_updated")


def compute_export_status(members: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """Return the export `status` for each site and local id that has a chart (`has_chart`) or a pseudonym."""
    well_formed = bool_and("well_formed")
    charts = aggregate_by_chart(
        aggregate_by_patient(members, SITE_KEY, well_formed=well_formed),
        SITE_KEY,
        well_formed=well_formed,
    )
    status = (
        when(isnull("pseudonym"), "PseudoError")
        .when(isnull("well_formed"), "FhirPatientNotFound")
        .when(~col("well_formed"), "FhirParseError")
        .otherwise("Created")
    )
    return charts.join(pseudonyms, LOCAL_ID_KEY, "full").select(
        *LOCAL_ID_KEY,
        "pseudonym",
        isnotnull("well_formed").alias("has_chart"),
        status.alias("status"),
    )


def with_export_status(ids: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add each local id's `pseudonym` and `status`. Unmatched ids have no pseudonym and get `PseudoError`."""
    joined = ids.join(statuses.drop("has_chart"), LOCAL_ID_KEY, "left")
    return joined.withColumn("status", coalesce("status", lit("PseudoError")))


def build_chart_entries(ids: DataFrame, members: DataFrame) -> DataFrame:
    """Return the chart resources for the given distinct ids, replacing each id with its pseudonym in Patients."""
    patient_identifiers = members.select(
        *PATIENT, explode(array_distinct("identifiers")).alias("local_id")
    )
    patients = patient_identifiers.join(
        lookup_side(ids.select(*LOCAL_ID_KEY, "pseudonym")), LOCAL_ID_KEY
    )
    pseudonymised_json = replace_identifier("exchange_json", "local_id", "pseudonym")
    identifiers = array_union(
        array_remove("identifiers", col("local_id")), array("pseudonym")
    )
    return members.join(patients, PATIENT).select(
        *LOCAL_ID_KEY,
        build_resource_url("resource_type", "resource_id").alias("request_url"),
        "pseudonym",
        when(is_patient(), pseudonymised_json)
        .otherwise(col("exchange_json"))
        .alias("resource_json"),
        identifiers.alias("identifiers"),
    )


def build_chart_bundles(
    entries: DataFrame, key_columns: list[str] = LOCAL_ID_KEY
) -> DataFrame:
    """Group the entries into one transaction bundle per chart."""
    return build_transaction_bundles(
        entries.withColumn("entry", build_put_entry("resource_json", "request_url")),
        key_columns,
    )


def summarize_requests(request_statuses: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each request with its status and, if it succeeded, a summary of its bundle's contents."""
    contents = entries.groupBy(*LOCAL_ID_KEY).agg(
        collect_sorted_list("request_url").alias("request_urls"),
        sort_array(array_distinct(flatten(collect_list("identifiers")))).alias(
            "patient_identifiers"
        ),
    )
    return request_statuses.join(lookup_side(contents), LOCAL_ID_KEY, "left").select(
        "request_id",
        *LOCAL_ID_KEY,
        "status",
        when(is_created(), col("pseudonym")).alias("pseudonym"),
        "request_urls",
        "patient_identifiers",
        lit(False).alias("exported_all"),
    )


def build_strict_patients(members: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """Return each Patient with its `local_ids`, their `pseudonyms` in order, and any `failure` that blocks export."""
    identifiers = members.select(
        *PATIENT, posexplode("identifiers").alias("at", "local_id")
    )
    ordered_pseudonyms = sort_array(collect_list(struct("at", "pseudonym")))[
        "pseudonym"
    ]
    patient_pseudonyms = (
        identifiers.join(pseudonyms, LOCAL_ID_KEY)
        .groupBy(*PATIENT)
        .agg(ordered_pseudonyms.alias("pseudonyms"))
    )
    all_mapped = isnotnull("pseudonyms") & (size("pseudonyms") == size("identifiers"))
    patients = aggregate_by_patient(
        members, SITE_KEY, well_formed=bool_and("well_formed")
    )
    return patients.join(patient_pseudonyms, PATIENT, "left").select(
        *PATIENT,
        col("identifiers").alias("local_ids"),
        "pseudonyms",
        sum(map(col, DEPENDENT_COUNTS), lit(1)).alias("resource_count"),
        when(~col("well_formed"), "FhirParseError")
        .when(~all_mapped, "PseudoError")
        .alias("failure"),
    )


def build_strict_entries(patients: DataFrame, members: DataFrame) -> DataFrame:
    """Pseudonymise identifiers, logical ids and references in the resources of `build_strict_patients` rows.

    `leaks` is true if any string in the rewritten resource still contains one of the local ids.
    """
    new_id = get("pseudonyms", 0)

    def pseudonymise_patient(patient: Column) -> Column:
        identifiers = transform(
            patient["identifier"],
            lambda identifier, i: identifier.withField("value", get("pseudonyms", i)),
        )
        return to_json(
            patient.withField("id", new_id).withField("identifier", identifiers)
        )

    def contains_local_id(text: Column) -> Column:
        return exists(
            "local_ids", lambda local_id: (local_id != "") & contains(text, local_id)
        )

    patient_json = let(
        from_json("exchange_json", SHAPES["Patient"].toNullable()), pseudonymise_patient
    )
    dependent_json = replace_references(
        "exchange_json", build_patient_url("patient_key"), build_patient_url(new_id)
    )
    rewritten = members.join(patients.where(isnull("failure")), PATIENT).select(
        *PATIENT,
        "local_ids",
        build_resource_url(
            "resource_type", when(is_patient(), new_id).otherwise(col("resource_id"))
        ).alias("request_url"),
        when(is_patient(), patient_json)
        .otherwise(dependent_json)
        .alias("resource_json"),
    )
    return rewritten.withColumn(
        "leaks", exists(extract_string_values("resource_json"), contains_local_id)
    ).drop("local_ids")


def compute_strict_outcomes(patients: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the strict export outcome for each Patient."""
    leaks = (
        entries.where("leaks")
        .groupBy(*PATIENT)
        .agg(collect_sorted_list("request_url").alias("leak_urls"))
    )
    return patients.join(leaks, PATIENT, "left").select(
        "partner_id",
        col("patient_key").alias("resource_id"),
        coalesce(
            "failure", when(isnull("leak_urls"), "Created").otherwise("Leak")
        ).alias("status"),
        when(isnull("failure"), get("pseudonyms", 0)).alias("new_id"),
        "resource_count",
        coalesce_empty_array("leak_urls").alias("leak_urls"),
    )


def build_strict_bundles(entries: DataFrame) -> DataFrame:
    """Build bundles from staged `build_strict_entries` output, excluding Patients with any leaked local id."""
    patients_with_leaks = lookup_side(
        entries.where("leaks").select(*PATIENT).distinct()
    )
    return build_chart_bundles(
        entries.join(patients_with_leaks, PATIENT, "left_anti"), PATIENT
    )


def compute_record_status(members: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """Return the export `local_id`, `pseudonym` and `status` of each individual Patient record.

    `local_id` is the logical id if that is also one of the Patient's identifier values, otherwise the first value.
    """
    is_identifier = array_contains("identifiers", col("patient_key"))
    patients = aggregate_by_patient(
        members, SITE_KEY, well_formed=bool_and("well_formed")
    ).withColumn(
        "local_id",
        when(is_identifier, col("patient_key")).otherwise(get("identifiers", 0)),
    )
    status = when(~col("well_formed"), "FhirParseError").when(
        isnull("pseudonym"), "PseudoError"
    )
    return patients.join(pseudonyms, LOCAL_ID_KEY, "left").select(
        *PATIENT, "local_id", "pseudonym", status.otherwise("Created").alias("status")
    )


def record_bundles(records: DataFrame, members: DataFrame) -> DataFrame:
    """Build the bundle, sorted `request_urls` and `patient_json` for each exportable `compute_record_status` row."""
    pseudonymised_json = when(
        is_patient(), replace_identifier("exchange_json", "local_id", "pseudonym")
    )
    entries = members.join(records.where(is_created()), PATIENT).withColumns(
        {
            "request_url": build_resource_url("resource_type", "resource_id"),
            "patient_json": pseudonymised_json,
        }
    )
    entry = build_put_entry(coalesce("patient_json", "exchange_json"), "request_url")
    return entries.groupBy(*PATIENT, "pseudonym").agg(
        collect_sorted_set("request_url").alias("request_urls"),
        F.max("patient_json").alias("patient_json"),
        transaction(collect_sorted_set(entry)).alias("bundle_json"),
    )
