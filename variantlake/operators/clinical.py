"""Analyses and audits of the central, pseudonymised FHIR store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    posexplode_outer,
    replace,
    schema_of_variant,
    split,
    struct,
    when,
)

from variantlake.functions.fhir import (
    DEPENDENT_TYPES,
    DIAGNOSES,
    normalize_diagnosis,
    first_code,
    extract_referenced_id,
    build_resource_url,
)
from variantlake.functions.text import find_first, collect_sorted_set
from variantlake.operators.charts import (
    chart_members,
    aggregate_by_chart,
    aggregate_by_patient,
    read_resources,
)
from variantlake.operators.frames import lookup_side
from variantlake.operators.graphs import resolve_roots
from variantlake.operators.json_leaves import with_leaves
from variantlake.operators.pseudonyms import pivot_replies
from variantlake.sources.resource_store import CENTRAL_KEY
from variantlake.sources.scratch import stage

PROFILE_FACTS = ["gender", "code", "onset_age"]
_REFERENCE_FIELDS = ["subject", "focus", "extension"]


def build_patient_profiles(store: DataFrame) -> DataFrame:
    """Return the chart counts, gender, diagnosis and onset age for each identifier value (`patient_id`)."""
    return build_profiles_from_members(chart_members(store, PROFILE_FACTS))


def build_profiles_from_members(members: DataFrame) -> DataFrame:
    """Build patient profiles from `chart_members` output that includes the PROFILE_FACTS columns.

    The diagnosis comes from the labelled Condition with the earliest onset, and the gender from
    the Patient with the lowest id.
    """
    members = members.withColumn(
        "label", when(col("resource_type") == "Condition", normalize_diagnosis("code"))
    )
    onset = struct(
        isnull("onset_age").alias("is_undated"), "onset_age", "resource_id", "label"
    )
    patients = aggregate_by_patient(
        members,
        [],
        gender=F.max("gender"),
        onset=F.min(when(isnotnull("label"), onset)),
    )
    charts = aggregate_by_chart(
        patients, [], gender=min_by("gender", "patient_key"), onset=F.min("onset")
    )
    profiles = charts.select(
        "*", col("onset.label").alias("diagnosis"), "onset.onset_age"
    ).drop("onset")
    return profiles.withColumnRenamed("local_id", "patient_id")


def get_patient_diagnoses(store: DataFrame) -> DataFrame:
    """Return patient_id, gender and diagnosis without reading Observations or Specimens."""
    profiles = build_patient_profiles(
        store.where(col("resource_type").isin("Patient", "Condition"))
    )
    return lookup_side(profiles.select("patient_id", "gender", "diagnosis"))


def get_labelled_conditions(store: DataFrame) -> DataFrame:
    """Return each Condition with its label, its onset age and the stored Patient it references, if any."""
    conditions = read_resources(
        store, ["code", "onset_age", "subject"], ["Condition"]
    ).select(
        col("resource_id").alias("condition_id"),
        normalize_diagnosis("code").alias("label"),
        "onset_age",
        extract_referenced_id("subject", "Patient").alias("patient_key"),
    )
    patients = read_resources(store, ["gender"], ["Patient"]).select(
        col("resource_id").alias("patient_resource_id"), "gender"
    )
    return conditions.join(
        patients, col("patient_key") == col("patient_resource_id"), "left"
    ).select(
        "condition_id",
        "label",
        (~col("label").isin(*DIAGNOSES)).alias("is_custom"),
        "onset_age",
        "patient_resource_id",
        "gender",
    )


def extract_measurements(store: DataFrame) -> DataFrame:
    """Explode Observations into one row per component. Those without components get one row with component_no 0."""
    observations = read_resources(
        store, ["subject", "code", "value", "components"], ["Observation"]
    )
    return observations.select(
        "*", posexplode_outer("components").alias("position", "component")
    ).select(
        col("resource_id").alias("observation_id"),
        coalesce(col("position") + 1, lit(0)).alias("component_no"),
        col("subject").alias("subject_reference"),
        col("code").alias("observation_code"),
        col("value").alias("observation_value"),
        first_code(col("component.code")).alias("component_code"),
        first_code(col("component.valueCodeableConcept")).alias("component_value"),
        col("component.valueQuantity.value").alias("quantity"),
        "component.valueQuantity.unit",
    )


def find_dangling_references(store: DataFrame) -> DataFrame:
    """Find subject, focus and extension references that don't resolve to a stored resource."""
    dependents = read_resources(store, _REFERENCE_FIELDS, DEPENDENT_TYPES).withColumn(
        "subject", array("subject")
    )
    references = (
        dependents.unpivot(CENTRAL_KEY, _REFERENCE_FIELDS, "field", "references")
        .select(*CENTRAL_KEY, "field", explode("references").alias("reference"))
        .where(isnotnull("reference"))
    )
    stored_urls = store.select(build_resource_url(*CENTRAL_KEY).alias("reference"))
    return (
        references.join(stored_urls, "reference", "left_anti")
        .groupBy(*CENTRAL_KEY, "field", "reference")
        .agg(count("*").alias("occurrences"))
    )


def find_leaked_local_ids(store: DataFrame, replies: DataFrame) -> DataFrame:
    """Find JSON paths whose string value, split on slashes and underscores, contains any site's local id."""
    local_ids = stage(
        pivot_replies(replies)
        .where(col("local_id") != "")
        .groupBy("local_id")
        .agg(collect_sorted_set("partner_id").alias("partner_ids"))
    )
    leaves = with_leaves(store, "resource_json").select(*CENTRAL_KEY, inline("leaves"))
    token_array = split(replace(col("value").cast("string"), lit("_"), lit("/")), "/")
    string_leaves = leaves.where(schema_of_variant("value") == "STRING")
    tokens = string_leaves.select(
        *CENTRAL_KEY, "path", explode(token_array).alias("local_id")
    )
    # Most tokens are words like "Patient". Ids have few (length, first character) signatures, so filter on those before the shuffle.
    signature = F.hash(octet_length("local_id"), F.ascii("local_id")).alias("form")
    candidates = tokens.select("*", signature).join(
        stage(local_ids.select(signature).distinct()), "form", "left_semi"
    )
    return (
        candidates.join(local_ids, "local_id")
        .select(*CENTRAL_KEY, "path", "local_id", "partner_ids")
        .distinct()
    )


def trace_specimen_lineage(store: DataFrame) -> DataFrame:
    """Follow each Specimen's parent references to its root Specimen."""
    parent_ref = find_first(
        "extension", lambda reference: reference.startswith("Specimen/")
    )
    edges = read_resources(store, ["extension"], ["Specimen"]).select(
        "resource_id", extract_referenced_id(parent_ref, "Specimen")
    )
    lineage = resolve_roots(edges.toDF("node", "link")).withColumn(
        "depth", col("depth").cast("int")
    )
    return lineage.toDF("specimen_id", "parent_id", "status", "root_id", "depth")
