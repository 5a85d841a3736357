"""Site jobs that load, query and profile the identifiable clinical store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from variantlake.operators import charts, site_store
from variantlake.operators.frames import salted_join
from variantlake.operators.typed_store import TypedStore
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs
from variantlake.sources.resource_store import SITE_KEY, open_site_store
from variantlake.sources.scratch import job, stage
from variantlake.sources.tables import DataDir, read_table


def _read_site_store(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "site_resources")


@job
def site_store_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert the pushed XML transactions into the site stores, then return a summary of every resource.

    Each file is applied atomically. Writes the store to `site/store` as a snapshot plus subsequent
    writes, and rejected files to `site/push_quarantine`.
    """
    out = Outputs(spark, out_dir)
    pushed_bundles = stage(
        site_store.parse_pushed_bundles(read_table(spark, data_dir, "pushed_bundles"))
    )
    store = open_site_store(out, _read_site_store(spark, data_dir))
    run_concurrently(
        spark,
        lambda: store.upsert(site_store.extract_pushed_writes(pushed_bundles)),
        lambda: out.table("site/push_quarantine").replace(
            pushed_bundles.where(isnotnull("refusal")).drop("entries")
        ),
    )
    return site_store.describe_resources(store.publish())


@job
def fhir_whitelist(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """De-identify each resource by keeping only the exchange fields, and return its status.

    Writes de-identified resources to `site/exchange_resources`, malformed ones to
    `site/resource_quarantine`, and counts of all dropped resources to `site/dropped_resources`.
    """
    out = Outputs(spark, out_dir)
    resources = stage(site_store.apply_whitelist(_read_site_store(spark, data_dir)))
    status = col("status")
    dropped = resources.where(status != "kept")
    outputs = {
        "site/exchange_resources": resources.where(status == "kept").select(
            *SITE_KEY, "exchange_json"
        ),
        "site/resource_quarantine": resources.where(status == "malformed").select(
            *SITE_KEY, "resource_json"
        ),
        "site/dropped_resources": dropped.groupBy(
            "partner_id", "resource_type", "status"
        ).count(),
    }
    out.replace_all(outputs)
    return resources.drop("resource_json")


@job
def fhir_field_census(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every field in the raw clinical JSON and flag those that would be exported from the site."""
    return site_store.profile_json_paths(_read_site_store(spark, data_dir))


@job
def patient_identifier_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count Patients and identifiers per site, to size a full export and reconcile it afterwards."""
    return charts.count_identifiers(
        charts.get_site_patients(_read_site_store(spark, data_dir))
    )


@job
def site_store_columnar(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Convert the JSON stores to nested Parquet in `site/typed_resources`, with one column per exchange field.

    Returns each resource read back from that table, with its identifier values, codes, references and numbers.
    """
    typed_store = TypedStore(Outputs(spark, out_dir))
    typed_store.replace(_read_site_store(spark, data_dir))
    return typed_store.describe()


def _load_typed_store(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None
) -> TypedStore:
    typed_store = TypedStore(Outputs(spark, out_dir))
    if not typed_store.table.versions():
        typed_store.replace(_read_site_store(spark, data_dir))
    return typed_store


@job
def columnar_identifier_counts(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    partner_id: str | None = None,
) -> DataFrame:
    """Compute `patient_identifier_counts` for one or all sites, reading only identifier values and no JSON.

    Counts reflect the last `site_store_columnar` run in `out_dir`. If there is none, the conversion runs first.
    """
    return charts.count_identifiers(
        _load_typed_store(spark, data_dir, out_dir).patients(partner_id)
    )


@job
def columnar_identifiers(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    partner_id: str | None = None,
) -> DataFrame:
    """List distinct identifier values for one or all sites, pruning columns as `columnar_identifier_counts` does."""
    return _load_typed_store(spark, data_dir, out_dir).identifier_values(partner_id)


@job
def patient_lookup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Look up each requested id in its site's store, by identifier and by logical id."""
    return charts.look_up_patients(
        read_table(spark, data_dir, "export_requests"),
        _read_site_store(spark, data_dir),
    )


@job
def patient_raw_chart(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Fetch the unmodified chart for each requested identifier, including names and notes, for on-site use.

    `requests` defaults to the `export_requests` table. Writes one searchset bundle per request
    to `site/raw_charts`, and returns one row per request and resource.
    """
    if requests is None:
        requests = read_table(spark, data_dir, "export_requests")
    chart_resources = stage(
        charts.raw_charts(requests, _read_site_store(spark, data_dir))
    )
    Outputs(spark, out_dir).table("site/raw_charts").replace(
        charts.build_searchset_bundles(requests, chart_resources)
    )
    joined = salted_join(
        requests, chart_resources, ["partner_id", "local_id"], "request_id"
    )
    return joined.select("request_id", *chart_resources.drop("local_id").columns)


@job
def patient_everything(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each Patient with the Conditions, Observations and Specimens that reference it as their subject."""
    return charts.get_patient_everything(_read_site_store(spark, data_dir))


@job
def patient_identity_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster Patients linked by shared identifiers, to find people who would get multiple pseudonyms."""
    return charts.cluster_patient_identities(_read_site_store(spark, data_dir))
