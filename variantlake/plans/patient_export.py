"""Site jobs that export clinical records as pseudonymised FHIR transactions.

Each job writes its bundles under `outgoing/`, without local key columns, and its reports under `site/`.
Rerunning a full export into the same folder sends only the charts that changed since they were last sent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from variantlake.functions.text import content_hash, format_utc_month
from variantlake.operators import chart_export, charts, messages
from variantlake.operators.chart_export import (
    PATIENT,
    build_chart_bundles,
    build_chart_entries,
    is_created,
)
from variantlake.operators.chart_sync import ChartSync
from variantlake.operators.frames import lookup_side
from variantlake.operators.pseudonyms import LOCAL_ID_KEY, pseudonym_map
from variantlake.operators.transactions import ChartOutbox, without_local_keys
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job, stage, stage_all
from variantlake.sources.tables import DataDir, read_table, read_tables


def _stage_members_and_pseudonyms(
    spark: SparkSession, data_dir: DataDir
) -> list[DataFrame]:
    store, replies = read_tables(spark, data_dir, "site_resources", "linkage_replies")
    return stage_all(chart_export.build_exchange_members(store), pseudonym_map(replies))


@job
def patient_export_all(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Export the chart for every identifier at every site, and return the exported resources.

    Only the identifier itself is pseudonymised; `patient_export_strict` also replaces logical ids. Writes
    exported ids to `site/exported_ids`, failed ids with their reason to `site/export_failures`,
    and counts of both to `site/export_summary`.
    """
    out = Outputs(spark, out_dir)
    members, pseudonyms = _stage_members_and_pseudonyms(spark, data_dir)
    ids = stage(
        chart_export.compute_export_status(members, pseudonyms).where("has_chart")
    )
    summary = ids.groupBy("partner_id").agg(
        count_if(is_created()).alias("exported_count"),
        count_if(~is_created()).alias("failed_count"),
        lit(True).alias("exported_all"),
    )

    def send_bundles() -> DataFrame:
        entries = stage(
            build_chart_entries(ids.where(is_created()), members).drop("identifiers")
        )
        ChartOutbox(out, "bundles", LOCAL_ID_KEY).send(build_chart_bundles(entries))
        return entries

    entries, *_ = run_concurrently(
        spark,
        send_bundles,
        lambda: out.table("site/exported_ids").replace(
            ids.where(is_created()).select(*LOCAL_ID_KEY, "pseudonym")
        ),
        lambda: out.table("site/export_failures").replace(
            ids.where(~is_created()).select(*LOCAL_ID_KEY, "status")
        ),
        lambda: out.table("site/export_summary").replace(summary),
    )
    return entries


@job
def patient_outbox(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Package each exportable identifier's chart as a warehouse task, and summarise each task's contents.

    Writes `outgoing/bundle_tasks`, with one task per chart regardless of size.
    """
    members, pseudonyms = _stage_members_and_pseudonyms(spark, data_dir)
    entries = build_chart_entries(
        chart_export.compute_export_status(members, pseudonyms).where(is_created()),
        members,
    )
    outbox = messages.create_task_outbox(
        Outputs(spark, out_dir), read_table(spark, data_dir, "partner_sites")
    )
    outbox.send(build_chart_bundles(entries))
    return messages.describe_bundle_tasks(outbox.outgoing.read())


@job
def patient_export_by_id(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Process single-patient export requests, read from the export_requests table by default.

    Each successful request gets its own bundle. The outcome of every request is returned and
    written to `site/request_summary`.
    """
    out = Outputs(spark, out_dir)
    if requests is None:
        requests = read_table(spark, data_dir, "export_requests")
    store, replies = read_tables(spark, data_dir, "site_resources", "linkage_replies")
    members = stage(
        chart_export.build_exchange_members(
            charts.get_patient_resources(
                charts.find_patients_by_identifier(requests, store), store
            )
        )
    )
    statuses = chart_export.compute_export_status(members, pseudonym_map(replies))
    request_statuses = stage(
        chart_export.with_export_status(
            requests.select("request_id", *LOCAL_ID_KEY), statuses
        )
    )
    # Deduplicate so that each chart is built once, even if it is requested several times.
    created = request_statuses.where(is_created())
    entries = stage(
        build_chart_entries(
            created.select(*LOCAL_ID_KEY, "pseudonym").distinct(), members
        )
    )

    def send_bundles() -> None:
        bundles = (
            created.select("request_id", *LOCAL_ID_KEY)
            .join(build_chart_bundles(entries), LOCAL_ID_KEY)
            .drop("local_id")
        )
        out.table("outgoing/requested_bundles").append_unseen(bundles, ["request_id"])

    summary = chart_export.summarize_requests(request_statuses, entries)
    _, saved_summary = run_concurrently(
        spark, send_bundles, lambda: out.table("site/request_summary").replace(summary)
    )
    return saved_summary.drop("local_id", "exported_all")


@job
def patient_export_by_logical_id(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Process export requests by Patient logical id, read from the export_requests table by default.

    Each bundle contains one Patient and its dependent resources, and is written to `outgoing/record_bundles`.
    Only one identifier value is pseudonymised: the one matching the logical id, or the first if none matches.
    Returns each request's status and, on success, the pseudonym, the request URLs and the exported Patient.
    """
    if requests is None:
        requests = read_table(spark, data_dir, "export_requests")
    store, replies = read_tables(spark, data_dir, "site_resources", "linkage_replies")
    request_keys = requests.select(
        "request_id", "partner_id", col("local_id").alias("resource_id")
    )
    members = stage(
        chart_export.build_exchange_members(
            charts.get_patient_resources(request_keys, store)
        )
    )
    records = stage(chart_export.compute_record_status(members, pseudonym_map(replies)))
    bundles = stage(chart_export.record_bundles(records, members))

    request_keys = request_keys.withColumnRenamed("resource_id", "patient_key")
    outgoing_bundles = request_keys.join(bundles, PATIENT).select(
        "partner_id",
        "request_id",
        content_hash("bundle_json").alias("bundle_id"),
        "bundle_json",
    )
    Outputs(spark, out_dir).table("outgoing/record_bundles").append_unseen(
        outgoing_bundles, ["request_id"]
    )
    outcomes = records.select(*PATIENT, "status").join(bundles, PATIENT, "left")
    status = coalesce("status", lit("FhirPatientNotFound")).alias("status")
    return request_keys.join(
        lookup_side(outcomes.drop("bundle_json")), PATIENT, "left"
    ).select(
        "request_id", "partner_id", status, "pseudonym", "request_urls", "patient_json"
    )


@job
def patient_export_strict(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Export each Patient, pseudonymising all its identifiers, its logical id and the references to it.

    Bundles that still contain a local id in any string are withheld and listed in `site/patient_quarantine`,
    along with those that can't be exported at all. Returns each Patient's status.
    """
    out = Outputs(spark, out_dir)
    members, pseudonyms = _stage_members_and_pseudonyms(spark, data_dir)
    patients = stage(chart_export.build_strict_patients(members, pseudonyms))
    entries = stage(chart_export.build_strict_entries(patients, members))
    outcomes = chart_export.compute_strict_outcomes(patients, entries)
    # Deduplicate, because two records for the same person can produce identical bundles.
    outbox = ChartOutbox(
        out, "bundles", PATIENT, lambda bundles: without_local_keys(bundles).distinct()
    )
    run_concurrently(
        spark,
        lambda: outbox.send(chart_export.build_strict_bundles(entries)),
        lambda: out.table("site/patient_quarantine").replace(
            outcomes.where(~is_created())
        ),
    )
    return outcomes


@job
def clinical_sync(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Run a full export of the stores, then load pushed files in monthly batches and send only each batch's changes.

    Writes the stores to `site/store`, rejected files to `site/push_quarantine`, ids that can't be exported
    to `site/sync_failures` and tasks to `outgoing/bundle_tasks`, and applies the tasks to an initially empty
    `warehouse/clinical`. Safe to rerun: late-arriving files for an already processed month create additional
    runs, `YYYY-MM_2` and so on. Returns the charts sent in each run, marked as new or changed.
    """
    store, pushed_bundles, replies = read_tables(
        spark, data_dir, "site_resources", "pushed_bundles", "linkage_replies"
    )
    sites = read_table(spark, data_dir, "partner_sites")
    sync = ChartSync(
        Outputs(spark, out_dir), store, stage(pseudonym_map(replies)), sites
    )
    sync.run("initial", pushed_bundles.limit(0), everything=True)
    month_col = format_utc_month("pushed_at")
    for (month,) in sorted(pushed_bundles.select(month_col).distinct().collect()):
        sync.run(month, pushed_bundles.where(month_col == month))
    return sync.sent_charts()
