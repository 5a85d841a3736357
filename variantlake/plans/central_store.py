"""Warehouse jobs on the central, pseudonymised clinical store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from variantlake.operators import clinical
from variantlake.operators.messages import explode_task_items
from variantlake.operators.receiving import (
    extract_clinical_writes,
    find_write_conflicts,
)
from variantlake.operators.resource_history import ResourceHistory, get_versions_as_of
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs
from variantlake.sources.resource_store import CENTRAL_KEY, open_central_store
from variantlake.sources.scratch import job, stage
from variantlake.sources.tables import DataDir, read_table, read_tables


def _read_central_store(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "central_resources")


@job
def central_fhir_upsert(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert the received transactions into the central store, keeping the latest write for each resource.

    Writes the merged store to `warehouse/clinical` as a snapshot plus subsequent writes, and bundles that
    aren't valid transactions to `quarantine/bundles`. Returns the stored resources with their put counts.
    """
    out = Outputs(spark, out_dir)
    items = explode_task_items(
        read_table(spark, data_dir, "broker_tasks"), ["exchange_json"], kind="Fhir"
    )
    bundle_columns = [
        "delivery_id",
        "item_no",
        "sender",
        "received_at",
        "entries",
        "is_transaction",
    ]
    bundles = stage(items.select(*bundle_columns))
    store = open_central_store(out, _read_central_store(spark, data_dir))
    run_concurrently(
        spark,
        lambda: store.upsert(extract_clinical_writes(bundles)),
        lambda: out.table("quarantine/bundles").replace(
            bundles.where(~col("is_transaction"))
        ),
    )
    return store.publish().select(
        *CENTRAL_KEY,
        col("write_count").alias("put_count"),
        col("source_id").alias("last_delivery_id"),
        "resource_json",
    )


@job
def central_write_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find resources written by multiple senders or reassigned from one patient to another.

    Sites choose their logical ids independently, but the central store upserts by type and id alone,
    so one site can silently overwrite another's record. Checks the deliveries in broker_tasks and
    backfill_tasks, and also counts the stored version as an owner.
    """
    tasks, backfill = read_tables(spark, data_dir, "broker_tasks", "backfill_tasks")
    items = explode_task_items(
        tasks.union(backfill), ["identifiers", "subject"], kind="Fhir"
    )
    return find_write_conflicts(items, _read_central_store(spark, data_dir))


@job
def central_resource_history(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    moment: datetime | None = None,
) -> DataFrame:
    """Maintain the version history of every central resource, for auditing overwrites and point-in-time queries.

    Incrementally loads deliveries from broker_tasks and backfill_tasks into `warehouse/history`. A write
    creates a version unless the exchange fields are unchanged. Returns all versions with their sender, task,
    validity interval and count of no-op writes, or only the versions valid at `moment` if it is given.
    """
    history = ResourceHistory(
        Outputs(spark, out_dir), _read_central_store(spark, data_dir)
    )
    history.load(read_tables(spark, data_dir, "broker_tasks", "backfill_tasks"))
    return (
        get_versions_as_of(history.read(), moment.replace(tzinfo=moment.tzinfo or UTC))
        if moment
        else history.read()
    )


@job
def central_dangling_references(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find references that don't resolve to a stored resource."""
    return clinical.find_dangling_references(_read_central_store(spark, data_dir))


@job
def central_leak_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Scan the entire central store for leaked local ids from any site."""
    return clinical.find_leaked_local_ids(
        _read_central_store(spark, data_dir),
        read_table(spark, data_dir, "linkage_replies"),
    )


@job
def observation_components(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Flatten nested Observations into one row per measurement. Writes `lake/measurements`."""
    return (
        Outputs(spark, out_dir)
        .table("lake/measurements")
        .replace(clinical.extract_measurements(_read_central_store(spark, data_dir)))
    )


@job
def condition_diagnoses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Label each Condition with a study diagnosis or its own text, and include onset age and patient gender."""
    return clinical.get_labelled_conditions(_read_central_store(spark, data_dir))


@job
def specimen_lineage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Trace each Specimen to its root specimen, and flag dangling or cyclic parent references."""
    return clinical.trace_specimen_lineage(_read_central_store(spark, data_dir))
