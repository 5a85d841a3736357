"""Incrementally sync the site stores to the warehouse's clinical store."""

from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    sort_array,
)

from variantlake.functions.text import content_hash
from variantlake.operators import chart_export, charts, site_store
from variantlake.operators.chart_export import is_created
from variantlake.operators.messages import (
    bundle_task_id,
    explode_task_items,
    create_task_outbox,
)
from variantlake.operators.pseudonyms import LOCAL_ID_KEY
from variantlake.operators.receiving import extract_clinical_writes
from variantlake.operators.warehouse import Warehouse
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs
from variantlake.sources.resource_store import SITE_KEY, open_site_store
from variantlake.sources.scratch import cleaning_up, stage


class ChartSync:
    """Syncs charts, persisting all state in one output folder so that each run can be a separate application.

    `resources` is the initial snapshot of the site store, and `pseudonyms` is the current pseudonym mapping.
    """

    def __init__(
        self,
        out: Outputs,
        resources: DataFrame,
        pseudonyms: DataFrame,
        sites: DataFrame,
    ):
        self.out, self.pseudonyms = out, pseudonyms
        self.store = open_site_store(out, resources)
        self.outbox = create_task_outbox(out, sites)
        self.central = Warehouse(out).clinical
        self.taken = out.table("site/sync_files", "file_id bigint")
        self.failures = out.table("site/sync_failures")

    def run(
        self, run_name: str, pushed_files: DataFrame, everything: bool = False
    ) -> None:
        """Ingest newly pushed XML files, send the changed charts, and upsert them into the central store.

        Only charts affected by the files are rebuilt, so a run costs little more than a scan of the store.
        Set `everything` for a full refresh on the first run and after pseudonyms change. Files claimed by
        an earlier run are skipped. An interrupted run can be retried under the same name. Any additional
        files passed to the retry are processed as separate runs, named `<run_name>_2` and so on.
        """
        for label in chain([run_name], (f"{run_name}_{number}" for number in count(2))):
            if any(version.label == label for version in self.failures.versions()):
                continue
            was_interrupted = any(
                version.label == label for version in self.taken.versions()
            )
            new_file_ids = pushed_files.select("file_id").join(
                self.taken.read(), "file_id", "left_anti"
            )
            if label == run_name or was_interrupted or not new_file_ids.isEmpty():
                # Commit the run's file list first, so a retry can't mix newer files into a partially written run.
                self._load(
                    label,
                    pushed_files.join(
                        self.taken.append(new_file_ids, label), "file_id", "left_semi"
                    ),
                    everything,
                )
            if not was_interrupted:
                return

    def _load(self, run_name: str, pushed_files: DataFrame, everything: bool) -> None:
        with cleaning_up(self.out.spark):
            parsed_bundles = stage(site_store.parse_pushed_bundles(pushed_files))
            rejected_bundles = parsed_bundles.where(isnotnull("refusal")).drop(
                "entries"
            )
            writes, _ = run_concurrently(
                self.out.spark,
                lambda: self.store.upsert_batch(
                    site_store.extract_pushed_writes(parsed_bundles), run_name
                ),
                lambda: self.out.table("site/push_quarantine").append(
                    rejected_bundles, run_name
                ),
            )
            members, statuses = (
                self._all_charts()
                if everything
                else self._touched_charts(writes, run_name)
            )
            entries = chart_export.build_chart_entries(
                statuses.where(is_created()), members
            )
            self.outbox.send(chart_export.build_chart_bundles(entries), run_name)
            self._apply_tasks()
            failed_exports = statuses.where(~is_created()).select(
                lit(run_name).alias("run_name"), *LOCAL_ID_KEY, "status"
            )
            self.failures.append(failed_exports, run_name)

    def sent_charts(self) -> DataFrame:
        """Return every chart sent by any run, with the resource count and content hash of its outgoing task."""
        resources = sort_array(arrays_zip("entries.request", "entries.resource"))[
            "resource"
        ]
        tasks = explode_task_items(
            self.outbox.outgoing.read(), ["exchange_json"]
        ).select(
            "task_id",
            col("entry_count").cast("bigint").alias("resource_count"),
            content_hash(concat_ws("\n", resources["exchange_json"], lit(""))).alias(
                "chart_hash"
            ),
        )
        journal = self.outbox.journal.read().select(
            "run_name", *LOCAL_ID_KEY, "reason", bundle_task_id().alias("task_id")
        )
        return (
            journal.join(self.pseudonyms, LOCAL_ID_KEY, "left")
            .join(tasks.distinct(), "task_id")
            .select(
                "run_name",
                *LOCAL_ID_KEY,
                "reason",
                "pseudonym",
                "resource_count",
                "chart_hash",
            )
        )

    def _all_charts(self) -> tuple[DataFrame, DataFrame]:
        members = stage(chart_export.build_exchange_members(self.store.resources()))
        return members, stage(
            chart_export.compute_export_status(members, self.pseudonyms).where(
                "has_chart"
            )
        )

    def _touched_charts(
        self, writes: DataFrame, batch_label: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return chart members and statuses for all ids of each written resource's current and previous Patient."""
        current = self.store.resources()
        previous_versions = self.store.resources(before=batch_label).join(
            writes, SITE_KEY, "left_semi"
        )
        affected_members = stage(
            charts.chart_members(
                previous_versions.unionByName(writes.select(*current.columns))
            )
        )
        patient_keys = affected_members.select(
            "partner_id", col("patient_key").alias("resource_id")
        )
        affected_patients = charts.get_site_patients(
            current.join(patient_keys, patient_keys.columns, "left_semi")
        ).drop("resource_id")
        ids = affected_patients.union(
            affected_members.select(*affected_patients.columns)
        )
        ids = stage(
            ids.select(
                "partner_id", explode("identifiers").alias("local_id")
            ).distinct()
        )
        members = stage(
            chart_export.build_exchange_members(
                charts.get_patient_resources(
                    charts.find_patients_by_identifier(ids, current), current
                )
            )
        )
        pseudonyms = self.pseudonyms.join(ids, LOCAL_ID_KEY, "left_semi")
        return members, stage(
            chart_export.with_export_status(
                ids, chart_export.compute_export_status(members, pseudonyms)
            )
        )

    def _apply_tasks(self) -> None:
        applied_labels = {version.label for version in self.central.log.versions()}
        for outbox_version in self.outbox.outgoing.versions():
            if (
                outbox_version.mode == "append"
                and outbox_version.label not in applied_labels
            ):
                items = explode_task_items(
                    self.outbox.outgoing.added_by(outbox_version), ["exchange_json"]
                )
                self.central.upsert_batch(
                    extract_clinical_writes(items), outbox_version.label
                )
