"""FHIR transaction bundle assembly and incremental publishing of new or changed charts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    current_timestamp,
    isnull,
    lit,
    max_by,
    when,
)

from variantlake.functions.text import content_hash, collect_sorted_set
from variantlake.sources.outputs import Outputs

_JOURNAL_SCHEMA = "bundle_id string, bundle_json string, reason string, run_no int, run_name string, sent_at timestamp"


def transaction(entries: Column) -> Column:
    """Build the JSON of a transaction bundle, without a bundle id, from an array of JSON entries."""
    prefix = '{"resourceType":"Bundle","type":"transaction","entry":['
    return concat(lit(prefix), array_join(entries, ","), lit("]}"))


def build_transaction_bundles(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate `entry` rows into one transaction bundle per key, with no size limit.

    `bundle_id` is a content hash, so it is stable across runs and does not expose local ids.
    """
    bundles = entries.groupBy(*key).agg(
        transaction(collect_sorted_set("entry")).alias("bundle_json")
    )
    return bundles.select(
        *key, content_hash("bundle_json").alias("bundle_id"), "bundle_json"
    )


def without_local_keys(bundles: DataFrame) -> DataFrame:
    """Select only the bundle columns that receivers need. Receivers must apply bundles in `run_no` order."""
    return bundles.select("partner_id", "run_no", "bundle_id", "bundle_json")


class ChartOutbox:
    """Outbox table `outgoing/<name>`, backed by a site-local journal of every chart version sent.

    Each run first appends the changed bundles to the journal, then derives the outgoing rows from the
    journal using `pack`. If a run fails between these steps, the next run publishes its bundles, even
    if the charts have changed again.
    """

    def __init__(
        self,
        out: Outputs,
        name: str,
        key: Sequence[str],
        pack: Callable[[DataFrame], DataFrame] = without_local_keys,
    ):
        self.key = list(key)
        self.pack = pack
        self.journal_name = f"{name}_by_{key[-1]}"
        schema = ", ".join([*(f"{column} string" for column in key), _JOURNAL_SCHEMA])
        self.journal = out.table(f"site/sent/{self.journal_name}", schema)
        self.outgoing = out.table(f"outgoing/{name}")

    def send(self, bundles: DataFrame, run_name: str | None = None) -> None:
        """Publish new or changed bundles from `build_transaction_bundles`. Named runs are idempotent."""

        def find_changed_bundles(journal: DataFrame) -> DataFrame:
            last_sent = journal.groupBy(*self.key).agg(
                max_by("bundle_id", "run_no").alias("last_id")
            )
            changed = bundles.join(last_sent, self.key, "left").where(
                ~col("bundle_id").eqNullSafe(col("last_id"))
            )
            return changed.select(
                *self.key,
                "bundle_id",
                "bundle_json",
                when(isnull("last_id"), "new").otherwise("changed").alias("reason"),
                lit(len(self.journal.versions()) + 1).alias("run_no"),
                lit(run_name).cast("string").alias("run_name"),
                current_timestamp().alias("sent_at"),
            )

        self.journal.append_derived(find_changed_bundles, run_name or "")
        published_labels = {version.label for version in self.outgoing.versions()}
        for version in self.journal.versions():
            label = f"{self.journal_name}-{version.number}"
            if version.mode == "append" and label not in published_labels:
                self.outgoing.append(self.pack(self.journal.added_by(version)), label)
