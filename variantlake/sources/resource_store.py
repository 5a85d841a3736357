"""A store of FHIR resources into which transactions are upserted."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from variantlake.sources.outputs import Outputs, empty_frame

CENTRAL_KEY = ["resource_type", "resource_id"]
SITE_KEY = ["partner_id", *CENTRAL_KEY]
_VERSION_COLUMNS = ["last_updated", "resource_json"]
_SOURCE_COLUMNS = ["source_id", "item_no"]


class ResourceStore:
    """A merge-on-read store consisting of the initial resources and a log of subsequent writes.

    Each write has the store's columns, plus `source_id` and `item_no` to identify its source message. The
    latest write replaces the entire resource. Logging cost is proportional to the batch size, and each
    batch is a single commit, so readers never see a partial transaction.
    """

    def __init__(self, out: Outputs, name: str, start: DataFrame, key: Sequence[str]):
        self.start = start
        self.key = list(key)
        write_schema = start.select(
            "*", lit(0).cast("bigint").alias("source_id"), lit(0).alias("item_no")
        ).schema
        self.log = out.table(f"{name}/writes", write_schema)
        self.merged = out.table(
            f"{name}/resources", self._unwritten(start).schema.toNullable()
        )

    def upsert(self, writes_df: DataFrame) -> None:
        """Append only the writes that aren't already logged, so replaying the same messages is idempotent."""
        self.log.append_unseen(writes_df, [*_SOURCE_COLUMNS, *self.key])

    def upsert_batch(self, writes_df: DataFrame, batch_label: str) -> DataFrame:
        """Append a micro-batch to the log unless it is already committed, and return its logged rows."""
        return self.log.append(writes_df, batch_label)

    def resources(self, before: str | None = None) -> DataFrame:
        """Return the result of `read` without the write metadata columns."""
        return self.read(before).select(*self.start.columns)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current resources, or those before a batch, with `write_count` and the latest `source_id`."""
        if before is not None or not self.merged.versions():
            return self._fold(self._unwritten(self.start), self.log.read(before=before))
        snapshot_df, merged_version = self._snapshot()
        return self._fold(snapshot_df, self._logged_after(merged_version))

    def publish(self, growth_threshold: float = 0.25) -> DataFrame:
        """Return the current resources, first merging the log into a new snapshot if needed.

        A snapshot is written if none exists or pending writes exceed `growth_threshold` times its row count.
        Until then, writes are merged on read. This bounds write amplification regardless of the store's size.
        """
        (snapshot_df, merged_version), log_version = self._snapshot(), len(
            self.log.versions()
        )
        writes_df = self._logged_after(merged_version, log_version)
        if (
            self.merged.versions()
            and writes_df.count() <= growth_threshold * snapshot_df.count()
        ):
            return self._fold(snapshot_df, writes_df)
        return self.merged.replace(
            self._fold(snapshot_df, writes_df), self._next_label(log_version)
        )

    def rewrite(self, transform_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Transform all current resources and atomically commit a new snapshot. Later writes apply on top of it."""
        (snapshot_df, merged_version), log_version = self._snapshot(), len(
            self.log.versions()
        )
        self.merged.replace(
            transform_fn(
                self._fold(snapshot_df, self._logged_after(merged_version, log_version))
            ),
            self._next_label(log_version),
        )

    def _next_label(self, log_version: int) -> str:
        return f"log-{log_version}-snapshot-{len(self.merged.versions()) + 1}"

    def _snapshot(self) -> tuple[DataFrame, int]:
        """Return the latest snapshot (the initial resources if there is none) and the last log version it includes."""
        if not (versions := self.merged.versions()):
            return self._unwritten(self.start), 0
        return self.merged.added_by(versions[-1]), int(versions[-1].label.split("-")[1])

    def _logged_after(
        self, after_version: int, end_version: int | None = None
    ) -> DataFrame:
        appends = [
            version
            for version in self.log.versions()[after_version:end_version]
            if version.mode == "append"
        ]
        return (
            self.log.added_by(*appends)
            if appends
            else empty_frame(self.log.spark, self.log.start.schema)
        )

    def _unwritten(self, resources_df: DataFrame) -> DataFrame:
        default_metadata = {
            "source_id": lit(None).cast("bigint"),
            "item_no": lit(0),
            "write_count": lit(0).cast("bigint"),
        }
        return resources_df.select(*self.key, *_VERSION_COLUMNS).withColumns(
            default_metadata
        )

    def _fold(self, snapshot_df: DataFrame, writes_df: DataFrame) -> DataFrame:
        """Upsert writes into a snapshot. Any write replaces a resource with no prior writes, regardless of timestamp."""
        updated_keys_df = writes_df.select(*self.key).distinct()
        prior_writes_df = snapshot_df.where(col("write_count") > 0).join(
            updated_keys_df, self.key, "left_semi"
        )
        latest_write = max_by(
            struct(*_VERSION_COLUMNS, *_SOURCE_COLUMNS),
            struct("last_updated", *_SOURCE_COLUMNS),
        )
        upserted_df = (
            prior_writes_df.unionByName(writes_df.withColumn("write_count", lit(1)))
            .groupBy(*self.key)
            .agg(
                latest_write.alias("latest"), F.sum("write_count").alias("write_count")
            )
        )
        return upserted_df.select(*self.key, "latest.*", "write_count").unionByName(
            snapshot_df.join(updated_keys_df, self.key, "left_anti")
        )


def open_central_store(out: Outputs, start: DataFrame) -> ResourceStore:
    """Open the warehouse's pseudonymised store, persisting new writes in the output folder."""
    return ResourceStore(out, "warehouse/clinical", start, CENTRAL_KEY)


def open_site_store(out: Outputs, start: DataFrame) -> ResourceStore:
    """Open the sites' identifiable stores, persisting new writes in the output folder."""
    return ResourceStore(out, "site/store", start, SITE_KEY)
