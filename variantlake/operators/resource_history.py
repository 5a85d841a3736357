"""Version history (SCD Type 2) of the resources in the central store."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sha2,
    struct,
    unix_seconds,
    when,
)

from variantlake.functions.fhir import stored_facts
from variantlake.functions.text import coalesce_false
from variantlake.operators.frames import evaluate_once, lookup_side
from variantlake.operators.messages import explode_task_items
from variantlake.sources.outputs import Outputs
from variantlake.sources.resource_store import CENTRAL_KEY
from variantlake.sources.scratch import stage

_DELIVERY_KEY = ["table_no", "delivery_id", "item_no"]
_TIME_BUCKET_SECONDS = 3600


class ResourceHistory:
    """A log of all writes, and the version table derived from it.

    Each load appends the full history of only the affected resources in one commit, superseding their
    earlier histories, so deliveries can arrive arbitrarily late. `originals` are read in place.
    """

    def __init__(self, out: Outputs, originals: DataFrame):
        self.originals = originals.select(*CENTRAL_KEY, "resource_json")
        self.log = out.table("warehouse/history/writes")
        self.table = out.table("warehouse/history/versions")

    def load(self, task_tables: Sequence[DataFrame]) -> None:
        """Load the valid transactions that aren't logged yet. Timestamp ties are broken by table order."""
        numbered_tables = [
            tasks.withColumn("table_no", lit(table_no))
            for table_no, tasks in enumerate(task_tables)
        ]
        tasks = reduce(lambda a, b: a.union(b), numbered_tables)
        items = explode_task_items(tasks, ["exchange_json"], kind="Fhir").where(
            "is_transaction"
        )
        lineage_cols = [*_DELIVERY_KEY, "sender", "task_id", "received_at"]
        writes = items.select(*lineage_cols, inline("entries")).select(
            "resource_type",
            col("resource.id").alias("resource_id"),
            col("resource.exchange_json").alias("resource_json"),
            *lineage_cols,
        )
        self.log.append_unseen(writes, _DELIVERY_KEY)
        processed_labels = {version.label for version in self.table.versions()}
        for commit in self.log.versions():
            if (
                commit.mode == "append"
                and (label := f"load-{commit.number}") not in processed_labels
            ):
                affected_keys = lookup_side(
                    self.log.added_by(commit).select(*CENTRAL_KEY).distinct()
                )
                inputs = (
                    df.join(affected_keys, CENTRAL_KEY, "left_semi")
                    for df in (self.originals, self.log.read())
                )
                self.table.append(
                    _build_versions(*inputs).withColumn("load_no", lit(commit.number)),
                    label,
                )

    def read(self) -> DataFrame:
        """Return one row per resource version, with its first sender, validity interval and repeat count."""
        versions = self.table.read()
        latest_loads = lookup_side(
            versions.groupBy(*CENTRAL_KEY).agg(F.max("load_no").alias("load_no"))
        )
        unmodified = self.originals.join(
            latest_loads, CENTRAL_KEY, "left_anti"
        ).dropDuplicates(CENTRAL_KEY)
        unmodified = unmodified.withColumns(
            {"version_no": lit(1), "repeat_count": lit(0)}
        )
        latest_histories = versions.join(
            latest_loads, latest_loads.columns, "left_semi"
        ).drop("load_no")
        return latest_histories.unionByName(unmodified, allowMissingColumns=True)


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions in effect after applying all writes received at or before `as_of`."""
    return history.where(
        ~coalesce_false(col("valid_from") > as_of)
        & ~coalesce_false(col("valid_to") <= as_of)
    )


def _build_versions(originals: DataFrame, writes: DataFrame) -> DataFrame:
    """Collapse each resource's consecutive writes with identical content into versions.

    Writes may be heavily skewed towards one resource. Windows therefore run per resource and hour,
    and over hourly aggregates, which supply the context from preceding and following hours.
    """
    parsed = evaluate_once(
        originals.dropDuplicates(CENTRAL_KEY),
        facts=stored_facts(("well_formed", "exchange_json")),
    )
    originals = parsed.withColumn(
        "content", when(col("facts.well_formed"), sha2("facts.exchange_json", 256))
    )
    events = writes.withColumn("content", sha2("resource_json", 256))
    hour = coalesce(
        floor(unix_seconds("received_at") / _TIME_BUCKET_SECONDS), lit(-(1 << 62))
    )
    bucket_key = [*CENTRAL_KEY, "hour"]
    order_cols = ["received_at", *_DELIVERY_KEY]
    event_window = Window.partitionBy(*bucket_key).orderBy(*order_cols)
    bucket_window = Window.partitionBy(*CENTRAL_KEY).orderBy("hour")
    events = stage(
        events.unionByName(originals.drop("facts"), allowMissingColumns=True)
        .withColumn("hour", hour)
        .withColumn("at", row_number().over(event_window))
        .withColumn(
            "differs",
            (col("at") > 1)
            & ~coalesce_false(col("content") == lag("content").over(event_window)),
        )
    )

    buckets = events.groupBy(*bucket_key).agg(
        count("*").alias("events"),
        count_if("differs").alias("changes"),
        min_by("content", "at").alias("first"),
        max_by("content", "at").alias("last"),
        F.min(struct("at", "received_at")).alias("opening"),
        F.min(when(col("differs"), struct("at", "received_at"))).alias("change"),
    )
    buckets = buckets.withColumn(
        "opens", ~coalesce_false(col("first") == lag("last").over(bucket_window))
    )
    new_version_count = col("changes") + col("opens").cast("int")
    buckets = buckets.withColumns(
        {
            "events_before": F.sum("events").over(bucket_window) - col("events"),
            "versions_before": F.sum(new_version_count).over(bucket_window)
            - new_version_count,
            "total": F.sum("events").over(Window.partitionBy(*CENTRAL_KEY)),
            "start": when(col("opens"), col("opening")).otherwise(col("change")),
        }
    )
    lookahead_window = (
        Window.partitionBy(*CENTRAL_KEY)
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("start").withField("at", col("events_before") + col("start.at"))
    buckets = buckets.select(
        *bucket_key,
        "opens",
        "events_before",
        "versions_before",
        "total",
        F.min(start).over(lookahead_window).alias("later"),
    )

    versions = events.join(buckets, bucket_key).where(
        col("differs") | (col("opens") & (col("at") == 1))
    )
    versions = versions.withColumn("at", col("events_before") + col("at"))
    next_start = coalesce(lead(struct("at", "received_at")).over(event_window), "later")
    return versions.withColumn("next", next_start).select(
        *CENTRAL_KEY,
        (col("versions_before") + row_number().over(event_window)).alias("version_no"),
        "resource_json",
        "sender",
        "task_id",
        col("received_at").alias("valid_from"),
        col("next.received_at").alias("valid_to"),
        (coalesce("next.at", col("total") + 1) - col("at") - 1).alias("repeat_count"),
    )
