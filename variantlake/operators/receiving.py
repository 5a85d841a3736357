"""Batch enforcement of the warehouse's write-once rule.

A put is a request to store a file and its sidecar. Processed in arrival order, a put stores its file
if the key is unused, and only then its sidecar, if that key is also unused. Grouping the puts by key
and keeping the earliest gives the same result without a sequential pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from variantlake.functions.ids import SIDECAR_FOLDER, sidecar_key
from variantlake.functions.text import content_hash, coalesce_false
from variantlake.operators.charts import is_patient, read_resources
from variantlake.operators.frames import (
    BROADCAST_BYTES,
    first_per_key,
    lookup_side,
    stage_lookup,
)
from variantlake.operators.messages import parse_transfers, explode_task_items
from variantlake.operators.zone_table import filter_by_keys
from variantlake.sources.scratch import stage, stage_with_metrics

PUT_KEY = ["source", "source_id", "item_no"]


def _select_puts(
    messages: DataFrame, source: str, source_id: str, item_no: Column
) -> DataFrame:
    return messages.where(isnotnull("object_key") & isnotnull("payload")).select(
        lit(source).alias("source"),
        col(source_id).alias("source_id"),
        item_no.alias("item_no"),
        "received_at",
        "object_key",
        sidecar_key("meta.maf_id").alias("sidecar_key"),
        "meta",
        "payload",
    )


def task_puts(items: DataFrame) -> DataFrame:
    """Select the puts from the output of `explode_task_items`."""
    return _select_puts(items, "task", "delivery_id", col("item_no"))


def socket_puts(transfers: DataFrame) -> DataFrame:
    """Select the puts from the output of `parse_transfers`."""
    return _select_puts(transfers, "socket", "transfer_id", lit(1))


def extract_puts(tasks: DataFrame, transfers: DataFrame) -> DataFrame:
    """Extract the puts from both broker tasks and socket transfers."""
    return task_puts(explode_task_items(tasks, kind="Maf")).union(
        socket_puts(parse_transfers(transfers))
    )


def select_put_metadata(puts: DataFrame) -> DataFrame:
    """Drop the content columns, which aren't needed to accept or reject a put."""
    return puts.drop("meta", "payload")


def arrival() -> Column:
    """Return the sort key for puts: time received, tasks before sockets, then source id and item number."""
    is_socket = (col("source") == "socket").alias("is_socket")
    return struct("received_at", is_socket, "source_id", "item_no").alias("arrival")


def select_accepted_puts(
    puts: DataFrame, zone: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the PUT_KEY and `stores_sidecar` flag of each put that stores its file in the zone.

    Only keys are processed, never contents. The zone is filtered to the requested keys,
    and is shuffled only if these exceed `broadcast_bytes`.
    """
    put_metadata = puts.select(*PUT_KEY, "object_key", "sidecar_key", arrival())
    earliest_puts, metrics = stage_with_metrics(
        first_per_key(put_metadata, ["object_key"], ["arrival"]),
        among_sidecars=count_if(col("object_key").startswith(SIDECAR_FOLDER)),
        key_bytes=F.sum(octet_length("object_key") + octet_length("sidecar_key") + 64),
    )
    requested_keys = earliest_puts.select(
        explode(array("object_key", "sidecar_key")).alias("object_key")
    )
    used_keys = stage(
        filter_by_keys(
            zone.select("object_key"),
            requested_keys,
            metrics["key_bytes"] or 0,
            broadcast_bytes,
        )
    )
    files = earliest_puts.join(used_keys, "object_key", "left_anti")
    if metrics["among_sidecars"]:
        files = _drop_sidecar_key_conflicts(files)
        used_keys = used_keys.union(files.select("object_key"))
    sidecars = _get_first_sidecar_arrivals(files).join(
        used_keys.toDF("sidecar_key"), "sidecar_key", "left_anti"
    )
    stores_sidecar = (
        col("arrival").eqNullSafe(col("sidecar_arrival")).alias("stores_sidecar")
    )
    return stage(
        files.join(lookup_side(sidecars), "sidecar_key", "left").select(
            *PUT_KEY, stores_sidecar
        )
    )


def _get_first_sidecar_arrivals(files: DataFrame) -> DataFrame:
    return files.groupBy("sidecar_key").agg(F.min("arrival").alias("sidecar_arrival"))


def _drop_sidecar_key_conflicts(files: DataFrame) -> DataFrame:
    """Drop files whose key is already used by an earlier put's sidecar.

    A dropped file writes no sidecar, which may free a key for a later file. A put only affects later
    puts, so the iteration converges; until then it alternates between keeping too few and too many files.
    """
    accepted_files = files
    previous_count = files.count()
    while True:
        sidecars = _get_first_sidecar_arrivals(accepted_files).withColumnRenamed(
            "sidecar_key", "object_key"
        )
        is_key_available = isnull("sidecar_arrival") | (
            col("arrival") <= col("sidecar_arrival")
        )
        accepted_files, metrics = stage_with_metrics(
            files.join(sidecars, "object_key", "left")
            .where(is_key_available)
            .drop("sidecar_arrival"),
            files=count("*"),
        )
        if metrics["files"] == previous_count:
            return accepted_files
        previous_count = metrics["files"]


def build_new_objects(
    puts: DataFrame, claims: DataFrame, accepted_puts: DataFrame
) -> DataFrame:
    """Build the files and sidecars that the accepted puts add to the zone, each tagged with its source."""

    def build_object(key_col: str, content: Column, is_sidecar: bool) -> Column:
        return struct(
            col(key_col).alias("object_key"),
            content.alias("content"),
            lit(is_sidecar).alias("is_sidecar"),
        )

    file = build_object("object_key", col("payload"), False)
    sidecar = build_object("sidecar_key", to_json("meta").cast("binary"), True)
    # Nearly every put stores both objects, so join only the few exceptions to avoid shuffling the payloads.
    incomplete_puts = (
        claims.select(*PUT_KEY)
        .join(accepted_puts, PUT_KEY, "left")
        .where(~coalesce_false("stores_sidecar"))
    )
    object_count = isnotnull("stores_sidecar").cast("int").alias("kept")
    count_overrides = stage_lookup(
        incomplete_puts.select(*PUT_KEY, object_count), row_bytes=64
    )
    objects = F.slice(array(file, sidecar), 1, coalesce("kept", lit(2)))
    return puts.join(count_overrides, PUT_KEY, "left").select(
        "source", "source_id", col("received_at").alias("stored_at"), inline(objects)
    )


def _put_outcome() -> Column:
    return (
        when(isnull("stores_sidecar"), "object_exists")
        .when(col("stores_sidecar"), "stored")
        .otherwise("sidecar_exists")
    )


def task_acks(items: DataFrame, accepted_puts: DataFrame) -> DataFrame:
    """Build an acknowledgement for each item from `explode_task_items`."""
    stored_puts = accepted_puts.where(col("source") == "task").withColumnRenamed(
        "source_id", "delivery_id"
    )
    outcome = (
        when(isnotnull("refusal"), col("refusal"))
        .when(
            col("kind") == "Fhir",
            when(col("is_transaction"), "stored").otherwise("rejected"),
        )
        .when(isnull("payload"), "bad_base64")
    )
    item_cols = ["delivery_id", "item_no", "task_id", "kind", "object_key"]
    acks = items.select(*item_cols, outcome.alias("outcome")).join(
        stored_puts, ["delivery_id", "item_no"], "left"
    )
    outcome = coalesce("outcome", _put_outcome())
    return acks.select(
        *item_cols, outcome.alias("outcome"), (outcome == "stored").alias("ok")
    )


def socket_acks(transfers: DataFrame, accepted_puts: DataFrame) -> DataFrame:
    """Return the outcome of each transfer from `parse_transfers`, with its payload hash if it was stored."""
    stored_puts = accepted_puts.where(col("source") == "socket").withColumnRenamed(
        "source_id", "transfer_id"
    )
    hashed = transfers.select(
        "transfer_id", "refusal", "object_key", content_hash("payload").alias("hash")
    )
    return hashed.join(stored_puts, "transfer_id", "left").select(
        "transfer_id",
        coalesce("refusal", _put_outcome()).alias("outcome"),
        "object_key",
        when(isnotnull("stores_sidecar"), col("hash")).alias("stored_hash"),
    )


def extract_clinical_writes(items: DataFrame) -> DataFrame:
    """Extract each resource, with its exchange JSON, from the valid transactions in `explode_task_items` output."""
    entries = items.where("is_transaction").select(
        "received_at", "delivery_id", "item_no", inline("entries")
    )
    return entries.select(
        "resource_type",
        col("resource.id").alias("resource_id"),
        col("received_at").alias("last_updated"),
        col("resource.exchange_json").alias("resource_json"),
        col("delivery_id").alias("source_id"),
        "item_no",
    )


def summarise_key_outcomes(
    task_outcomes: DataFrame, socket_outcomes: DataFrame, zone: DataFrame
) -> DataFrame:
    """Count task and socket put outcomes per object key, and join the zone's stored object for that key."""
    outcomes = task_outcomes.select(
        "object_key", "outcome", lit(True).alias("is_task")
    ).union(socket_outcomes.select("object_key", "outcome", lit(False)))
    is_stored = col("outcome").isin("stored", "sidecar_exists")
    is_refused = col("outcome") == "object_exists"
    count_conditions = {
        "task_puts": col("is_task"),
        "socket_puts": ~col("is_task"),
        "stored_puts": is_stored,
        "refused_puts": is_refused,
    }
    puts = outcomes.where(isnotnull("object_key") & (is_stored | is_refused)).groupBy(
        "object_key"
    )
    puts = puts.agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    stored_objects = zone.select(
        "object_key",
        "source",
        "source_id",
        content_hash("content").alias("content_hash"),
    )
    return puts.join(stored_objects, "object_key", "left").select(
        "object_key",
        (col("source") == "existing").alias("existed"),
        *count_conditions,
        "source",
        "source_id",
        "content_hash"
    )


def find_write_conflicts(items: DataFrame, store: DataFrame) -> DataFrame:
    """Find resources written by multiple senders in valid transactions, or linked to multiple patients.

    The owner of a stored or incoming version comes from a Patient's identifiers or a dependent's subject.
    Versions without an owner don't count towards an ownership conflict.
    """
    entries = items.where("is_transaction").select(
        "sender", "received_at", inline("entries")
    )
    puts = entries.select(
        "sender", "received_at", "resource_type", "resource.*"
    ).withColumnRenamed("id", "resource_id")
    stored_resources = read_resources(store, ["identifiers", "subject"])
    identifiers = sort_array(array_distinct("identifiers"))
    owner = when(is_patient(), identifiers).otherwise(array_compact(array("subject")))
    versions = (
        puts.unionByName(stored_resources, allowMissingColumns=True)
        .groupBy("resource_type", "resource_id", "sender", owner.alias("owner"))
        .agg(count("sender").alias("puts"), F.max("received_at").alias("received_at"))
    )
    resources = versions.groupBy("resource_type", "resource_id").agg(
        count_distinct(when(size("owner") > 0, col("owner"))).alias("owner_count"),
        count_distinct("sender").alias("sender_count"),
        F.sum("puts").alias("put_count"),
        F.max("received_at").alias("last_received_at"),
    )
    return resources.where(greatest("owner_count", "sender_count") > 1)
