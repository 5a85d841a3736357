"""Build and parse the messages between sites and the warehouse, for both the task and socket transports.

A task is a JSON list of items, each a clinical bundle or a base64 file with its sidecar. A socket
transfer is a binary file plus a JSON envelope that holds its name and sidecar.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    forall,
    initcap,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_keys,
    map_values,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from variantlake.functions.codecs import from_base64, inflated_hash, is_zstd, to_base64
from variantlake.functions.fhir import (
    BUNDLE_SCHEMA,
    filter_exchange_entries,
    is_transaction,
    parse_bundle_resources,
    patient_identifiers,
)
from variantlake.functions.ids import (
    build_compressed_name,
    is_app_id,
    is_valid_file_name,
    build_object_key,
    extract_proxy_id,
)
from variantlake.functions.json_shapes import (
    BOOLEAN,
    TEXT,
    Required,
    is_complete,
    list_of,
    map_of,
    parse_strict,
    parse_outer,
    record,
)
from variantlake.functions.text import (
    ColumnOrName,
    content_hash,
    let,
    coalesce_empty_array,
)
from variantlake.operators.frames import evaluate_once
from variantlake.operators.pseudonyms import LOCAL_ID_KEY
from variantlake.operators.sites import with_settings
from variantlake.operators.transactions import ChartOutbox
from variantlake.sources.outputs import Outputs

TASK_LIFETIME_SECONDS = 60

SIDECAR_SCHEMA = record(
    maf_id=Required(TEXT),
    origin_maf_id=Required(TEXT),
    partner_id=Required(TEXT),
    checked_fhir=Required(BOOLEAN),
    patient_sample_suffix=Required(BOOLEAN),
    patient_to_sample=Required(map_of(list_of(TEXT))),
)
_TASK_BODY_SCHEMA = list_of(
    record(
        kind=TEXT,
        bundle=BUNDLE_SCHEMA,
        meta=SIDECAR_SCHEMA,
        suggested_name=TEXT,
        bytes_b64=TEXT,
    )
)
# Read the sidecar as a string first, to distinguish a malformed sidecar from a malformed envelope.
_ENVELOPE_SCHEMA = record(suggested_name=TEXT, meta=TEXT)


def parse_sidecar(json_text: ColumnOrName) -> Column:
    """Parse a sidecar from JSON, returning null if it is malformed."""
    return let(
        parse_strict(json_text, SIDECAR_SCHEMA),
        lambda sidecar: when(is_complete(sidecar, SIDECAR_SCHEMA), sidecar),
    )


def delivery_delay_micros() -> Column:
    return unix_micros("received_at") - unix_micros("sent_at")


def is_expired() -> Column:
    """Check whether the delay between sending and receiving a delivery exceeds its TTL."""
    return delivery_delay_micros() > col("ttl_seconds").cast("bigint") * 1_000_000


@cache
def _parse_task_body(facts: tuple[str, ...], kind: str | None) -> Column:
    """Parse a task body into items, or null if it is malformed. Bodies without the requested `kind` are skipped."""

    def parse_item(item: Column) -> Column:
        is_maf = (
            (item["kind"] == "Maf")
            & is_complete(item["meta"], SIDECAR_SCHEMA)
            & isnotnull(item["bytes_b64"])
        )
        file = struct(
            *(
                item[name].alias(name)
                for name in ("meta", "suggested_name", "bytes_b64")
            )
        )
        return struct(
            item["kind"].alias("kind"),
            when(
                item["kind"] == "Fhir", parse_bundle_resources(item["bundle"], facts)
            ).alias("bundle"),
            when(is_maf, file).alias("file"),
        )

    def null_if_malformed(items: Column) -> Column:
        return when(
            forall(
                items, lambda item: isnotnull(item["bundle"]) | isnotnull(item["file"])
            ),
            items,
        )

    body = parse_outer("body", _TASK_BODY_SCHEMA)
    if kind:
        body = let(body, lambda items: when(array_contains(items["kind"], kind), items))
    return let(transform(body, parse_item), null_if_malformed)


def explode_task_items(
    tasks: DataFrame,
    facts: Sequence[str] = (),
    kind: str | None = None,
    discard_expired: bool = True,
) -> DataFrame:
    """Explode deliveries into one row per item, numbered by `item_no` and optionally filtered by `kind`.

    A Fhir item has `entries` (the exchanged resource types, with the requested `facts`), `entry_count` and
    `is_transaction`. A Maf item has `meta`, `suggested_name`, `object_key` and the decoded
    `payload`, which is null for invalid base64. An expired or malformed delivery produces a single
    row with a null `kind`, `item_no` 0 and `refusal` set to "expired" or "malformed".
    """
    is_discarded = is_expired() if discard_expired else lit(False)
    parsed = evaluate_once(
        tasks, items=when(~is_discarded, _parse_task_body(tuple(facts), kind))
    )
    delivery_columns = [name for name in tasks.columns if name != "body"]
    exploded = parsed.where(isnull("items") | (size("items") > 0)).select(
        *delivery_columns, posexplode_outer("items").alias("position", "item")
    )
    if kind:
        exploded = exploded.where(col("item.kind") == kind)
    entries = filter_exchange_entries(col("item.bundle.entries"))
    file_name = coalesce(
        "item.file.suggested_name", concat("item.file.meta.maf_id", lit(".maf"))
    )
    return exploded.select(
        *delivery_columns,
        coalesce(col("position") + 1, lit(0)).alias("item_no"),
        when(is_discarded, "expired")
        .when(isnull("position"), "malformed")
        .alias("refusal"),
        "item.kind",
        entries.alias("entries"),
        array_size("item.bundle.entries").alias("entry_count"),
        is_transaction(col("item.bundle.type"), entries).alias("is_transaction"),
        "item.file.meta",
        "item.file.suggested_name",
        build_object_key("item.file.meta.partner_id", file_name).alias("object_key"),
        from_base64("item.file.bytes_b64").alias("payload"),
    )


def extract_task_subjects(tasks: DataFrame) -> DataFrame:
    """Return one row per distinct `kind` and `subject` in each well-formed delivery, including expired ones.

    A Maf item's subject is `<partner_id>/<maf_id>`. A Fhir item's subjects are its Patient identifier values.
    """

    def extract_item_subjects(item: Column) -> Column:
        meta = item["file"]["meta"]
        file_subjects = when(
            isnotnull(meta), array(build_object_key(meta["partner_id"], meta["maf_id"]))
        )
        subject_ids = coalesce(
            file_subjects, patient_identifiers(item["bundle"]["entries"])
        )
        return transform(
            subject_ids,
            lambda subject_id: struct(
                item["kind"].alias("kind"), subject_id.alias("subject")
            ),
        )

    subjects = array_distinct(
        flatten(
            transform(_parse_task_body(("identifiers",), None), extract_item_subjects)
        )
    )
    return tasks.select(*tasks.drop("body").columns, inline(subjects))


def parse_transfers(transfers: DataFrame) -> DataFrame:
    """Parse and validate each transfer's envelope, adding `suggested_name` and `meta` (null if malformed).

    Invalid envelopes get a rejection reason in `refusal`; valid ones get their target `object_key`.
    """
    parsed = evaluate_once(transfers, letter=parse_outer("envelope", _ENVELOPE_SCHEMA))
    parsed = evaluate_once(parsed, meta=parse_sidecar("letter.meta"))
    file_name = col("letter.suggested_name")
    reject_reason = (
        when(isnull("letter"), "bad_envelope")
        .when(isnull(file_name), "missing_name")
        .when(~is_valid_file_name(file_name), "bad_name")
        .when(isnull("letter.meta"), "missing_meta")
        .when(isnull("meta"), "bad_meta")
    )
    object_key = when(
        isnull(reject_reason), build_object_key("meta.partner_id", file_name)
    )
    return parsed.select(
        *transfers.columns,
        file_name,
        "meta",
        reject_reason.alias("refusal"),
        object_key.alias("object_key"),
    )


def verify_item_hashes(items: DataFrame) -> DataFrame:
    """Verify each file from `explode_task_items` against the hash declared in its sidecar."""
    file_hash = when(is_zstd("payload"), inflated_hash("payload")).otherwise(
        content_hash("payload")
    )
    status = (
        when(isnotnull("refusal"), col("refusal"))
        .when(col("kind") == "Fhir", "ok")
        .when(isnull("payload"), "bad_base64")
        .when(isnull("file_hash"), "bad_zstd")
        .when(col("file_hash") != col("meta.maf_id"), "hash_mismatch")
        .otherwise("ok")
    )
    return evaluate_once(items, file_hash=file_hash).select(
        "delivery_id",
        "item_no",
        "kind",
        status.alias("status"),
        "entry_count",
        "meta.partner_id",
        "meta.maf_id",
        length("payload").cast("bigint").alias("payload_bytes"),
    )


def _with_routing_columns(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the site's transport setting and `sender` ID, which defaults to `partner_id` for sites without settings."""
    enriched = with_settings(df, sites, "app_id", "enable_sockets")
    return enriched.withColumn("sender", coalesce("app_id", "partner_id"))


def _build_task_columns(
    delivery_id: Column, task_id: Column, sent_at: Column, body: Column
) -> list[Column]:
    """Build the task columns that the warehouse polls. `received_at` equals `sent_at` until a transport overrides it."""
    return [
        delivery_id.alias("delivery_id"),
        task_id.alias("task_id"),
        col("sender"),
        sent_at.alias("sent_at"),
        sent_at.alias("received_at"),
        lit(TASK_LIFETIME_SECONDS).alias("ttl_seconds"),
        body.alias("body"),
    ]


def file_tasks(files: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one task per file for sites that don't use sockets, with `upload_id` as the `delivery_id`."""
    item = struct(
        lit("Maf").alias("kind"),
        col("sidecar").alias("meta"),
        build_compressed_name("maf_id").alias("suggested_name"),
        to_base64("payload").alias("bytes_b64"),
    )
    task_id = concat_ws("-", "partner_id", lit("upload"), "upload_id")
    task_columns = _build_task_columns(
        col("upload_id"), task_id, col("uploaded_at"), to_json(array(item))
    )
    return (
        _with_routing_columns(files, sites)
        .where(~col("enable_sockets"))
        .select(*task_columns)
    )


def file_transfers(files: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one transfer per file for sites that use sockets, with `upload_id` as the `transfer_id`."""
    envelope = struct(
        build_compressed_name("maf_id").alias("suggested_name"),
        col("sidecar").alias("meta"),
    )
    return (
        _with_routing_columns(files, sites)
        .where("enable_sockets")
        .select(
            col("upload_id").alias("transfer_id"),
            "sender",
            col("uploaded_at").alias("received_at"),
            to_json(envelope).alias("envelope"),
            "payload",
        )
    )


def bundle_task_id() -> Column:
    """Build a bundle's task ID. It includes `run_no`, so a chart that reverts to an earlier state is sent as a new task."""
    return concat_ws("-", "partner_id", lit("bundle"), "bundle_id", "run_no")


def create_task_outbox(out: Outputs, sites: DataFrame) -> ChartOutbox:
    """Create the outbox that sends charts as tasks."""
    return ChartOutbox(
        out, "bundle_tasks", LOCAL_ID_KEY, lambda bundles: bundle_tasks(bundles, sites)
    )


def bundle_tasks(bundles: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one task per bundle in a `ChartOutbox` journal. All sites use the task transport for clinical data."""
    task_id = bundle_task_id()
    body = concat(lit('[{"kind":"Fhir","bundle":'), "bundle_json", lit("}]"))
    return _with_routing_columns(bundles, sites).select(
        *_build_task_columns(xxhash64(task_id), task_id, col("sent_at"), body)
    )


def describe_outbox(tasks: DataFrame, transfers: DataFrame) -> DataFrame:
    """Parse outgoing file messages as the receiver would, and summarize the contents of each."""
    file_columns = ["suggested_name", "meta", "payload"]
    via_task = explode_task_items(tasks).select(
        col("delivery_id").alias("upload_id"), lit("task").alias("lane"), *file_columns
    )
    via_socket = parse_transfers(transfers).select(
        "transfer_id", lit("socket"), *file_columns
    )
    return via_task.union(via_socket).select(
        "upload_id",
        "meta.partner_id",
        "lane",
        "suggested_name",
        "meta.maf_id",
        "meta.origin_maf_id",
        "meta.checked_fhir",
        "meta.patient_sample_suffix",
        sort_array(map_keys("meta.patient_to_sample")).alias("patients"),
        sort_array(listed_samples(col("meta"))).alias("samples"),
        inflated_hash("payload").alias("payload_hash"),
    )


def describe_bundle_tasks(tasks: DataFrame) -> DataFrame:
    """Parse outgoing clinical tasks as the receiver would, and list the patient identifiers in each."""
    return explode_task_items(tasks, ["identifiers"]).select(
        "task_id",
        "sender",
        "entry_count",
        sort_array(patient_identifiers(col("entries"))).alias("patient_identifiers"),
        "is_transaction",
    )


def listed_samples(sidecar: Column) -> Column:
    """Return the distinct samples in a sidecar's `patient_to_sample` map."""
    sample_lists = array_compact(map_values(sidecar["patient_to_sample"]))
    return array_distinct(array_compact(flatten(sample_lists)))


def task_results(tasks: DataFrame, acks: DataFrame) -> DataFrame:
    """Return one result per task, using the acknowledgements of its earliest delivery that could be processed."""
    delivery_acks = acks.groupBy("delivery_id").agg(
        F.max(when(col("item_no") == 0, initcap("outcome"))).alias("failure"),
        sort_array(collect_list(when(col("item_no") > 0, struct("item_no", "ok"))))[
            "ok"
        ].alias("acks"),
    )
    deliveries = tasks.select("task_id", "delivery_id", "sender", "received_at").join(
        delivery_acks, "delivery_id", "left"
    )
    sort_key = struct(isnotnull("failure"), "received_at", "delivery_id")
    results = deliveries.groupBy("task_id").agg(
        count("*").alias("delivery_count"),
        min_by(struct("delivery_id", "sender", "failure", "acks"), sort_key).alias(
            "deciding"
        ),
    )
    item_acks = coalesce_empty_array("deciding.acks")
    failed_items = size(array_remove(item_acks, True)).cast("bigint")
    return results.select(
        "task_id",
        "deciding.delivery_id",
        "deciding.sender",
        "delivery_count",
        coalesce("deciding.failure", lit("Succeeded")).alias("status"),
        item_acks.alias("acks"),
        failed_items.alias("failed_items"),
        (isnull("deciding.failure") & (failed_items == 0)).alias("all_ok"),
    )


def senders(tasks: DataFrame, transfers: DataFrame, sites: DataFrame) -> DataFrame:
    """Summarize messages per sender across both transports, with the sender ID's validity and owning site."""
    messages = tasks.select("sender", "received_at", lit(True).alias("is_task")).union(
        transfers.select("sender", "received_at", lit(False))
    )
    sender_stats = messages.groupBy("sender").agg(
        count_if("is_task").alias("task_count"),
        count_if(~col("is_task")).alias("transfer_count"),
        F.max("received_at").alias("last_received_at"),
    )
    sender_sites = sites.groupBy(col("app_id").alias("sender")).agg(
        F.min("partner_id").alias("partner_id")
    )
    return sender_stats.join(sender_sites, "sender", "left").select(
        "sender",
        is_app_id("sender").alias("valid"),
        extract_proxy_id("sender").alias("sender_proxy"),
        "partner_id",
        "task_count",
        "transfer_count",
        "last_received_at",
    )
