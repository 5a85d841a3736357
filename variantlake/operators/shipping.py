"""Prepare a site's uploads for export as pseudonymised files, sidecars and clinical bundles."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    flatten,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    nullif,
    octet_length,
    pmod,
    posexplode,
    raise_error,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from variantlake.functions.codecs import compress
from variantlake.functions.ids import (
    build_compressed_name,
    is_sample_id,
    build_object_key,
    patient_of,
    sidecar_key,
    replace_patient_id,
)
from variantlake.functions.maf import fields_of, format_record
from variantlake.functions.text import (
    ColumnOrName,
    let,
    coalesce_empty_array,
    collect_sorted_list,
    collect_sorted_set,
    trimmed,
)
from variantlake.operators.chart_export import (
    EXPORT_FAILURES,
    build_chart_bundles,
    build_chart_entries,
    build_exchange_members,
    compute_export_status,
    is_created,
    with_export_status,
)
from variantlake.operators.frames import (
    evaluate_once,
    first_per_key,
    repartition_by_key,
)
from variantlake.operators.maf_files import MafFiles, is_first_piece
from variantlake.operators.messages import (
    file_tasks,
    file_transfers,
    create_task_outbox,
)
from variantlake.operators.pseudonyms import LOCAL_ID_KEY, pseudonym_map
from variantlake.operators.sites import with_settings
from variantlake.operators.upload_checks import (
    prepare_upload_files,
    explode_upload_samples,
    validate_uploads,
)
from variantlake.session import run_concurrently
from variantlake.sources.files import write_files
from variantlake.sources.outputs import Outputs, Table
from variantlake.sources.scratch import stage, stage_with_metrics
from variantlake.sources.tables import SCHEMAS


def stage_upload_decisions(
    uploads: MafFiles, decisions: DataFrame
) -> tuple[MafFiles, DataFrame]:
    """Stage the per-upload decisions, and use their size to prepare the uploads for a join with them."""
    staged, metrics = stage_with_metrics(
        decisions, size=F.sum(octet_length(to_json(struct(*decisions.columns))))
    )
    return uploads.expecting(metrics["size"] or 0), staged


def rewrite(uploads: MafFiles, accepted: DataFrame) -> MafFiles:
    """Pseudonymise each accepted upload's barcodes using its own `pseudonyms` (local_id, pseudonym).

    Adds the columns of `accepted`, and `records`: the header (first piece only) followed by every row,
    formatted for output. Blank barcodes and all other values are unchanged. Each file carries its own
    small pseudonym list, so its rows are never shuffled individually and keep their order without a sort.
    """

    def with_records(parsed: DataFrame) -> DataFrame:
        return evaluate_once(
            evaluate_once(parsed, lookup=_build_lookup_table("pseudonyms")),
            records=_rewrite_records(),
        )

    return uploads.join(accepted).open().apply(with_records)


@cache
def _rewrite_records() -> Column:
    def pseudonymise(barcode: Column) -> Column:
        pseudonymised = let(
            trimmed(barcode),
            lambda sample: replace_patient_id(
                sample, _lookup_pseudonym("lookup", patient_of(sample))
            ),
        )
        return when(is_sample_id(barcode), pseudonymised).otherwise(barcode)

    def rewrite_field(field: Column, index: Column) -> Column:
        return when(
            (index == col("tumor_at")) | (index == col("normal_at")),
            pseudonymise(field),
        ).otherwise(field)

    def rewrite_row(row: Column) -> Column:
        return format_record(transform(fields_of(row), rewrite_field))

    header = coalesce_empty_array(
        when(is_first_piece(), array(format_record("header")))
    )
    return concat(header, transform("rows", rewrite_row))


def _build_lookup_table(pairs: ColumnOrName) -> Column:
    """Hash n pairs into about sqrt(n) small maps, because a Spark map lookup is a linear scan."""
    num_buckets = floor(sqrt(size(pairs))).cast("int") + 1
    return transform(
        sequence(lit(0), num_buckets - 1),
        lambda bucket: map_from_entries(
            F.filter(
                pairs,
                lambda pair: pmod(F.hash(pair["local_id"]), num_buckets) == bucket,
            )
        ),
    )


def _lookup_pseudonym(buckets: ColumnOrName, local_id: Column) -> Column:
    pseudonym = try_element_at(
        get(buckets, pmod(F.hash(local_id), size(buckets))), local_id
    )
    return coalesce(
        pseudonym, raise_error("an accepted upload has a patient without a pseudonym")
    )


def _serialise_records() -> Column:
    """Serialise `records` to bytes, terminating each record with LF."""
    return concat_ws("\n", "records", lit("")).cast("binary").alias("content")


def _collect_pseudonym_pairs() -> Column:
    """Aggregate the distinct (local_id, pseudonym) pairs into the array that `rewrite` expects."""
    return collect_set(when(isnotnull("pseudonym"), struct("local_id", "pseudonym")))


def write_uncompressed_mafs(rewritten: MafFiles, output_dir: str) -> DataFrame:
    """Write each rewritten upload as `<partner_id>/<upload_id>.maf` and return its records, with the header as row 0."""
    position_cols = ["piece_no", "is_last_piece", "rows_before"]
    staged = rewritten.apply(
        lambda pieces: stage(
            pieces.select("upload_id", "partner_id", *position_cols, "records")
        )
    )
    object_key = build_object_key("partner_id", concat("upload_id", lit(".maf"))).alias(
        "object_key"
    )
    write_files(
        staged.in_order().select(object_key, *position_cols, _serialise_records()),
        output_dir,
        overwrite=True,
    )
    records = staged.frame().select(
        "*", posexplode("records").alias("position", "record")
    )
    row_no = col("position") + when(is_first_piece(), 0).otherwise(
        col("rows_before") + 1
    )
    return records.select("upload_id", row_no.alias("row_no"), "record")


def map_upload_pseudonyms(
    validated_uploads: DataFrame, pseudonyms: DataFrame
) -> DataFrame:
    """Return the patient `pseudonyms` and `unmapped_ids` for each upload that passed `validate_uploads`."""
    return (
        explode_upload_samples(validated_uploads, keep_empty=True)
        .join(pseudonyms, LOCAL_ID_KEY, "left")
        .groupBy("upload_id", "partner_id")
        .agg(
            _collect_pseudonym_pairs().alias("pseudonyms"),
            collect_sorted_set(when(isnull("pseudonym"), col("local_id"))).alias(
                "unmapped_ids"
            ),
        )
    )


def _assign_upload_status(
    validated_uploads: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return each upload's `status`, its `pseudonyms`, and its pseudonymised samples grouped by patient."""
    failure_codes = lit(EXPORT_FAILURES)
    samples = with_export_status(explode_upload_samples(validated_uploads), statuses)
    patients = (
        samples.repartition("upload_id")
        .groupBy("upload_id", "pseudonym")
        .agg(
            F.min(nullif(array_position(failure_codes, col("status")), lit(0))).alias(
                "failure"
            ),
            _collect_pseudonym_pairs().alias("pairs"),
            collect_sorted_set(replace_patient_id("sample_id", "pseudonym")).alias(
                "samples"
            ),
        )
    )
    files = patients.groupBy("upload_id").agg(
        try_element_at(failure_codes, F.min("failure").cast("int")).alias("failure"),
        flatten(collect_list("pairs")).alias("pseudonyms"),
        collect_sorted_list(struct("pseudonym", "samples")).alias("patients"),
    )
    status = coalesce(
        when(col("code") != "Ok", col("code")),
        "failure",
        when(array_contains("samples", ""), "SampleIdEmpty").otherwise("Created"),
    )
    return validated_uploads.join(files, "upload_id", "left").select(
        "upload_id",
        "partner_id",
        "origin_maf_id",
        status.alias("status"),
        "invalid_ids",
        "row_count",
        sort_array(coalesce_empty_array("pseudonyms")).alias("pseudonyms"),
        coalesce_empty_array("patients").alias("patients"),
    )


def write_with_sidecars(files: DataFrame, output_dir: str) -> DataFrame:
    """Write `Shipment.files` as `<partner_id>/<maf_id>.maf.zstd`, followed by their sidecars.

    Files are named by content hash, so duplicate uploads map to one file, which gets the earliest
    upload's sidecar. Returns the rows without their payloads.
    """
    payloads = files.withColumn(
        "object_key", build_object_key("partner_id", build_compressed_name("maf_id"))
    )
    written = write_files(payloads.withColumnRenamed("payload", "content"), output_dir)
    sidecars = written.select(
        build_object_key("partner_id", sidecar_key("maf_id")).alias("object_key"),
        to_json("sidecar").cast("binary").alias("content"),
        "uploaded_at",
        "upload_id",
    )
    write_files(
        repartition_by_key(
            first_per_key(sidecars, ["object_key"], ["uploaded_at", "upload_id"]),
            "object_key",
        ),
        output_dir,
    )
    return written


def _extract_sent_upload_ids(messages: DataFrame) -> DataFrame:
    """Select the upload id, which is the first column of both file tasks and file transfers."""
    return messages.select(messages[0].alias("upload_id"))


@dataclass(frozen=True)
class Shipment:
    """A batch of uploads after validation. Nothing is built for sending until every check has passed."""

    uploads: MafFiles
    sites: DataFrame
    members: DataFrame
    statuses: DataFrame
    decisions: DataFrame

    @classmethod
    def check(
        cls,
        uploads: DataFrame | MafFiles,
        sites: DataFrame,
        replies: DataFrame,
        store: DataFrame,
    ) -> "Shipment":
        """Validate each upload, and check that each of its patients has a pseudonym and a valid chart."""

        def validate_files() -> tuple[MafFiles, DataFrame]:
            files = (
                uploads
                if isinstance(uploads, MafFiles)
                else prepare_upload_files(uploads, is_stored=True)
            )
            return files, stage(validate_uploads(files, sites))

        def validate_charts() -> tuple[DataFrame, DataFrame]:
            members = stage(build_exchange_members(store))
            return members, stage(
                compute_export_status(members, pseudonym_map(replies))
            )

        (files, validated_uploads), (members, statuses) = run_concurrently(
            sites.sparkSession, validate_files, validate_charts
        )
        files, decisions = stage_upload_decisions(
            files, _assign_upload_status(validated_uploads, statuses)
        )
        return cls(files, sites, members, statuses, decisions)

    def files(self) -> DataFrame:
        """Return one row per accepted upload with its `maf_id`, `sidecar` and compressed `payload`."""
        accepted = self.decisions.where(is_created()).select(
            "upload_id", "origin_maf_id", "pseudonyms", "patients"
        )
        metadata_cols = [
            "upload_id",
            "partner_id",
            "uploaded_at",
            "origin_maf_id",
            "patients",
            "piece_no",
            "is_last_piece",
        ]
        uncompressed = rewrite(self.uploads, accepted).apply(
            lambda pieces: with_settings(
                pieces.select(*metadata_cols, _serialise_records()),
                self.sites,
                "zstd_level",
            )
        )
        files = compress(uncompressed.in_order()).withColumnsRenamed(
            {"plain_hash": "maf_id", "content": "payload"}
        )
        sidecar = struct(
            "maf_id",
            "origin_maf_id",
            "partner_id",
            lit(True).alias("checked_fhir"),
            lit(True).alias("patient_sample_suffix"),
            map_from_entries("patients").alias("patient_to_sample"),
        )
        return files.select(
            "upload_id",
            "partner_id",
            "uploaded_at",
            "maf_id",
            sidecar.alias("sidecar"),
            "payload",
        )

    def bundles(self) -> DataFrame:
        """Build one transaction bundle for each distinct patient in the accepted uploads."""
        patients = (
            self.decisions.where(is_created())
            .select("partner_id", inline("pseudonyms"))
            .distinct()
        )
        return build_chart_bundles(build_chart_entries(patients, self.members))

    def post_files(self, out: Outputs) -> list[DataFrame]:
        """Write a message for each accepted upload not yet sent by task or socket. Returns all tasks and transfers.

        Pending uploads are selected using only the decisions, so files that were already sent aren't
        reprocessed, and the rest are written directly into their messages.
        """
        tasks = out.table("outgoing/file_tasks", SCHEMAS["broker_tasks"])
        transfers = out.table("outgoing/file_transfers", SCHEMAS["socket_transfers"])
        existing_tasks = tasks.read()
        existing_transfers = transfers.read()
        routed = with_settings(self.decisions, self.sites, "enable_sockets")
        uses_socket = col("enable_sockets")

        def publish(
            table: Table,
            other_messages: DataFrame,
            route_filter: Column,
            encode: Callable[..., DataFrame],
        ) -> DataFrame:
            def build_new_messages(existing_messages: DataFrame) -> DataFrame:
                sent_ids = _extract_sent_upload_ids(existing_messages).union(
                    _extract_sent_upload_ids(other_messages)
                )
                pending = replace(
                    self,
                    decisions=routed.where(route_filter).join(
                        sent_ids, "upload_id", "left_anti"
                    ),
                )
                return encode(pending.files(), self.sites)

            table.append_derived(build_new_messages)
            return table.read()

        return run_concurrently(
            out.spark,
            lambda: publish(tasks, existing_transfers, ~uses_socket, file_tasks),
            lambda: publish(transfers, existing_tasks, uses_socket, file_transfers),
        )

    def post_bundles(self, out: Outputs) -> DataFrame:
        """Write a task for each bundle that differs from the last one sent. Returns all tasks so far."""
        outbox = create_task_outbox(out, self.sites)
        outbox.send(self.bundles())
        return outbox.outgoing.read()

    def outcomes(self, files: DataFrame) -> DataFrame:
        """Return one row per upload with its status, original and pseudonymised hashes, and counts if accepted."""
        samples = array_distinct(flatten("patients.samples"))
        counts = {
            "row_count": col("row_count"),
            "sample_count": size(samples),
            "patient_count": size(array_distinct(transform(samples, patient_of))),
        }
        return self.decisions.join(
            files.select("upload_id", "maf_id"), "upload_id", "left"
        ).select(
            "upload_id",
            "partner_id",
            "status",
            "origin_maf_id",
            "maf_id",
            *(
                when(is_created(), count.cast("bigint")).alias(name)
                for name, count in counts.items()
            ),
        )

    def keep_receipts(self, files: DataFrame, out: Outputs) -> DataFrame:
        """Write both hashes and the map from local id to pseudonym for each file that has no receipt yet.

        Returns all receipts. These can be used to re-identify patients.
        """
        receipts = self.decisions.join(
            files.select("upload_id", "maf_id"), "upload_id"
        ).select(
            "upload_id",
            "partner_id",
            "origin_maf_id",
            "maf_id",
            map_from_entries("pseudonyms").alias("pseudonyms"),
        )
        table = out.table("site/receipts")
        table.append_unseen(receipts, ["upload_id"])
        return table.read()

    def rejections(self) -> DataFrame:
        """Return the rejected uploads with their rejection reasons."""
        return self.decisions.where(~is_created()).select(
            "upload_id", "partner_id", "origin_maf_id", "status", "invalid_ids"
        )
