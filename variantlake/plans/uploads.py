"""Site jobs that validate uploaded mutation (MAF) files and prepare them for the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size

from variantlake.functions.maf import CORE_COLUMNS
from variantlake.operators import charts, chunks, messages, shipping, upload_checks
from variantlake.operators.landed_files import landed_files, read_landed_uploads
from variantlake.operators.leak_sweep import Sweep
from variantlake.operators.maf_files import MafFiles, is_first_piece, select_columns
from variantlake.operators.pseudonyms import LOCAL_ID_KEY, pseudonym_map
from variantlake.operators.shipping import Shipment
from variantlake.operators.transactions import ChartOutbox
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job, stage
from variantlake.sources.tables import DataDir, read_table, read_tables

_CHUNKS_TABLE = "site/upload_chunks"
_SCANNED_COLUMNS = [name.lower() for name in CORE_COLUMNS]


def _read_uploads(spark: SparkSession, data_dir: DataDir) -> MafFiles:
    return upload_checks.prepare_upload_files(
        read_table(spark, data_dir, "maf_uploads"), is_stored=True
    )


def _read_sites(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "partner_sites")


def _validate_uploads(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return upload_checks.validate_uploads(
        _read_uploads(spark, data_dir), _read_sites(spark, data_dir)
    )


def _read_valid_uploads(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return upload_checks.filter_valid_uploads(
        _read_uploads(spark, data_dir), _read_sites(spark, data_dir)
    )


def _check_shipment(
    spark: SparkSession, data_dir: DataDir, settings_dir: str | None
) -> Shipment:
    uploads, replies, store = read_tables(
        spark, data_dir, "maf_uploads", "linkage_replies", "site_resources"
    )
    return Shipment.check(
        uploads, _read_sites(spark, settings_dir or data_dir), replies, store
    )


def _ingest_shipment(shipment: Shipment, out: Outputs) -> DataFrame:
    def send_files() -> DataFrame:
        files = shipping.write_with_sidecars(
            shipment.files(), out.path("outgoing/files")
        )
        shipment.keep_receipts(files, out)
        return files

    files, _, _ = run_concurrently(
        out.spark,
        send_files,
        lambda: ChartOutbox(out, "bundles", LOCAL_ID_KEY).send(shipment.bundles()),
        lambda: out.table("site/quarantine").replace(shipment.rejections()),
    )
    return shipment.outcomes(files)


@job
def maf_upload_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Validate uploads, then pseudonymise and write the accepted ones with their patients' clinical data.

    Writes each `<maf_id>.maf.zstd` and its sidecar to `outgoing/files/<partner_id>/`, and each patient's
    transaction bundle to `outgoing/bundles`. Receipts, which can re-identify patients, and rejected
    uploads stay under `site/`. Site settings are read from `settings_dir` if given.
    Returns each upload's status, hashes and counts.
    """
    return _ingest_shipment(
        _check_shipment(spark, data_dir, settings_dir), Outputs(spark, out_dir)
    )


@job
def landed_upload_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    source_dir: str,
    out_dir: str | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Like `maf_upload_ingest`, but read `<source_dir>/<partner_id>/*.maf` directly, without importing the files.

    Large files are validated and rewritten across multiple tasks; only the compressed file must fit in a row.
    Reruns send no duplicates and treat a replaced file as a new upload. `site/landed_files` maps each
    `upload_id` in the receipts and quarantine tables to its source file. Returns each file's `object_key`
    with its status, hashes and counts.
    """
    replies, store = read_tables(spark, data_dir, "linkage_replies", "site_resources")
    out = Outputs(spark, out_dir)
    files = read_landed_uploads(spark, source_dir)
    manifest = (
        files.frame()
        .where(is_first_piece())
        .select("upload_id", "object_key", "uploaded_at", "size_bytes")
    )
    shipment, _ = run_concurrently(
        spark,
        lambda: Shipment.check(
            files, _read_sites(spark, settings_dir or data_dir), replies, store
        ),
        lambda: out.table("site/landed_files").append_unseen(manifest, ["upload_id"]),
    )
    return manifest.select("upload_id", "object_key").join(
        _ingest_shipment(shipment, out), "upload_id"
    )


@job
def upload_receipts(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Create receipts for accepted uploads without sending anything, and return one row per upload and patient.

    Writes `site/receipts`, as `maf_upload_ingest` does. Each row contains the patient's local id and
    pseudonym, and the hashes of the original and rewritten files.
    """
    shipment = _check_shipment(spark, data_dir, settings_dir)
    receipts = shipment.keep_receipts(shipment.files(), Outputs(spark, out_dir))
    patient_columns = explode("pseudonyms").alias("local_id", "pseudonym")
    return receipts.select(
        "upload_id", "partner_id", patient_columns, "origin_maf_id", "maf_id"
    )


@job
def upload_outbox(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Encode each accepted upload as a message for its site's transport, and summarise the message contents.

    Writes `outgoing/file_tasks` and `outgoing/file_transfers` using the warehouse's input schemas.
    The summary is built by decoding the written messages.
    """
    shipment = _check_shipment(spark, data_dir, settings_dir)
    return messages.describe_outbox(*shipment.post_files(Outputs(spark, out_dir)))


@job
def outgoing_leak_sweep(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Scan all outgoing charts and files for any of their site's local ids, and send only those without leaks.

    Ids are matched anywhere within a value, regardless of which patient the value belongs to. Writes clean charts
    to `outgoing/bundles`, clean files to `outgoing/files`, findings to `site/leak_findings`, and blocked
    items to `site/held_back_items`. Returns the findings.
    """
    out = Outputs(spark, out_dir)
    leak_scan = Sweep.run(
        _check_shipment(spark, data_dir, settings_dir),
        read_table(spark, data_dir, "linkage_replies"),
    )
    (findings, _), *_ = run_concurrently(
        spark,
        lambda: out.replace_all(
            {
                "site/leak_findings": leak_scan.findings,
                "site/held_back_items": leak_scan.held_back(),
            }
        ),
        lambda: shipping.write_with_sidecars(
            leak_scan.clean_files(), out.path("outgoing/files")
        ),
        lambda: ChartOutbox(out, "bundles", LOCAL_ID_KEY).send(
            leak_scan.clean_bundles()
        ),
    )
    return findings


@job
def maf_rewrite_keep_blank(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Pseudonymise valid uploads, preserving blank barcodes so that tumor-only files can also be shared.

    Clinical records aren't required. Writes `outgoing/rewritten/<partner_id>/<upload_id>.maf`, and
    lists uploads containing a patient with no pseudonym in `site/held_back`. Returns the rewritten
    records, with the header as row 0.
    """
    out = Outputs(spark, out_dir)
    uploads = _read_uploads(spark, data_dir)
    replies = read_table(spark, data_dir, "linkage_replies")
    validation_results = upload_checks.validate_uploads(
        uploads, _read_sites(spark, data_dir)
    )
    uploads, mappings = shipping.stage_upload_decisions(
        uploads,
        shipping.map_upload_pseudonyms(validation_results, pseudonym_map(replies)),
    )
    is_fully_mapped = size("unmapped_ids") == 0
    rewritten = shipping.rewrite(
        uploads, mappings.where(is_fully_mapped).select("upload_id", "pseudonyms")
    )
    records, _ = run_concurrently(
        spark,
        lambda: shipping.write_uncompressed_mafs(
            rewritten, out.path("outgoing/rewritten")
        ),
        lambda: out.table("site/held_back").replace(
            mappings.where(~is_fully_mapped).drop("pseudonyms")
        ),
    )
    return records


@job
def maf_file_verdict(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Validate each upload, reporting its first error, if any, and malformed sample ids. Writes `site/verdicts`."""
    validation_results = _validate_uploads(spark, data_dir).select(
        "upload_id", "partner_id", "code", "invalid_ids", "row_count"
    )
    return Outputs(spark, out_dir).table("site/verdicts").replace(validation_results)


@job
def maf_scan(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the rows of all valid uploads into one table, resolving columns by name rather than position."""
    return select_columns(
        _read_valid_uploads(spark, data_dir), ["upload_id"], _SCANNED_COLUMNS
    )


@job
def landed_maf_scan(
    spark: SparkSession, data_dir: DataDir, source_dir: str
) -> DataFrame:
    """Like `maf_scan`, but read `<source_dir>/<partner_id>/*.maf` directly, with no limit on file size.

    A large file is split across tasks, even if it has quoted line breaks, and is never loaded into a single row.
    Returns the rows of the valid files, keyed by `partner_id`, `file_name` and `row_no`.
    """
    valid_files = upload_checks.filter_valid_uploads(
        landed_files(spark, source_dir), _read_sites(spark, data_dir)
    )
    return select_columns(valid_files, ["partner_id", "file_name"], _SCANNED_COLUMNS)


@job
def maf_header_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List all header errors in each upload, not just the first, so that a site can fix them all at once."""
    return upload_checks.find_header_errors(
        _read_uploads(spark, data_dir), _read_sites(spark, data_dir)
    )


@job
def maf_row_errors(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """List every row with invalid bytes, a wrong field count or an invalid barcode. Writes `site/row_quarantine`."""
    row_errors = upload_checks.find_row_errors(_read_uploads(spark, data_dir))
    return Outputs(spark, out_dir).table("site/row_quarantine").replace(row_errors)


@job
def maf_column_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile the columns that each site delivers, since unvalidated columns pass through to the warehouse."""
    return upload_checks.profile_columns(_read_valid_uploads(spark, data_dir))


@job
def maf_leak_scan(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find local patient ids in columns that are not pseudonymised."""
    valid_uploads = upload_checks.filter_valid_uploads(
        _read_uploads(spark, data_dir), _read_sites(spark, data_dir), all_samples=True
    )
    return upload_checks.leaked_ids(valid_uploads)


@job
def upload_fingerprints(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Hash every upload and detect duplicate content within and across sites."""
    fingerprints = stage(
        upload_checks.fingerprint_uploads(read_table(spark, data_dir, "maf_uploads"))
    )
    return upload_checks.find_duplicate_uploads(fingerprints)


@job
def upload_chunk_changes(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Hash each upload's chunks and list those that its site has not uploaded before.

    Writes each chunk's position, length and hash to `site/upload_chunks`, for use by `upload_chunk_diff`.
    """
    uploads = read_table(spark, data_dir, "maf_uploads")
    return chunks.detect_chunk_changes(
        uploads,
        Outputs(spark, out_dir)
        .table(_CHUNKS_TABLE)
        .replace(chunks.upload_chunks(uploads)),
    )


@job
def upload_chunk_diff(
    spark: SparkSession, data_dir: str, first_id: int, second_id: int
) -> DataFrame:
    """List the chunks removed, added or moved between two uploads, without reading either file.

    `data_dir` is the output directory of `upload_chunk_changes`.
    """
    return chunks.diff_upload_chunks(
        Outputs(spark, data_dir).table(_CHUNKS_TABLE).read(), first_id, second_id
    )


@job
def upload_clinical_completeness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report whether each patient in each valid upload has a clinical record at the site, and its completeness."""
    samples = upload_checks.explode_upload_samples(_validate_uploads(spark, data_dir))
    return charts.check_chart_completeness(
        samples, read_table(spark, data_dir, "site_resources")
    )


@job
def partner_quality_scorecard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count accepted and rejected uploads per site and month, with totals per site and overall."""
    return upload_checks.build_scorecard(_validate_uploads(spark, data_dir))
