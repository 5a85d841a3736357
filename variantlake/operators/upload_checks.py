"""Validation and reporting for the mutation (MAF) files uploaded at a site."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    contains,
    count_distinct,
    count_if,
    date_from_unix_date,
    exists,
    explode_outer,
    flatten,
    floor,
    get,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unix_seconds,
    when,
)

from variantlake.functions.ids import is_sample_id, patient_of
from variantlake.functions.maf import NORMAL_BARCODE, TUMOR_BARCODE
from variantlake.functions.text import (
    content_hash,
    has_duplicates,
    non_empty,
    label_rollup_total,
    coalesce_empty_array,
    coalesce_zero,
    trimmed,
)
from variantlake.operators.frames import evaluate_once, lookup_side
from variantlake.operators.maf_files import (
    MafFiles,
    explode_rows,
    has_barcode_columns,
    is_first_piece,
    is_ill_formed,
)
from variantlake.operators.sites import with_settings
from variantlake.sources.scratch import stage_with_metrics

HEADER_ERROR_CODES = ["MafEmptyHeader", "MafDuplicateHeader", "MafMissingColumn"]
# Maximum patient count for searching a field for each id directly. Above it, a substring join is used.
_SMALL_PATIENT_COUNT = 64


def prepare_upload_files(uploads: DataFrame, is_stored: bool = False) -> MafFiles:
    """Wrap the uploads as `MafFiles`. A stored table is scanned on demand; any other DataFrame is computed once."""
    return (MafFiles.scan if is_stored else MafFiles.read)(
        uploads.withColumnRenamed("body", "content"), "upload_id"
    )


def _with_required_columns(uploads: MafFiles, sites: DataFrame) -> MafFiles:
    required = split("required_columns", ",")
    return uploads.apply(
        lambda files: with_settings(files, sites, "required_columns").withColumn(
            "required", required
        )
    )


def _is_duplicate_name(name: Column, place: Column) -> Column:
    return array_position("names", name) <= place


def _run_upload_checks(
    uploads: MafFiles, sites: DataFrame, all_samples: bool = False
) -> DataFrame:
    return evaluate_once(
        _with_required_columns(uploads, sites).check(all_samples).frame(),
        code=_error_code(),
    )


@cache
def _error_code() -> Column:
    first_invalid_name = when(
        array_contains("names", "") | has_duplicates("names"),
        get(
            F.filter(
                "names",
                lambda name, place: (name == "") | _is_duplicate_name(name, place),
            ),
            0,
        ),
    )
    return (
        when(~col("header_is_text") | (first_invalid_name == ""), "MafEmptyHeader")
        .when(isnotnull(first_invalid_name), "MafDuplicateHeader")
        .when(size(array_except("required", "names")) > 0, "MafMissingColumn")
        .when(~has_barcode_columns(), "MafEmptyHeader")
        .when(isnull("samples"), "CsvError")
        .when(exists("samples", is_ill_formed), "MafInvalidSampleId")
        .otherwise("Ok")
    )


def validate_uploads(uploads: MafFiles, sites: DataFrame) -> DataFrame:
    """Return one row per upload with its `code`, `invalid_ids`, `row_count`, `samples` and hash (`origin_maf_id`).

    The code is the first validation error, or Ok if there is none. Header errors take precedence over row errors.
    """
    checked_uploads = _run_upload_checks(uploads, sites).where(is_first_piece())
    return checked_uploads.select(
        "upload_id",
        "partner_id",
        "uploaded_at",
        "code",
        coalesce_empty_array(
            when(col("code") == "MafInvalidSampleId", col("offenders"))
        ).alias("invalid_ids"),
        when(col("code") == "Ok", col("row_count")).alias("row_count"),
        "samples",
        col("file_hash").alias("origin_maf_id"),
    )


def filter_valid_uploads(
    uploads: MafFiles, sites: DataFrame, all_samples: bool = False
) -> DataFrame:
    """Return the parsed chunks of uploads that pass every check, optionally with each file's `all_samples`."""
    return _run_upload_checks(uploads, sites, all_samples).where(col("code") == "Ok")


def explode_upload_samples(
    validation_results: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Explode `validate_uploads` results into one row per valid upload and distinct non-blank `sample_id`.

    `local_id` is the sample's patient id. With `keep_empty`, an upload without samples yields one row of nulls.
    """
    valid_uploads = validation_results.where(col("code") == "Ok")
    explode = explode_outer if keep_empty else F.explode
    samples = valid_uploads.select(
        "upload_id",
        "partner_id",
        explode(array_remove("samples", "")).alias("sample_id"),
    )
    return samples.withColumn("local_id", patient_of("sample_id"))


def find_header_errors(uploads: MafFiles, sites: DataFrame) -> DataFrame:
    """Report all header errors for each upload. The check results are null if the header isn't valid UTF-8."""

    def sort_distinct(names: Column) -> Column:
        return sort_array(array_distinct(names))

    duplicate_names = coalesce_empty_array(
        when(has_duplicates("names"), F.filter("names", _is_duplicate_name))
    )
    checks = {
        "column_count": size("header"),
        "blank_names": size("names") - size(array_remove("names", "")),
        "duplicate_names": sort_distinct(array_remove(duplicate_names, "")),
        "missing_required": sort_distinct(array_except("required", "names")),
        "missing_barcodes": sort_distinct(
            array_except(lit([TUMOR_BARCODE, NORMAL_BARCODE]), "header")
        ),
    }
    is_readable = col("header_is_text")
    headers = (
        _with_required_columns(uploads, sites).open().frame().where(is_first_piece())
    )
    return headers.select(
        "upload_id",
        is_readable.alias("readable"),
        *(when(is_readable, check).alias(name) for name, check in checks.items()),
    )


def find_row_errors(uploads: MafFiles) -> DataFrame:
    """Return one row per row-level error, for every upload with a readable header and both barcode columns."""

    def build_error(problem: str, barcode: Column | None = None) -> Column:
        return struct(
            lit(problem).alias("problem"), lit(barcode).cast("string").alias("barcode")
        )

    def check_barcode(role: str) -> Column:
        barcode = get("fields", col(f"{role}_at"))
        blank_error = when(trimmed(barcode) == "", build_error(f"blank_{role}"))
        return when(
            ~is_sample_id(barcode),
            blank_error.otherwise(build_error(f"invalid_{role}", trimmed(barcode))),
        )

    errors = (
        when(~is_valid_utf8("record"), array(build_error("bad_utf8")))
        .when(size("fields") < col("width"), array(build_error("too_few_fields")))
        .when(size("fields") > col("width"), array(build_error("too_many_fields")))
        .otherwise(array(check_barcode("tumor"), check_barcode("normal")))
    )
    parsed_uploads = (
        uploads.open().frame().where(col("header_is_text") & has_barcode_columns())
    )
    rows = explode_rows(
        parsed_uploads.withColumn("width", size("header")),
        ["upload_id", "width", "tumor_at", "normal_at"],
    )
    checked_rows = rows.select(
        "upload_id", "row_no", size("fields").alias("field_count"), inline(errors)
    )
    return checked_rows.where(isnotnull("problem")).select(
        "upload_id", "row_no", "problem", "field_count", "barcode"
    )


def profile_columns(valid_uploads: DataFrame) -> DataFrame:
    """Profile each column per site: upload count, completeness, cardinality and maximum value length."""
    # Append a null placeholder row for the header, so that files without data rows still count toward their columns.
    rows_with_header = when(
        is_first_piece(), array_append("rows", lit(None).cast("string"))
    ).otherwise(col("rows"))
    rows = explode_rows(
        valid_uploads.withColumn("rows", rows_with_header),
        ["partner_id", "required", "names"],
    )
    is_header = isnull("fields")
    cells = rows.select("*", posexplode("names").alias("at", "column_name"))
    value_counts = cells.groupBy(
        "partner_id", "column_name", get("fields", "at").alias("value")
    ).agg(
        bool_or(is_header & array_contains("required", col("column_name"))).alias(
            "required"
        ),
        F.count("*").alias("cells"),
    )

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, col("cells")).otherwise(0))

    return (
        value_counts.withColumn("content", trimmed("value"))
        .groupBy("partner_id", "column_name")
        .agg(
            bool_or("required").alias("required"),
            count_cells_where(isnull("value")).alias("upload_count"),
            count_cells_where(isnotnull("value")).alias("row_count"),
            count_cells_where(col("content") == "").alias("blank_count"),
            count_distinct(non_empty("content")).alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def fingerprint_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload's metadata, with the body replaced by its content hash and size."""
    return uploads.select(
        "upload_id",
        "partner_id",
        "uploaded_at",
        content_hash("body").alias("origin_maf_id"),
        F.length("body").cast("bigint").alias("size_bytes"),
    )


def find_duplicate_uploads(fingerprints: DataFrame) -> DataFrame:
    """For each `fingerprint_uploads` row, find the site's first upload of that content and how many sites sent it."""
    first_uploads = fingerprints.groupBy("origin_maf_id", "partner_id").agg(
        min_by("upload_id", struct("uploaded_at", "upload_id")).alias("first_upload_id")
    )
    site_counts = first_uploads.groupBy("origin_maf_id").agg(
        F.count("first_upload_id").alias("site_count")
    )
    file_lookup = lookup_side(first_uploads.join(site_counts, "origin_maf_id"))
    return fingerprints.join(file_lookup, ["origin_maf_id", "partner_id"]).select(
        "upload_id",
        "origin_maf_id",
        "size_bytes",
        "first_upload_id",
        (col("upload_id") != col("first_upload_id")).alias("is_repeat"),
        "site_count",
    )


def leaked_ids(
    valid_uploads: DataFrame, direct_search_limit: int = _SMALL_PATIENT_COUNT
) -> DataFrame:
    """Find occurrences of a file's patient ids outside its barcode columns, grouped by upload, column and id.

    To keep the cost linear in files with more than `direct_search_limit` patients, each field is exploded
    into substrings matching the id lengths, and a semi join with the file's ids removes false positives.
    """
    files = evaluate_once(
        valid_uploads,
        patients=array_remove(array_distinct(transform("samples", patient_of)), ""),
    )
    search_input = files.select(
        "upload_id",
        "rows_before",
        "rows",
        transform(
            "names", lambda name: when(~name.isin(TUMOR_BARCODE, NORMAL_BARCODE), name)
        ).alias("names"),
        when(size("patients") <= direct_search_limit, col("patients")).alias("few"),
        sort_array(array_distinct(transform("patients", F.length))).alias("lengths"),
    )
    fields = (
        explode_rows(search_input, ["upload_id", "names", "few", "lengths"])
        .select("*", posexplode("fields").alias("at", "field"))
        .withColumn("column_name", get("names", "at"))
        .where((octet_length("field") >= get("lengths", 0)) & isnotnull("column_name"))
    )

    def extract_substrings(length: Column) -> Column:
        return regexp_extract_all(
            "field", concat(lit("(?s)(?=(.{"), length, lit("}))")), 1
        )

    candidates = coalesce(
        F.filter("few", lambda patient_id: contains("field", patient_id)),
        array_distinct(flatten(transform("lengths", extract_substrings))),
    )
    grouped_candidates = fields.withColumn("local_id", F.explode(candidates)).groupBy(
        "upload_id", "column_name", "local_id"
    )
    leaks, metrics = stage_with_metrics(
        grouped_candidates.agg(
            F.count("*").alias("row_count"),
            F.min("row_no").alias("first_row_no"),
            bool_or(isnull("few")).alias("is_guess"),
        ),
        guesses=count_if("is_guess"),
    )
    if metrics["guesses"]:
        patient_ids = files.where(is_first_piece()).select(
            "upload_id", F.explode("patients").alias("local_id")
        )
        leaks = leaks.join(patient_ids, ["upload_id", "local_id"], "left_semi")
    return leaks.select(
        "upload_id", "column_name", "local_id", "row_count", "first_row_no"
    )


def build_scorecard(validation_results: DataFrame) -> DataFrame:
    """Roll up `validate_uploads` results per site and UTC month, per site, and overall."""
    utc_day = date_from_unix_date(
        floor(unix_seconds("uploaded_at") / 86_400).cast("int")
    )
    month = substring(utc_day.cast("string"), 1, len("yyyy-MM"))
    code = col("code")
    counts = {
        "uploads": F.count("*"),
        "distinct_files": count_distinct("origin_maf_id"),
        "accepted": count_if(code == "Ok"),
        "header_errors": count_if(code.isin(HEADER_ERROR_CODES)),
        "row_errors": count_if(code == "CsvError"),
        "sample_id_errors": count_if(code == "MafInvalidSampleId"),
        "accepted_rows": coalesce_zero(F.sum("row_count")),
    }
    results_with_month = validation_results.withColumn("month", month)
    totals = results_with_month.rollup("partner_id", "month").agg(
        label_rollup_total("partner_id").alias("site"),
        label_rollup_total("month").alias("period"),
        *(count.alias(name) for name, count in counts.items()),
    )
    return totals.select(
        col("site").alias("partner_id"),
        col("period").alias("month"),
        *counts,
        (col("accepted") / col("uploads")).alias("accepted_share"),
    )
