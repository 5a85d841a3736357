"""Read, validate and reconcile the mutation files and sidecars in the raw zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    substring_index,
    try_validate_utf8,
    when,
)

from variantlake.functions.ids import (
    content_type,
    extract_extension,
    is_maf_key,
    is_sample_id,
    is_sidecar_key,
    parse_maf_key,
    patient_of,
    extract_sidecar_maf_id,
)
from variantlake.functions.text import has_duplicates
from variantlake.operators.frames import evaluate_once, first_per_key
from variantlake.operators.maf_files import (
    MafFiles,
    has_barcode_columns,
    is_first_piece,
)
from variantlake.operators.messages import listed_samples, parse_sidecar
from variantlake.sources.scratch import stage

FILE_KEY = ["partner_id", "maf_id"]


def parse_payloads(
    payloads: DataFrame, key_column: str, is_compressed: Column, comments: bool = True
) -> MafFiles:
    """Decompress and validate each `content`, adding a `readable` flag and a failure `reason`."""
    reason = (
        when(isnull("is_text"), "bad_zstd")
        .when(~col("is_text"), "bad_utf8")
        .when(~has_barcode_columns(), "no_barcode_columns")
        .when(has_duplicates("names"), "repeated_column")
        .when(isnull("samples"), "ragged_row")
    )
    validated = MafFiles.read(payloads, key_column, is_compressed, comments).check()
    return validated.apply(
        lambda files: evaluate_once(files, reason=reason).withColumn(
            "readable", isnull("reason")
        )
    )


def filter_maf_objects(objects: DataFrame) -> DataFrame:
    """Return the objects that are mutation files, with partner_id and maf_id parsed from their keys."""
    mafs = objects.where(is_maf_key("object_key"))
    return mafs.select(
        "object_key", *parse_maf_key("object_key"), "stored_at", "content"
    )


def parse_maf_objects(objects: DataFrame, comments: bool = True) -> MafFiles:
    """Parse the MAF objects with `parse_payloads`, keeping unreadable ones."""
    return parse_payloads(
        filter_maf_objects(objects),
        "object_key",
        ~col("object_key").endswith(".maf"),
        comments,
    )


def validate_maf_objects(objects: DataFrame, comments: bool = True) -> DataFrame:
    """Return one metadata row per MAF object, readable or not. Compression is inferred from the extension."""
    return (
        parse_maf_objects(objects, comments)
        .frame()
        .where(is_first_piece())
        .drop("content", "rows")
    )


def _group_keys_by_file(objects: DataFrame) -> DataFrame:
    """Collect the object `keys` for each partner_id and maf_id: at most three, one per extension."""
    return (
        filter_maf_objects(objects)
        .groupBy(*FILE_KEY)
        .agg(collect_list("object_key").alias("keys"))
    )


def _filter_objects_for_files(files: DataFrame, objects: DataFrame) -> DataFrame:
    return objects.join(
        stage(files.select(explode("keys").alias("object_key"))),
        "object_key",
        "left_semi",
    )


def describe_stored_files(validated: DataFrame, *metadata_columns: str) -> DataFrame:
    """Return the given metadata columns for each stored file, from its readable object with the lowest key."""
    return first_per_key(
        validated.where("readable").select(*FILE_KEY, "object_key", *metadata_columns),
        FILE_KEY,
        ["object_key"],
    )


def read_stored_files(objects: DataFrame, comments: bool = True) -> MafFiles:
    """Parse the readable stored files with their full content. If `comments` is false, `#` lines are data rows.

    The few files stored under multiple extensions are identified by their keys and deduplicated
    first, to avoid shuffling file content.
    """
    duplicate_files = _group_keys_by_file(objects).where(size("keys") > 1)
    if not duplicate_files.isEmpty():
        copies = stage(
            validate_maf_objects(
                _filter_objects_for_files(duplicate_files, objects), comments
            ).select(*FILE_KEY, "object_key", "readable")
        )
        redundant_keys = stage(
            copies.join(
                describe_stored_files(copies), "object_key", "left_anti"
            ).select("object_key")
        )
        objects = objects.join(redundant_keys, "object_key", "left_anti")
    return parse_maf_objects(objects, comments).apply(
        lambda files: files.where("readable")
    )


def find_unreadable_files(objects: DataFrame, loaded_rows: DataFrame) -> DataFrame:
    """Return the unreadable MAF objects with the failure reason. Their content stays in the raw zone.

    A file that has a single object and appears in `loaded_rows` is known to be readable and isn't parsed again.
    """
    files = _group_keys_by_file(objects).join(
        loaded_rows.groupBy(*FILE_KEY).count(), FILE_KEY, "left"
    )
    candidates = validate_maf_objects(
        _filter_objects_for_files(
            files.where(isnull("count") | (size("keys") > 1)), objects
        )
    )
    return candidates.where(~col("readable")).select("object_key", *FILE_KEY, "reason")


def parse_sidecar_objects(objects: DataFrame) -> DataFrame:
    """Return each sidecar object with the `maf_id` from its key and the parsed `sidecar`, null if malformed."""
    sidecar_objects = objects.where(is_sidecar_key("object_key"))
    parsed = evaluate_once(
        sidecar_objects,
        sidecar=parse_sidecar(try_validate_utf8(col("content").cast("string"))),
    )
    return parsed.select(
        "object_key",
        extract_sidecar_maf_id("object_key").alias("maf_id"),
        "stored_at",
        "content",
        "sidecar",
    )


def list_objects(objects: DataFrame, prefix: str | None = None) -> DataFrame:
    """List each object's top-level folder, extension, content type and size, optionally filtered by key prefix."""
    if prefix:
        objects = objects.where(col("object_key").startswith(prefix))
    extension = extract_extension("object_key")
    return objects.select(
        "object_key",
        when(
            col("object_key").contains("/"), substring_index("object_key", "/", 1)
        ).alias("top_folder"),
        extension.alias("extension"),
        content_type(extension).alias("content_type"),
        "size_bytes",
    )


def sample_index(parsed_sidecars: DataFrame) -> DataFrame:
    """Return one row per file, patient and sample in a well-formed sidecar, with the id's validation status."""
    metadata_columns = ["partner_id", "origin_maf_id", "checked_fhir"]
    patients = parsed_sidecars.select(
        "maf_id",
        *(f"sidecar.{name}" for name in metadata_columns),
        explode("sidecar.patient_to_sample").alias("patient_id", "samples"),
    )
    samples = patients.withColumn(
        "sample_id", explode(array_distinct(array_compact("samples")))
    )
    id_status = (
        when(~is_sample_id("sample_id"), "invalid")
        .when(patient_of("sample_id") != col("patient_id"), "wrong_patient")
        .otherwise("ok")
    )
    return samples.select(
        "maf_id",
        "patient_id",
        "sample_id",
        *metadata_columns,
        id_status.alias("id_status"),
    )


def reconcile_sidecar_samples(objects: DataFrame) -> DataFrame:
    """Compare the samples in each stored file with those listed in its sidecar."""
    file_samples = describe_stored_files(
        validate_maf_objects(objects), "samples"
    ).withColumn("actual", array_remove("samples", ""))
    sidecar_samples = (
        parse_sidecar_objects(objects)
        .where(isnotnull("sidecar"))
        .select("maf_id", listed_samples(col("sidecar")).alias("listed"))
    )
    only_in_file = array_except("actual", "listed")
    only_in_sidecar = array_except("listed", "actual")
    return file_samples.join(sidecar_samples, "maf_id").select(
        *FILE_KEY,
        size("actual").cast("bigint").alias("file_samples"),
        size("listed").cast("bigint").alias("listed_samples"),
        sort_array(only_in_file).alias("only_in_file"),
        sort_array(only_in_sidecar).alias("only_in_sidecar"),
        (size(only_in_file) + size(only_in_sidecar) == 0).alias("agrees"),
    )


def audit_objects(objects: DataFrame, calls: DataFrame) -> DataFrame:
    """Report the file, sidecar and load status of each MAF object and each orphaned sidecar."""
    file_status = (
        when(~col("readable"), "unreadable")
        .when(col("file_hash") != col("maf_id"), "hash_mismatch")
        .otherwise("ok")
    )
    files = validate_maf_objects(objects).select(
        "object_key", *FILE_KEY, file_status.alias("file_status")
    )
    sidecars = parse_sidecar_objects(objects).select(
        "maf_id",
        col("object_key").alias("sidecar_key"),
        col("sidecar.maf_id").alias("named_id"),
        col("sidecar.partner_id").alias("named_partner"),
    )
    loaded_files = (
        calls.select(*FILE_KEY)
        .distinct()
        .groupBy("maf_id")
        .agg(collect_list("partner_id").alias("loaded_for"))
    )
    sidecar_status = (
        when(isnull("sidecar_key"), "missing")
        .when(isnull("named_id"), "malformed")
        .when(
            (col("named_id") != col("maf_id"))
            | (col("named_partner") != col("partner_id")),
            "mismatch",
        )
        .otherwise("ok")
    )
    in_lake = isnotnull("loaded_for") & (
        isnull("partner_id") | array_contains("loaded_for", col("partner_id"))
    )
    return (
        files.join(sidecars, "maf_id", "full")
        .join(loaded_files, "maf_id", "left")
        .select(
            coalesce("object_key", "sidecar_key").alias("object_key"),
            "maf_id",
            coalesce("file_status", lit("missing")).alias("file_status"),
            sidecar_status.alias("sidecar_status"),
            in_lake.alias("in_lake"),
        )
    )
