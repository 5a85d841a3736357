"""Naming conventions for sample barcodes, sender IDs, file names and raw-zone object keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    instr,
    lit,
    locate,
    map_from_arrays,
    regexp_extract,
    substr,
    substring_index,
    try_element_at,
    when,
)

from variantlake.functions.text import ColumnOrName, column

SIDECAR_FOLDER = "meta/"
_MAF_KEY_PATTERN = r"\A([^/]+)/([^/]+)\.maf(?:\.zstd?)?\z"
_SIDECAR_KEY_PATTERN = r"\Ameta/([^/]+)\.json\z"

# The content type served for each file extension.
CONTENT_TYPES = {
    "txt": "text/plain; charset=utf-8",
    "tsv": "text/plain; charset=utf-8",
    "maf": "text/plain; charset=utf-8",
    "json": "application/json",
    "zst": "application/zstd",
    "zstd": "application/zstd",
}
DEFAULT_CONTENT_TYPE = "application/octet-stream"


def patient_of(barcode: ColumnOrName) -> Column:
    """Extract the patient ID from `<patient>_<suffix>`, or return the whole barcode if it has no underscore."""
    return substring_index(barcode, "_", 1)


def extract_barcode_suffix(barcode: ColumnOrName) -> Column:
    """Return the part of a barcode after its first underscore."""
    return substr(barcode, instr(barcode, "_") + 1)


def is_sample_id(barcode: ColumnOrName) -> Column:
    return contains(barcode, lit("_"))


def replace_patient_id(barcode: ColumnOrName, patient_id: ColumnOrName) -> Column:
    """Replace a barcode's patient ID, e.g. with a pseudonym, keeping the sample suffix."""
    return concat(patient_id, substr(barcode, instr(barcode, "_")))


def is_app_id(sender: ColumnOrName) -> Column:
    """Check whether a sender ID matches `<app>.<proxy>.<broker>`, where only the broker may contain dots."""
    return column(sender).rlike(r"(?s)\A[^.]+\.[^.]+\..")


def extract_proxy_id(sender: ColumnOrName) -> Column:
    """Return the `<app>.<proxy>` prefix of a sender ID."""
    return substring_index(sender, ".", 2)


def is_valid_file_name(name: ColumnOrName) -> Column:
    """Check whether a name contains only Unicode letters and digits, `_`, `.`, `-` and `/`."""
    return column(name).rlike(r"\A[\p{IsAlphabetic}\p{N}_.\-/]*+\z")


def build_compressed_name(maf_id: ColumnOrName) -> Column:
    return concat(maf_id, lit(".maf.zstd"))


def build_object_key(folder: ColumnOrName, name: ColumnOrName) -> Column:
    return concat(folder, lit("/"), name)


def sidecar_key(maf_id: ColumnOrName) -> Column:
    return concat(lit(SIDECAR_FOLDER), maf_id, lit(".json"))


def is_maf_key(key: ColumnOrName) -> Column:
    """Check whether a key matches `<partner_id>/<maf_id>` followed by `.maf`, `.maf.zst` or `.maf.zstd`."""
    return column(key).rlike(_MAF_KEY_PATTERN)


def parse_maf_key(key: ColumnOrName) -> list[Column]:
    """Parse a MAF object key into `partner_id` and `maf_id` columns."""
    return [
        regexp_extract(key, _MAF_KEY_PATTERN, 1).alias("partner_id"),
        regexp_extract(key, _MAF_KEY_PATTERN, 2).alias("maf_id"),
    ]


def is_sidecar_key(key: ColumnOrName) -> Column:
    # Check the prefix separately so the scan can use it for data skipping.
    return column(key).startswith(SIDECAR_FOLDER) & column(key).rlike(
        _SIDECAR_KEY_PATTERN
    )


def extract_sidecar_maf_id(key: ColumnOrName) -> Column:
    return regexp_extract(key, _SIDECAR_KEY_PATTERN, 1)


def extract_extension(key: ColumnOrName) -> Column:
    """Return a key's last file extension, or null if its basename has no dot after the first character."""
    basename = substring_index(key, "/", -1)
    return when(locate(".", basename, 2) > 0, substring_index(basename, ".", -1))


def content_type(extension: ColumnOrName) -> Column:
    types_by_extension = map_from_arrays(
        lit(list(CONTENT_TYPES)), lit(list(CONTENT_TYPES.values()))
    )
    return coalesce(
        try_element_at(types_by_extension, extension), lit(DEFAULT_CONTENT_TYPE)
    )
