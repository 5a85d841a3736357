"""Parse the AES-SIV keys of the sites' pseudonymisation services from Tink JSON keysets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    length,
    lit,
    startswith,
    substring,
    unhex,
    when,
)

from variantlake.functions.codecs import from_base64
from variantlake.functions.json_shapes import (
    INTEGER,
    TEXT,
    Required,
    is_complete,
    list_of,
    parse_strict,
    record,
)
from variantlake.functions.text import find_first
from variantlake.operators.frames import evaluate_once

# The fields of Tink's JSON keyset format.
_KEY_SCHEMA = record(
    keyData=Required(record(typeUrl=Required(TEXT), value=Required(TEXT))),
    outputPrefixType=Required(TEXT),
    keyId=Required(INTEGER),
    status=Required(TEXT),
)
_KEYSET_SCHEMA = record(
    primaryKeyId=Required(INTEGER), key=Required(list_of(_KEY_SCHEMA))
)
# A key's value is a serialised protobuf message: this tag and length header, followed by the key bytes.
_VALUE_HEAD, _KEY_BYTES = b"\x12\x40", 64


def extract_primary_keys(keysets_df: DataFrame) -> DataFrame:
    """Return `key`, ciphertext `prefix` and `spelling` for each site with a valid, enabled AES-SIV primary key."""
    parsed_df = evaluate_once(
        keysets_df, keyset=parse_strict("keyset_json", _KEYSET_SCHEMA)
    ).where(is_complete(col("keyset"), _KEYSET_SCHEMA))
    primary_key = find_first(
        "keyset.key", lambda key: key["keyId"] == col("keyset.primaryKeyId")
    )
    keys_df = evaluate_once(parsed_df, primary=primary_key).withColumn(
        "value", from_base64("primary.keyData.value")
    )
    # A ciphertext starts with a version byte and the key ID, unless the output prefix type is RAW.
    prefix_type = col("primary.outputPrefixType")
    prefix = when(prefix_type == "RAW", "").otherwise(
        format_string("01%08x", "primary.keyId")
    )
    is_usable = (
        (col("primary.status") == "ENABLED")
        & col("primary.keyData.typeUrl").endswith(".AesSivKey")
        & prefix_type.isin("TINK", "RAW")
        & startswith("value", lit(_VALUE_HEAD))
        & (length("value") == len(_VALUE_HEAD) + _KEY_BYTES)
    )
    key_material = substring("value", -_KEY_BYTES, _KEY_BYTES)
    return keys_df.where(is_usable).select(
        "partner_id",
        "spelling",
        unhex(prefix).alias("prefix"),
        key_material.alias("key"),
    )
