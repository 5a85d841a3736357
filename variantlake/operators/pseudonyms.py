"""Map local ids to pseudonyms, either issued by a site's service or computed from the site's secret."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    sha2,
    size,
    struct,
    translate,
    unhex,
    when,
)

from variantlake.functions.codecs import to_base64
from variantlake.functions.crypto import (
    derive_hmac_key,
    hmac_sha256,
    siv_decrypt,
    siv_encrypt,
    with_siv_key,
)
from variantlake.functions.ids import (
    patient_of,
    extract_barcode_suffix,
    replace_patient_id,
)
from variantlake.functions.text import (
    find_first,
    coalesce_empty_array,
    collect_sorted_list,
)
from variantlake.operators.frames import (
    evaluate_once,
    last_per_key,
    lookup_side,
    repartition_by_key,
)

LOCAL_ID_KEY = ["partner_id", "local_id"]


def pivot_replies(replies: DataFrame) -> DataFrame:
    """Extract each reply's first `local_id` and `crypto_id` into columns, using null for a missing id."""

    def get_first_id(id_type: str) -> Column:
        first_match = find_first(
            "id_list",
            lambda item: (item["id_type"] == id_type) & isnotnull(item["id_string"]),
        )
        return first_match["id_string"]

    return evaluate_once(
        replies, local_id=get_first_id("localid"), crypto_id=get_first_id("cryptoid")
    ).drop("id_list")


def is_complete_reply() -> Column:
    return isnotnull("local_id") & isnotnull("crypto_id")


def get_latest_mappings(pivoted_replies: DataFrame) -> DataFrame:
    """Return the latest complete reply for each site and local id."""
    return last_per_key(
        pivoted_replies.where(is_complete_reply()),
        LOCAL_ID_KEY,
        ["replied_at", "reply_id"],
    )


def pseudonym_map(replies: DataFrame) -> DataFrame:
    """Return one row per site and local id, with its current `pseudonym`."""
    latest = get_latest_mappings(pivot_replies(replies))
    return lookup_side(
        latest.select(*LOCAL_ID_KEY, col("crypto_id").alias("pseudonym"))
    )


def find_mapping_conflicts(replies: DataFrame) -> DataFrame:
    """Find local ids ever mapped to multiple pseudonyms (split), and pseudonyms mapped to multiple ids (shared)."""

    def build_candidate(
        conflict_type: str, id_column: str, other_column: str
    ) -> Column:
        return struct(
            lit(conflict_type).alias("conflict"),
            col(id_column).alias("id_value"),
            col(other_column).alias("other"),
        )

    candidates = array(
        build_candidate("split", "local_id", "crypto_id"),
        build_candidate("shared", "crypto_id", "local_id"),
    )
    group_keys = ["partner_id", "conflict", "id_value"]
    return (
        pivot_replies(replies)
        .where(is_complete_reply())
        .select("partner_id", "replied_at", inline(candidates))
        .groupBy(*group_keys, "other")
        .agg(count("*").alias("replies"), F.max("replied_at").alias("replied_at"))
        .groupBy(*group_keys)
        .agg(
            collect_sorted_list("other").alias("counterparts"),
            F.sum("replies").alias("reply_count"),
            F.max("replied_at").alias("last_replied_at"),
        )
        .where(size("counterparts") > 1)
    )


def pseudonymise_sample_ids(samples: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """Map each site's distinct uploaded samples to pseudonymous ids, or null if the patient has no pseudonym."""
    upload_counts = samples.groupBy(*LOCAL_ID_KEY, "sample_id").agg(
        count("*").alias("upload_count")
    )
    return upload_counts.join(pseudonyms, LOCAL_ID_KEY, "left").select(
        "partner_id",
        "sample_id",
        "local_id",
        extract_barcode_suffix("sample_id").alias("suffix"),
        "pseudonym",
        replace_patient_id("sample_id", "pseudonym").alias("pseudo_sample_id"),
        "upload_count",
    )


def resolve_local_ids(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Resolve the patients in the variants table to local ids, using the source site's replies."""
    patients = (
        calls.select("partner_id", "tumor_sample_barcode")
        .distinct()
        .groupBy("partner_id", patient_of("tumor_sample_barcode").alias("patient_id"))
        .agg(count("*").alias("sample_count"))
    )
    mapping_history = (
        pivot_replies(replies)
        .where(is_complete_reply())
        .select(*LOCAL_ID_KEY, "crypto_id")
        .distinct()
    )
    reverse_lookup = (
        mapping_history.join(pseudonym_map(replies), LOCAL_ID_KEY)
        .groupBy("partner_id", col("crypto_id").alias("patient_id"))
        .agg(
            collect_sorted_list("local_id").alias("local_ids"),
            bool_and(col("pseudonym") == col("crypto_id")).alias("is_current"),
        )
    )
    status = (
        when(isnull("local_ids"), "unknown")
        .when(size("local_ids") > 1, "ambiguous")
        .when(col("is_current"), "resolved")
        .otherwise("superseded")
    )
    return patients.join(reverse_lookup, ["partner_id", "patient_id"], "left").select(
        "partner_id",
        "patient_id",
        status.alias("status"),
        coalesce_empty_array("local_ids").alias("local_ids"),
        "sample_count",
    )


def keyed(ids: DataFrame, secrets: DataFrame) -> DataFrame:
    """Add `pseudonym`, the HMAC of each local id keyed by its site's `secret`. Sites without a secret are dropped."""
    keys = secrets.select("partner_id", derive_hmac_key("secret").alias("key"))
    pseudonym = hmac_sha256(col("key"), "local_id")
    return ids.join(keys, "partner_id").select(
        *ids.columns, pseudonym.alias("pseudonym")
    )


def _derive_siv_keys(secrets: DataFrame) -> DataFrame:
    # The prefix provides domain separation from other uses of the same secret.
    key_bytes = unhex(sha2(concat(lit("reversible pseudonym\0"), "secret"), 512))
    return with_siv_key(secrets, key_bytes).select("partner_id", "siv_key")


def encrypt(ids: DataFrame, secrets: DataFrame) -> DataFrame:
    """Add `pseudonym`, the hex-encoded AES-SIV ciphertext of each local id under its site's `secret`."""
    ciphertext_hex = lower(F.hex(siv_encrypt("local_id")))
    ids_with_keys = repartition_by_key(ids, "local_id").join(
        _derive_siv_keys(secrets), "partner_id"
    )
    return ids_with_keys.select(*ids.columns, ciphertext_hex.alias("pseudonym"))


def recover_local_ids(pseudonyms: DataFrame, secrets: DataFrame) -> DataFrame:
    """Decrypt `pseudonym` into `recovered_id` using only the site's `secret`; null if either is invalid."""
    ciphertext = when(
        col("pseudonym").rlike(r"\A(?:[0-9a-f]{2})++\z"), unhex("pseudonym")
    )
    plaintext = siv_decrypt("sealed").cast("string")
    joined = evaluate_once(pseudonyms, sealed=ciphertext).join(
        _derive_siv_keys(secrets), "partner_id", "left"
    )
    return joined.select(*pseudonyms.columns, plaintext.alias("recovered_id"))


def assign_service_pseudonyms(
    ids: DataFrame, issued: DataFrame, keys: DataFrame
) -> DataFrame:
    """Assign each local id the pseudonym that its site's service has issued, or would issue.

    `keys` comes from `extract_primary_keys`. A site's key is used only if it reproduces more than half
    of the pseudonyms the service actually issued, since a wrong or retired key would silently give
    patients a second pseudonym. `source` is issued, computed, or pending if the pseudonym must be
    requested from the service. `key_status` is verified, mismatch, unchecked or no_key.
    """
    ciphertext = concat("prefix", siv_encrypt("local_id"))
    computed_pseudonym = (
        when(col("spelling") == "hex", lower(F.hex(ciphertext)))
        .when(col("spelling") == "base64", to_base64(ciphertext))
        .otherwise(translate(to_base64(ciphertext), "+/=", "-_"))
    )
    keys = with_siv_key(keys, col("key")).select(
        "partner_id", "spelling", "prefix", "siv_key"
    )
    key_checks = (
        issued.join(keys, "partner_id")
        .groupBy("partner_id")
        .agg(
            (2 * count_if(computed_pseudonym == col("pseudonym")) > count("*")).alias(
                "agrees"
            )
        )
    )
    key_status = (
        when(isnull("siv_key"), "no_key")
        .when(isnull("agrees"), "unchecked")
        .when(col("agrees"), "verified")
        .otherwise("mismatch")
    )
    source = (
        when(isnotnull("pseudonym"), "issued")
        .when(col("agrees"), "computed")
        .otherwise("pending")
    )
    return (
        ids.join(issued, LOCAL_ID_KEY, "left")
        .join(keys.join(key_checks, "partner_id", "left"), "partner_id", "left")
        .select(
            *LOCAL_ID_KEY,
            coalesce("pseudonym", when(col("agrees"), computed_pseudonym)).alias(
                "pseudonym"
            ),
            source.alias("source"),
            key_status.alias("key_status"),
        )
    )
