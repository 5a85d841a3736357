"""Jaccard similarity between the distinct variant sets of tumor samples."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from variantlake.functions.ids import patient_of
from variantlake.functions.text import coalesce_zero
from variantlake.functions.variants import (
    TUMOR_BARCODE_COLUMN,
    VARIANT_COLUMNS,
    patient_id,
    variant,
)
from variantlake.operators.frames import lookup_side, salted_join
from variantlake.operators.lake import variant_rows
from variantlake.session import run_concurrently
from variantlake.sources.scratch import stage


def _suffix_columns(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})


def _self_join_pairs(df: DataFrame, join_keys: list[str], id_col: str) -> DataFrame:
    """Self-join on `join_keys`, keeping each pair once with the lower `id_col` first. Non-key columns end in _a/_b."""
    value_cols = [column for column in df.columns if column not in join_keys]
    joined = salted_join(
        _suffix_columns(df, "a", *value_cols),
        _suffix_columns(df, "b", *value_cols),
        join_keys,
        f"{id_col}_a",
    )
    return joined.where(col(f"{id_col}_a") < col(f"{id_col}_b"))


def _union_size() -> Column:
    return col("size_a") + col("size_b") - col("shared")


def compare_within_patients(calls: DataFrame) -> DataFrame:
    """Count the shared and private variants for each pair of tumors from the same patient.

    Most patients have a single tumor and are filtered out before any variants are shuffled.
    """
    sample_counts = calls.groupBy(patient_id()).agg(
        count_distinct(TUMOR_BARCODE_COLUMN).alias("samples")
    )
    variants = calls.select(
        patient_id(),
        col(TUMOR_BARCODE_COLUMN).alias("sample"),
        variant().alias("variant"),
    )
    variant_sets = stage(
        variants.join(
            stage(sample_counts.where(col("samples") > 1)), "patient_id", "left_semi"
        ).distinct()
    )
    set_sizes = variant_sets.groupBy("patient_id", "sample").agg(
        count("variant").alias("size")
    )
    pairs, shared_variants = run_concurrently(
        calls.sparkSession,
        lambda: _self_join_pairs(stage(set_sizes), ["patient_id"], "sample"),
        lambda: _self_join_pairs(variant_sets, ["patient_id", "variant"], "sample"),
    )
    overlaps = shared_variants.groupBy("sample_a", "sample_b").agg(
        count("*").alias("shared")
    )
    pair_counts = pairs.join(overlaps, ["sample_a", "sample_b"], "left").withColumn(
        "shared", coalesce_zero("shared")
    )
    return pair_counts.select(
        "sample_a",
        "sample_b",
        "patient_id",
        "shared",
        (col("size_a") - col("shared")).alias("only_a"),
        (col("size_b") - col("shared")).alias("only_b"),
        try_divide("shared", _union_size()).alias("jaccard"),
    )


def near_duplicates(
    calls: DataFrame, min_jaccard: float = 0.7, min_variants: int = 10
) -> DataFrame:
    """Find all sample pairs from different patients with a Jaccard similarity of at least `min_jaccard`.

    The result is exact without comparing all pairs. Samples with too many private variants are
    pruned, and identical variant sets are deduplicated. Two sets are then compared only if they
    share one of their rarest variants, so hotspots generate no candidates. This is the prefix
    filter of Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007).
    """
    threshold = Fraction(str(min_jaccard)).limit_denominator()
    if not 0 < threshold <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    variants = stage(
        variant_rows(calls, col(TUMOR_BARCODE_COLUMN).alias("sample")).withColumn(
            "hash", xxhash64(*VARIANT_COLUMNS)
        )
    )
    variant_sets = stage(
        variants.drop("hash")
        .join(
            stage(_find_candidate_samples(variants, threshold)), "sample", "left_semi"
        )
        .distinct()
    )
    members = stage(_group_identical_sets(variant_sets, min_variants))
    representatives = members.where(col("sample") == col("set"))
    similar = _find_similar_sets(
        variant_sets.join(representatives, "sample").drop("sample"), threshold
    )
    identical = representatives.where(isnull("sole_patient")).select(
        "set", "set", "size", "size", "size"
    )

    members_a, members_b = (
        _suffix_columns(members.select("set", "sample"), side, "set", "sample")
        for side in "ab"
    )
    pairs = salted_join(
        stage(similar.union(identical).join(members_a, "set_a")),
        members_b,
        ["set_b"],
        "sample_a",
    ).where(
        (patient_of("sample_a") != patient_of("sample_b"))
        & ((col("set_a") != col("set_b")) | (col("sample_a") < col("sample_b")))
    )
    samples = [
        struct(col(f"sample_{side}").alias("sample"), col(f"size_{side}").alias("size"))
        for side in "ab"
    ]
    first = least(*samples)
    second = greatest(*samples)
    return pairs.select(
        first["sample"].alias("sample_a"),
        second["sample"].alias("sample_b"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        "shared",
        (col("shared") / _union_size()).alias("jaccard"),
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _find_candidate_samples(variants: DataFrame, threshold: Fraction) -> DataFrame:
    """Find samples that may share enough variants with other patients. Shuffles hashes instead of full variants.

    Both bounds are conservative, so there are no false negatives: the shared row count is an upper bound
    on a sample's shared variants, and the bitmap's popcount is a lower bound on its private variants.
    """
    hashes = variants.select("sample", "hash")
    patient_hash = xxhash64(patient_of("sample"))
    shared_flags = hashes.groupBy("hash").agg(
        (F.min(patient_hash) != F.max(patient_hash)).alias("is_shared")
    )
    private_bit = when(isnull("is_shared"), expr("shiftleft(1L, int(pmod(hash, 64)))"))
    bounds = (
        hashes.join(stage(shared_flags.where("is_shared")), "hash", "left")
        .groupBy("sample")
        .agg(
            count("is_shared").alias("shared"),
            bit_count(coalesce_zero(bit_or(private_bit))).alias("private"),
        )
    )
    return bounds.where(
        _meets_threshold(col("shared"), col("shared") + col("private"), threshold)
    )


def _group_identical_sets(variant_sets: DataFrame, min_variants: int) -> DataFrame:
    """Return the `size` and `set` id of each sample with at least `min_variants` variants.

    The `set` id is the lowest barcode among samples with identical variant sets, compared by size and
    128-bit fingerprint. `sole_patient` is the patient that all of a set's samples belong to, if there is one.
    """
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), *VARIANT_COLUMNS)) for seed in (1, 2))
    )
    samples = (
        variant_sets.groupBy("sample")
        .agg(count("*").alias("size"), fingerprint.alias("fingerprint"))
        .where(col("size") >= min_variants)
    )
    min_patient = F.min(patient_of("sample"))
    max_patient = F.max(patient_of("sample"))
    distinct_sets = samples.groupBy("size", "fingerprint").agg(
        F.min("sample").alias("set"),
        when(min_patient == max_patient, min_patient).alias("sole_patient"),
    )
    return samples.join(lookup_side(distinct_sets), ["size", "fingerprint"]).drop(
        "fingerprint"
    )


def _find_similar_sets(variant_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (set_a, set_b, size_a, size_b, shared) for each pair of distinct sets that meets the threshold."""
    # Sets exclusive to the same patient don't need to be compared, so they get the same owner hash.
    owner_hash = xxhash64(isnull("sole_patient"), coalesce("sole_patient", "set"))
    variant_sets = variant_sets.select(
        "set", "size", owner_hash.alias("owner"), *VARIANT_COLUMNS
    )
    variant_stats = variant_sets.groupBy(*VARIANT_COLUMNS).agg(
        count("*").alias("holders"),
        (F.min("owner") != F.max("owner")).alias("is_shared"),
    )
    shared = stage(
        variant_sets.join(
            lookup_side(variant_stats.where("is_shared").drop("is_shared")),
            VARIANT_COLUMNS,
        )
    )

    # Prefix filter: a variant can be the rarest in a qualifying overlap only if its set has enough
    # variants that are at least as frequent.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("set").orderBy(desc("holders"))
    )
    frequency_counts = shared.groupBy("set", "size", "holders").count()
    rare_flags = frequency_counts.withColumn(
        "is_rare", _meets_threshold(cumulative_count, col("size"), threshold)
    )
    prefixes = stage(
        shared.join(rare_flags.where("is_rare"), ["set", "holders"], "left_semi").drop(
            "holders"
        )
    )
    candidates = (
        _self_join_pairs(prefixes, VARIANT_COLUMNS, "set")
        .where(col("owner_a") != col("owner_b"))
        .where(
            _meets_threshold(
                least("size_a", "size_b"), greatest("size_a", "size_b"), threshold
            )
        )
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )
    shared_variants = shared.select("set", *VARIANT_COLUMNS)
    return (
        salted_join(
            stage(candidates),
            _suffix_columns(shared_variants, "a", "set"),
            ["set_a"],
            "set_b",
        )
        .join(_suffix_columns(shared_variants, "b", "set"), ["set_b", *VARIANT_COLUMNS])
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .where(_meets_threshold(col("shared"), _union_size(), threshold))
    )
