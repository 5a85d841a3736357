"""Derived columns for the variants table: variant keys, genes, substitutions and allele fractions."""

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    startswith,
    struct,
    substr,
    substring,
    translate,
    try_add,
    when,
)

from variantlake.functions.ids import patient_of

TUMOR_BARCODE_COLUMN = "tumor_sample_barcode"
NORMAL_BARCODE_COLUMN = "matched_norm_sample_barcode"
VARIANT_COLUMNS = [
    "ncbi_build",
    "chromosome",
    "start_position",
    "reference_allele",
    "tumor_seq_allele2",
]

# Protein-altering variant classifications.
NONSYNONYMOUS = [
    "Missense_Mutation",
    "Nonsense_Mutation",
    "Nonstop_Mutation",
    "Splice_Site",
    "Translation_Start_Site",
    "Frame_Shift_Del",
    "Frame_Shift_Ins",
    "In_Frame_Del",
    "In_Frame_Ins",
]
BASES = ["A", "C", "G", "T"]
SUBSTITUTION_TYPES = ["C>A", "C>G", "C>T", "T>A", "T>C", "T>G"]
CHANNELS = [
    f"{five_prime}[{substitution}]{three_prime}"
    for substitution, five_prime, three_prime in product(
        SUBSTITUTION_TYPES, BASES, BASES
    )
]


def sample_id() -> Column:
    """Return the tumor barcode as the row's sample ID."""
    return col(TUMOR_BARCODE_COLUMN).alias("sample_id")


def patient_id() -> Column:
    return patient_of(TUMOR_BARCODE_COLUMN).alias("patient_id")


def normalize_chromosome() -> Column:
    """Strip a single `chr` prefix from the chromosome name."""
    chromosome = col("chromosome")
    return when(
        startswith(chromosome, lit("chr")), substr(chromosome, lit(4))
    ).otherwise(chromosome)


def has_variant() -> Column:
    return reduce(and_, map(isnotnull, VARIANT_COLUMNS))


def variant() -> Column:
    """Return a struct of the five variant key columns, or null if any of them is null."""
    key_columns = [
        normalize_chromosome().alias(name) if name == "chromosome" else name
        for name in VARIANT_COLUMNS
    ]
    return when(has_variant(), struct(*key_columns))


def gene() -> Column:
    """Return the gene symbol, or null if the variant caller reported `Unknown`."""
    return when(col("hugo_symbol") != "Unknown", col("hugo_symbol"))


def is_nonsynonymous() -> Column:
    return col("variant_classification").isin(NONSYNONYMOUS)


def is_substitution() -> Column:
    """Check whether the row has a variant that is a single-base substitution."""
    ref_allele = col("reference_allele")
    alt_allele = col("tumor_seq_allele2")
    return (
        has_variant()
        & ref_allele.isin(BASES)
        & alt_allele.isin(BASES)
        & (ref_allele != alt_allele)
    )


def _orient_to_pyrimidine_strand(forward: Column, reversed_order: Column) -> Column:
    """Express a substitution on the strand whose reference base is a pyrimidine (C or T)."""
    is_purine = col("reference_allele").isin("A", "G")
    return when(is_purine, translate(reversed_order, "ACGT", "TGCA")).otherwise(forward)


def change() -> Column:
    """Return the substitution type, one of the six from `C>A` to `T>G`."""
    substitution = concat_ws(">", "reference_allele", "tumor_seq_allele2")
    return _orient_to_pyrimidine_strand(substitution, substitution)


def has_channel() -> Column:
    """Check whether the row is a substitution with a trinucleotide context centered on its reference base."""
    center_matches_ref = substring("ref_context", 2, 1) == col("reference_allele")
    return (
        is_substitution()
        & center_matches_ref
        & col("ref_context").rlike(r"\A[ACGT]{3}\z")
    )


def channel() -> Column:
    """Return the SBS96 channel: the substitution type with its flanking bases, e.g. `A[C>T]G`."""
    five_prime = substring("ref_context", 1, 1)
    three_prime = substring("ref_context", 3, 1)
    substitution = concat(
        lit("["), "reference_allele", lit(">"), "tumor_seq_allele2", lit("]")
    )
    return _orient_to_pyrimidine_strand(
        concat(five_prime, substitution, three_prime),
        concat(three_prime, substitution, five_prime),
    )


def read_depth() -> Column:
    """Sum the reference and alternate read counts; return null if either is null or negative, or the sum is zero."""
    depth = try_add("t_ref_count", "t_alt_count")
    return when(
        (col("t_ref_count") >= 0) & (col("t_alt_count") >= 0) & (depth > 0), depth
    )


def allele_fraction() -> Column:
    return col("t_alt_count") / read_depth()
