"""Cohort analyses on the lake: data quality, mutation statistics and tumor comparisons."""

from pyspark.sql import DataFrame, SparkSession

from variantlake.operators import cohort, similarity
from variantlake.operators.clinical import get_patient_diagnoses
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job
from variantlake.sources.tables import DataDir, read_table


def _read_calls(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "variant_calls")


def _read_diagnoses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return get_patient_diagnoses(read_table(spark, data_dir, "central_resources"))


@job
def variant_consistency_checks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the rows in each file with missing or inconsistent values, which upload validation doesn't cover."""
    return cohort.check_consistency(_read_calls(spark, data_dir))


@job
def sample_mutation_burden(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each tumor's mutation counts, median allele fraction and burden percentile in the cohort."""
    return cohort.compute_mutation_burden(_read_calls(spark, data_dir))


@job
def gene_frequency_by_diagnosis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank genes within each diagnosis by the fraction of patients in whom they are mutated."""
    return cohort.compute_gene_frequencies(
        _read_calls(spark, data_dir), _read_diagnoses(spark, data_dir)
    )


@job
def recurrent_variants(
    spark: SparkSession, data_dir: DataDir, min_patients: int = 3
) -> DataFrame:
    """Find variants in at least `min_patients` patients. Those mostly from one site are more likely to be artefacts."""
    return cohort.find_recurrent_variants(_read_calls(spark, data_dir), min_patients)


@job
def patient_gene_matrix(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Build the sparse patient-by-gene matrix used by cohort plots and models. Writes `lake/patient_genes`."""
    matrix = cohort.build_alteration_matrix(_read_calls(spark, data_dir))
    return Outputs(spark, out_dir).table("lake/patient_genes").replace(matrix)


@job
def gene_cooccurrence(
    spark: SparkSession, data_dir: DataDir, top: int = 50
) -> DataFrame:
    """Measure co-occurrence and mutual exclusivity across patients for the most frequently mutated genes."""
    return cohort.compute_cooccurrence(_read_calls(spark, data_dir), top)


@job
def substitution_spectrum(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each sample's substitutions in the 96 trinucleotide contexts used in mutational signature analysis."""
    return cohort.compute_mutation_spectrum(_read_calls(spark, data_dir))


@job
def clustered_mutations(
    spark: SparkSession, data_dir: DataDir, max_gap: int = 1000, min_positions: int = 6
) -> DataFrame:
    """Find clusters of closely spaced substitutions (mutation showers) per tumor and chromosome."""
    return cohort.find_mutation_showers(
        _read_calls(spark, data_dir), max_gap, min_positions
    )


@job
def cohort_count_cube(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count patients and tumors by every combination of site, diagnosis and gender, to assess study feasibility."""
    return cohort.build_count_cube(
        _read_calls(spark, data_dir), _read_diagnoses(spark, data_dir)
    )


@job
def approx_cohort_counts(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patient and variant counts for each gene from per-site sketches that expose no ids.

    Writes the sketches to `lake/gene_sketches`, then merges the stored sketches.
    """
    sketches = cohort.gene_sketches(_read_calls(spark, data_dir))
    return cohort.merge_sketches(
        Outputs(spark, out_dir).table("lake/gene_sketches").replace(sketches)
    )


@job
def approx_allele_fraction_quantiles(
    spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    """Compare sequencing quality between sites by percentiles of allele fraction and read depth."""
    return cohort.compute_read_quantiles(_read_calls(spark, data_dir))


@job
def tumor_pair_comparison(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the tumors of each patient, such as primary and relapse, by shared and private variants."""
    return similarity.compare_within_patients(_read_calls(spark, data_dir))


@job
def near_duplicate_samples(
    spark: SparkSession,
    data_dir: DataDir,
    min_jaccard: float = 0.7,
    min_variants: int = 10,
) -> DataFrame:
    """Find samples from different patients with near-identical variants, suggesting a swap or duplicate enrolment."""
    return similarity.near_duplicates(
        _read_calls(spark, data_dir), min_jaccard, min_variants
    )
