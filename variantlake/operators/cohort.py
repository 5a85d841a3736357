"""Cohort statistics over the variants table.

The data is skewed: a single tumor can hold a tenth of all rows, and a hotspot is shared by many tumors.
Rows are therefore pre-aggregated on a key that includes both sample and variant before grouping by either alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    first,
    flatten,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    median,
    min_by,
    percentile_approx,
    pmod,
    posexplode,
    rank,
    size,
    sort_array,
    struct,
    substring,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from variantlake.functions import variants as V
from variantlake.functions.ids import patient_of
from variantlake.functions.text import (
    label_rollup_total,
    coalesce_none_label,
    index_of,
    collect_sorted_set,
)
from variantlake.functions.variants import (
    NORMAL_BARCODE_COLUMN,
    TUMOR_BARCODE_COLUMN,
    patient_id,
    sample_id,
)
from variantlake.operators.lake import variant_rows
from variantlake.operators.lookups import Sieve, bloom_filter_block_count
from variantlake.operators.raw_zone import FILE_KEY
from variantlake.sources.scratch import stage, stage_with_metrics

PERCENTILES = [5, 25, 50, 75, 95]
_FRACTION_BINS = 4096
_BASES_PER_BIN = 1 << 20
# With 2^13 registers a sketch's standard error is about 1.2%.
_SKETCH_BITS = 13


def check_consistency(calls: DataFrame) -> DataFrame:
    """Count the rows in each file that are duplicates, lack a variant or have inconsistent values."""
    start = col("start_position")
    ref_allele = col("reference_allele")
    alt_allele = col("tumor_seq_allele2")
    variant_type = col("variant_type")

    def is_invalid_allele(allele: Column) -> Column:
        return ~allele.rlike(r"\A(?:-|[ACGT]++)\z")

    def is_not_single_base(allele: Column) -> Column:
        return (allele == "-") | (length(allele) != 1)

    violations = {
        "no_variant": ~V.has_variant(),
        "bad_range": (start < 1) | (col("end_position") < start),
        "same_allele": ref_allele == alt_allele,
        "bad_allele": is_invalid_allele(ref_allele) | is_invalid_allele(alt_allele),
        "type_mismatch": ((variant_type == "INS") & (ref_allele != "-"))
        | ((variant_type == "DEL") & (alt_allele != "-"))
        | (
            (variant_type == "SNP")
            & (is_not_single_base(ref_allele) | is_not_single_base(alt_allele))
        ),
        "foreign_normal": patient_of(TUMOR_BARCODE_COLUMN)
        != patient_of(NORMAL_BARCODE_COLUMN),
    }
    # Shuffle full rows only for possible duplicates. A file's remaining rows collapse into one group.
    dedup_key = when(col("may_repeat"), struct(*calls.drop(*FILE_KEY).columns))
    n_rows = col("n_rows")
    return (
        _flag_possible_duplicates(calls)
        .groupBy(*FILE_KEY, dedup_key.alias("compared"))
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.sum(n_rows).alias("row_count"),
            F.sum(when(isnotnull("compared"), n_rows - 1).otherwise(0)).alias(
                "repeated_rows"
            ),
            *(F.sum(name).alias(name) for name in violations),
        )
    )


def _flag_possible_duplicates(calls: DataFrame) -> DataFrame:
    """Add `may_repeat`, which is true for every duplicated row and a few false positives. `calls` is read twice.

    Only row hashes are shuffled. Those that occur more than once go into a Bloom filter of bounded size.
    """
    hashed = calls.withColumn("row_hash", xxhash64(*calls.columns))
    duplicate_hashes = (
        hashed.groupBy("row_hash").count().where("count > 1").select("row_hash")
    )
    duplicate_hashes, metrics = stage_with_metrics(duplicate_hashes, hashes=count("*"))
    bloom_filter = Sieve.of(
        duplicate_hashes,
        bloom_filter_block_count(calls.sparkSession, metrics["hashes"]),
    )
    return bloom_filter.flag(hashed, ["row_hash"], "may_repeat").drop("row_hash")


def compute_mutation_burden(
    calls: DataFrame, large_sample_rows: int = 100_000
) -> DataFrame:
    """Compute each sample's variant counts, exact median allele fraction and burden percentile in the cohort.

    Spark's median buffers a group's values in one task, so it is used only for samples up to `large_sample_rows`.
    """
    sample_sizes = calls.groupBy(TUMOR_BARCODE_COLUMN).agg(
        (count("*") > large_sample_rows).alias("is_large")
    )
    large_samples, metrics = stage_with_metrics(
        sample_sizes.where("is_large"), samples=count("*")
    )
    variants = (
        calls.join(large_samples, TUMOR_BARCODE_COLUMN, "left")
        .groupBy(sample_id(), "is_large", V.variant().alias("variant"))
        .agg(
            F.max(when(V.has_variant(), V.allele_fraction())).alias("fraction"),
            bool_or(V.has_variant() & V.is_nonsynonymous()).alias("is_nonsynonymous"),
        )
    )
    samples = stage(
        variants.groupBy("sample_id", patient_of("sample_id").alias("patient_id")).agg(
            count("variant").alias("variant_count"),
            count_if("is_nonsynonymous").alias("nonsynonymous_count"),
            median(when(isnull("is_large"), col("fraction"))).alias("median_fraction"),
        )
    )
    # These unpartitioned windows stay small: n rows yield fewer than sqrt(2n) + 1 distinct counts.
    cumulative_share = F.sum("count").over(
        Window.orderBy("nonsynonymous_count")
    ) / F.sum("count").over(Window.partitionBy())
    percentiles = (
        samples.groupBy("nonsynonymous_count")
        .count()
        .withColumn("burden_percentile", cumulative_share)
    )
    ranked = samples.join(percentiles, "nonsynonymous_count")
    if metrics["samples"]:
        fractions = variants.where(col("is_large") & isnotnull("fraction")).groupBy(
            "sample_id", "fraction"
        )
        medians = _compute_weighted_medians(
            stage(fractions.agg(count("*").alias("weight")))
        )
        ranked = ranked.join(medians, "sample_id", "left")
        ranked = ranked.withColumn(
            "median_fraction", coalesce("median_fraction", "median")
        )
    return ranked.select(*samples.columns, "burden_percentile")


def _compute_weighted_medians(fractions: DataFrame) -> DataFrame:
    """Compute each sample's exact weighted median, sorting only the histogram bins that contain its middle ranks."""
    binned = fractions.withColumn("bin", floor(col("fraction") * _FRACTION_BINS))
    sample_window = Window.partitionBy("sample_id")
    total_weight = F.sum("weight").over(sample_window)
    median_ranks = {
        "low": floor((total_weight + 1) / 2),
        "high": floor(total_weight / 2) + 1,
    }

    def contains_rank(rank_col: str) -> Column:
        return (col("through") - col("weight") < col(rank_col)) & (
            col(rank_col) <= col("through")
        )

    median_bins = (
        binned.groupBy("sample_id", "bin")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "through": F.sum("weight").over(sample_window.orderBy("bin")),
                **median_ranks,
            }
        )
        .where(contains_rank("low") | contains_rank("high"))
        .select(
            "sample_id",
            "bin",
            *median_ranks,
            (col("through") - col("weight")).alias("below"),
        )
    )
    running_bin_weight = F.sum("weight").over(
        Window.partitionBy("sample_id", "bin").orderBy("fraction")
    )
    low, high = (
        F.max(when(contains_rank(rank_col), col("fraction")))
        for rank_col in median_ranks
    )
    return (
        binned.join(median_bins, ["sample_id", "bin"])
        .withColumn("through", col("below") + running_bin_weight)
        .groupBy("sample_id")
        .agg(((low + high) / 2).alias("median"))
    )


def get_mutated_genes(calls: DataFrame) -> DataFrame:
    """Return distinct (patient_id, gene) pairs with a nonsynonymous call, plus one null-gene row per patient."""
    gene = when(V.is_nonsynonymous(), V.gene())
    null_gene = lit(None).cast("string")
    genes = when(isnull(gene), array(null_gene)).otherwise(array(gene, null_gene))
    return calls.select(patient_id(), explode(genes).alias("gene")).distinct()


def compute_gene_frequencies(calls: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Compute the fraction of patients with a mutation in each gene, and rank genes by it within each diagnosis."""
    gene_counts = (
        get_mutated_genes(calls)
        .join(diagnoses, "patient_id", "left")
        .groupBy(coalesce_none_label("diagnosis").alias("diagnosis"), "gene")
        .agg(count("*").alias("mutated_patients"))
    )
    # Each window partition has one row per gene. The null-gene row counts all patients and sorts first.
    rank_window = Window.partitionBy("diagnosis").orderBy(
        isnotnull("gene"), desc("mutated_patients")
    )
    cohort_size = first("mutated_patients").over(rank_window)
    ranked = gene_counts.withColumns(
        {
            "cohort_patients": cohort_size,
            "frequency": col("mutated_patients") / cohort_size,
            "gene_rank": (rank().over(rank_window) - 1).cast("bigint"),
        }
    )
    return ranked.where(isnotnull("gene"))


def find_recurrent_variants(calls: DataFrame, min_patients: int = 3) -> DataFrame:
    """Find variants seen in at least `min_patients` patients, with the site that contributes the most patients."""
    variants = variant_rows(
        calls, sample_id(), patient_id(), "partner_id", V.gene().alias("gene")
    )
    # Most variants occur once. Counting by hash filters them out before the full rows are shuffled.
    variants = variants.withColumn("digest", xxhash64(*V.VARIANT_COLUMNS))
    recurrent_hashes = stage(
        variants.groupBy("digest").count().where(col("count") >= min_patients)
    )
    per_patient = (
        variants.join(recurrent_hashes, "digest", "left_semi")
        .groupBy(*V.VARIANT_COLUMNS, "patient_id")
        .agg(
            count_distinct("sample_id").alias("samples"),
            F.min("gene").alias("gene"),
            collect_sorted_set("partner_id").alias("partners"),
        )
    )
    # A patient submitted by several sites counts toward each site, but only once toward the variant's total.
    is_first_partner = col("at") == 0
    per_partner = (
        per_patient.select("*", posexplode("partners").alias("at", "partner_id"))
        .groupBy(*V.VARIANT_COLUMNS, "partner_id")
        .agg(
            F.min("gene").alias("gene"),
            count("*").alias("patients"),
            count_if(is_first_partner).alias("own_patients"),
            F.sum(when(is_first_partner, col("samples"))).alias("own_samples"),
        )
    )
    return (
        per_partner.groupBy(*V.VARIANT_COLUMNS)
        .agg(
            F.min("gene").alias("gene"),
            F.sum("own_patients").alias("patient_count"),
            F.sum("own_samples").alias("sample_count"),
            count("*").alias("partner_count"),
            min_by("partner_id", struct(-col("patients"), "partner_id")).alias(
                "top_partner_id"
            ),
            (F.max("patients") / F.sum("own_patients")).alias("top_partner_share"),
        )
        .where(col("patient_count") >= min_patients)
    )


def build_alteration_matrix(calls: DataFrame) -> DataFrame:
    """Summarise nonsynonymous alterations as one row per patient and gene.

    The first aggregation deduplicates variants, so the second only needs a plain count.
    """
    source_cols = {
        "samples": TUMOR_BARCODE_COLUMN,
        "classifications": "variant_classification",
        "protein_changes": "hgvsp_short",
    }
    samples, *array_aggs = (
        sort_array(array_distinct(flatten(collect_set(name)))).alias(name)
        for name in source_cols
    )
    return (
        calls.where(V.is_nonsynonymous() & isnotnull(V.gene()))
        .groupBy(patient_id(), V.gene().alias("gene"), V.variant().alias("variant"))
        .agg(*(collect_set(source).alias(name) for name, source in source_cols.items()))
        .groupBy("patient_id", "gene")
        .agg(
            size(samples).cast("bigint").alias("sample_count"),
            count("variant").alias("variant_count"),
            *array_aggs,
        )
    )


def compute_cooccurrence(calls: DataFrame, top_n: int = 50) -> DataFrame:
    """Build a 2x2 contingency table for each pair of the `top_n` most frequently mutated genes.

    To avoid exploding patients into gene pairs, each patient gets one indicator per top gene. Summing
    the indicators over one gene's patients gives that gene's entire row of the co-occurrence matrix.
    """
    mutated_genes = stage(get_mutated_genes(calls))
    # The null-gene row counts all patients.
    gene_counts = (
        mutated_genes.groupBy("gene")
        .count()
        .orderBy(isnotnull("gene"), desc("count"), "gene")
    )
    top_counts = dict(gene_counts.take(top_n + 1))
    n_patients = top_counts.pop(None, 0)
    gene_names = lit(sorted(top_counts)).cast("array<string>")
    patient_counts = lit([top_counts[name] for name in sorted(top_counts)]).cast(
        "array<bigint>"
    )

    indexed = mutated_genes.select(
        "patient_id", index_of(gene_names, col("gene")).alias("number")
    ).where(col("number") >= 0)
    profiles = indexed.groupBy("patient_id").agg(
        collect_list("number").alias("numbers")
    )
    counts_sql = ", ".join(
        f"count_if(array_contains(numbers, {index}))"
        for index in range(max(len(top_counts), 1))
    )
    matrix = (
        profiles.withColumn("a", explode("numbers"))
        .groupBy("a")
        .agg(expr(f"array({counts_sql})").alias("row"))
    )
    index_a = col("a")
    index_b = col("b")
    both = col("both_count")
    only_a = get(patient_counts, index_a) - both
    only_b = get(patient_counts, index_b) - both
    neither = n_patients - both - only_a - only_b
    return (
        matrix.select("a", posexplode("row").alias("b", "both_count"))
        .where(index_a < index_b)
        .select(
            get(gene_names, index_a).alias("gene_a"),
            get(gene_names, index_b).alias("gene_b"),
            "both_count",
            only_a.alias("only_a"),
            only_b.alias("only_b"),
            neither.alias("neither"),
            ((both + 0.5) * (neither + 0.5) / ((only_a + 0.5) * (only_b + 0.5))).alias(
                "odds_ratio"
            ),
        )
    )


def count_by_channel(calls: DataFrame) -> DataFrame:
    """Count each sample's distinct variants in each of the 96 substitution channels."""
    variants = variant_rows(
        calls.where(V.has_channel()), sample_id(), V.channel().alias("channel")
    )
    return (
        variants.distinct()
        .groupBy("sample_id", "channel")
        .agg(count("*").alias("variant_count"))
    )


def compute_mutation_spectrum(calls: DataFrame) -> DataFrame:
    """Extend `count_by_channel` with each channel's base change and its share of the sample's total."""
    share = col("variant_count") / F.sum("variant_count").over(
        Window.partitionBy("sample_id")
    )
    return count_by_channel(calls).select(
        "sample_id",
        "channel",
        substring("channel", 3, 3).alias("change"),
        "variant_count",
        share.alias("share"),
    )


def find_mutation_showers(
    calls: DataFrame, max_gap: int = 1000, min_positions: int = 6
) -> DataFrame:
    """Find runs of substitutions per sample and chromosome, with consecutive positions at most `max_gap` apart.

    Runs are first detected within bins of about 1 Mb, so no window sorts a whole chromosome.
    Only runs that are long enough or near a bin boundary are then merged across bins.
    """
    chromosome_key = ["sample_id", "ncbi_build", "chromosome"]
    positions = variant_rows(calls.where(V.is_substitution()), sample_id()).select(
        *chromosome_key, "start_position"
    )
    position = col("start_position")
    singleton_runs = positions.distinct().withColumns(
        {
            "stretch": position - pmod(position, _BASES_PER_BIN),
            "first_position": position,
            "last_position": position,
            "position_count": lit(1),
        }
    )
    is_long = col("position_count") >= min_positions
    is_near_start = pmod("first_position", _BASES_PER_BIN) < max_gap
    is_near_end = pmod("last_position", _BASES_PER_BIN) >= _BASES_PER_BIN - max_gap
    candidate_runs = _merge_adjacent_runs(
        singleton_runs, [*chromosome_key, "stretch"], max_gap
    ).where(is_long | is_near_start | is_near_end)
    mean_gap = try_divide(
        col("last_position") - col("first_position"), col("position_count") - 1
    )
    return (
        _merge_adjacent_runs(candidate_runs, chromosome_key, max_gap)
        .where(is_long)
        .withColumn("mean_gap", mean_gap)
    )


def _merge_adjacent_runs(
    runs: DataFrame, key_cols: list[str], max_gap: int
) -> DataFrame:
    """Merge consecutive runs that share a key and are at most `max_gap` apart."""
    position_window = Window.partitionBy(*key_cols).orderBy("first_position")
    continues_run = (
        try_subtract("first_position", lag("last_position").over(position_window))
        <= max_gap
    )
    return (
        runs.withColumn("starts_run", when(continues_run, 0).otherwise(1))
        .withColumn(
            "run",
            F.sum("starts_run").over(
                position_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*key_cols, "run")
        .agg(
            F.min("first_position").alias("first_position"),
            F.max("last_position").alias("last_position"),
            F.sum("position_count").alias("position_count"),
        )
        .drop("run")
    )


def build_count_cube(calls: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Compute exact patient and sample counts for every combination of site, diagnosis and gender."""
    dimensions = ["partner_id", "diagnosis", "gender"]
    samples = (
        calls.select("partner_id", TUMOR_BARCODE_COLUMN)
        .distinct()
        .select("partner_id", sample_id(), patient_id())
    )
    cube = (
        samples.join(diagnoses, "patient_id", "left")
        .withColumns({name: coalesce_none_label(name) for name in dimensions})
        .cube(*dimensions)
        .agg(
            struct(
                *(label_rollup_total(name).alias(name) for name in dimensions)
            ).alias("cell"),
            count_distinct("patient_id").alias("patient_count"),
            count_distinct("sample_id").alias("sample_count"),
        )
    )
    return cube.select("cell.*", "patient_count", "sample_count")


def gene_sketches(calls: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of patients and variants per site and gene. Sketches contain no ids."""
    variant_hash = when(V.has_variant(), xxhash64(V.variant()))
    return (
        calls.where(isnotnull(V.gene()))
        .groupBy("partner_id", V.gene().alias("gene"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(
                xxhash64(patient_of(TUMOR_BARCODE_COLUMN)), _SKETCH_BITS
            ).alias("patients"),
            hll_sketch_agg(variant_hash, _SKETCH_BITS).alias("variants"),
        )
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients and variants per gene across all sites, using only `gene_sketches` output."""
    return sketches.groupBy("gene").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        hll_sketch_estimate(hll_union_agg("variants")).alias("approx_variants"),
    )


def compute_read_quantiles(calls: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate allele fraction and depth percentiles per site and variant type, with rank error at most 1/accuracy."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    group_stats = (
        calls.where(isnotnull(V.read_depth()))
        .groupBy(
            "partner_id", coalesce_none_label("variant_type").alias("variant_type")
        )
        .agg(
            count("*").alias("row_count"),
            percentile_approx(V.allele_fraction(), probabilities, accuracy).alias(
                "allele_fraction"
            ),
            percentile_approx(V.read_depth(), probabilities, accuracy).alias("depth"),
        )
        .withColumn("percentile", lit(PERCENTILES))
    )
    quantiles = inline(arrays_zip("percentile", "allele_fraction", "depth"))
    return group_stats.select(
        "partner_id", "variant_type", "row_count", quantiles
    ).select(
        "partner_id",
        "variant_type",
        "percentile",
        "row_count",
        "allele_fraction",
        "depth",
    )
