"""Check that approximate aggregations and ML jobs stay within their error tolerances."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force.formats import group_by_key
from tests.builders import make_variant_call
from tests.support import (
    assert_same_rows,
    collect_tuples,
    write_tables,
    read_output_table,
)
from variantlake.functions.fhir import DIAGNOSES
from variantlake.functions.variants import SUBSTITUTION_TYPES, CHANNELS
from variantlake.operators import diagnosis_model
from variantlake.operators.clinical import get_patient_diagnoses
from variantlake.plans import cohort, cohort_sql, models
from variantlake.plans.common_sql import CALLS_CTE, PROFILES_CTE
from variantlake.sources.scratch import stage
from variantlake.sources.tables import read_tables


def test_sketch_estimates_are_close_to_exact_counts(spark, tables):
    select_list = "gene, count(*), count(DISTINCT patient_id), count(DISTINCT variant)"
    exact = sorted(
        collect_tuples(
            tables.sql(
                f"WITH {CALLS_CTE} SELECT {select_list} FROM calls WHERE gene IS NOT NULL GROUP BY gene"
            )
        )
    )
    estimated = sorted(
        collect_tuples(cohort.approx_cohort_counts(spark, tables.folder))
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, tables):
    groups = defaultdict(lambda: {"allele_fraction": [], "depth": []})
    for row in tables.variant_calls:
        counts = row.t_ref_count, row.t_alt_count
        if None not in counts and min(counts) >= 0 and sum(counts) > 0:
            group = groups[
                row.partner_id,
                "(none)" if row.variant_type is None else row.variant_type,
            ]
            group["depth"].append(sum(counts))
            group["allele_fraction"].append(row.t_alt_count / sum(counts))
    rows = cohort.approx_allele_fraction_quantiles(spark, tables.folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, p) for key in groups for p in (5, 25, 50, 75, 95)],
    )
    for row in rows:
        for metric, values in groups[row[:2]].items():
            values.sort()
            rank = len(values) * row.percentile / 100
            tolerance = 0.01 * len(values) + 1
            assert row.row_count == len(values) and row[metric] in values
            assert (
                bisect_left(values, row[metric]) + 1 - tolerance
                <= rank
                <= bisect_right(values, row[metric]) + tolerance
            )


def test_classifier_covers_all_patients_and_predicts_only_observed_classes(
    spark, tables
):
    rows = models.diagnosis_classifier(spark, tables.folder).collect()
    diagnoses_sql = f"""WITH {CALLS_CTE}, {PROFILES_CTE}
        SELECT DISTINCT patient_id, diagnosis FROM calls LEFT JOIN profiles USING (patient_id)"""
    labels = [
        (patient_id, label if label in DIAGNOSES else None)
        for patient_id, label in collect_tuples(tables.sql(diagnoses_sql))
    ]
    assert_same_rows([row[:2] for row in rows], labels)
    observed_classes = {label for _, label in labels} - {None}
    for row in rows:
        assert (
            (row.predicted in observed_classes and 0 < row.confidence <= 1)
            if len(observed_classes) > 1
            else row[2:] == (None, None)
        )


def test_held_out_accuracy_beats_majority_baseline_and_is_reproducible(
    spark, sample, tmp_path
):
    rows = models.diagnosis_classifier(spark, sample.folder, tmp_path).collect()
    labelled = [row for row in rows if row.label]
    accuracy = np.mean([row.predicted == row.label for row in labelled])
    assert (
        accuracy
        > max(Counter(row.label for row in labelled).values()) / len(labelled) + 0.5
    )
    assert np.mean([row.confidence for row in labelled]) == pytest.approx(
        accuracy, abs=0.1
    )
    reported_accuracy = {
        row.diagnosis: row.accuracy
        for row in read_output_table(spark, tmp_path, "models/diagnosis_accuracy")
    }
    assert reported_accuracy["(all)"] == pytest.approx(accuracy)
    assert {
        row.label for row in read_output_table(spark, tmp_path, "models/diagnosis")
    } == {row.label for row in labelled}
    assert sorted(
        models.diagnosis_classifier(spark, sample.folder).collect()
    ) == sorted(rows)


def test_held_out_predictions_have_no_label_leakage(spark, sample):
    calls_df, resources_df = read_tables(
        spark, sample.folder, "variant_calls", "central_resources"
    )
    features_df = stage(
        diagnosis_model.build_features(calls_df, get_patient_diagnoses(resources_df))
    )
    is_held_out = col("model") == 0
    relabelled_df = features_df.withColumn(
        "label", when(is_held_out, "NHL").otherwise(col("label"))
    )
    before, after = (
        sorted(
            diagnosis_model.predict(
                features_df.where(is_held_out), diagnosis_model.train(training_df)
            ).collect()
        )
        for training_df in (features_df, relabelled_df)
    )
    assert before and before == after


def poisson_loss(counts, expected):
    nonzero = counts > 0
    return (
        (counts[nonzero] * np.log(counts[nonzero] / expected[nonzero])).sum()
        - counts.sum()
        + expected.sum()
    )


def get_nmf_factors(spark, tables):
    """Return the count matrix of eligible samples, and the exposure and signature matrices fitted by the job."""
    rows_by_sample = group_by_key(
        collect_tuples(tables.sql(cohort_sql.SUBSTITUTION_SPECTRUM)), lambda row: row[0]
    )
    spectra = {
        sample_id: Counter({row[1]: row[3] for row in rows})
        for sample_id, rows in rows_by_sample.items()
    }
    eligible_samples = sorted(
        sample_id for sample_id, spectrum in spectra.items() if spectrum.total() >= 20
    )
    rows = collect_tuples(models.mutation_signatures(spark, tables.folder))
    assert len(rows) == (4 * (96 + len(eligible_samples)) if eligible_samples else 0)
    weights = {row[:3]: row[3] for row in rows}
    signature_ids = range(1, 5) if eligible_samples else []
    return (
        np.array(
            [
                [spectra[sample_id][channel] for channel in CHANNELS]
                for sample_id in eligible_samples
            ]
        ),
        np.array(
            [
                [
                    weights["exposure", signature_id, sample_id]
                    for signature_id in signature_ids
                ]
                for sample_id in eligible_samples
            ]
        ),
        np.array(
            [
                [weights["signature", signature_id, channel] for channel in CHANNELS]
                for signature_id in signature_ids
            ]
        ),
    )


def test_signatures_sum_to_one_and_exposures_to_sample_totals(spark, tables):
    counts, exposures, signatures = get_nmf_factors(spark, tables)
    assert (exposures >= 0).all() and (signatures >= 0).all()
    assert np.allclose(exposures.sum(axis=-1), counts.sum(axis=-1))
    assert all(np.isclose(signature.sum(), 1) for signature in signatures)


def test_signatures_fit_better_than_pooled_spectrum_baseline(spark, sample):
    counts, exposures, signatures = get_nmf_factors(spark, sample)
    pooled_baseline = np.outer(counts.sum(axis=1), counts.sum(axis=0) / counts.sum())
    assert poisson_loss(counts, exposures @ signatures) < 0.55 * poisson_loss(
        counts, pooled_baseline
    )


def check_clusters(rows):
    """Validate the cluster IDs and centroid distances, and return the profiles."""
    profiles = np.array([row[2:8] for row in rows])
    cluster_ids = np.array([row.cluster for row in rows])
    assert set(cluster_ids) == set(
        range(1, min(4, len({row[2:8] for row in rows})) + 1)
    )
    assert len({row[2:9] for row in rows}) == len({row[2:8] for row in rows})
    for row, profile in zip(rows, profiles):
        centroid = profiles[cluster_ids == row.cluster].mean(axis=0)
        assert row.distance == pytest.approx(
            np.linalg.norm(profile - centroid), abs=1e-9
        )
    return profiles


def test_profiles_are_exact_and_within_cluster_variance_is_low(spark, tables):
    select_list = "sample_id, variant, reference_allele || '>' || tumor_seq_allele2"
    substitutions = collect_tuples(
        tables.sql(
            f"WITH {CALLS_CTE} SELECT DISTINCT {select_list} FROM calls WHERE is_substitution"
        )
    )
    expected = []
    complement = str.maketrans("ACGT", "TGCA")
    for sample_id, rows in group_by_key(substitutions, lambda row: row[0]).items():
        change_counts = Counter(
            change if change in SUBSTITUTION_TYPES else change.translate(complement)
            for _, _, change in rows
        )
        if len(rows) >= 20:
            expected.append(
                (
                    sample_id,
                    len(rows),
                    *(
                        change_counts[change] / len(rows)
                        for change in SUBSTITUTION_TYPES
                    ),
                )
            )
    rows = models.sample_spectrum_clusters(spark, tables.folder).collect()
    assert_same_rows([row[:8] for row in rows], expected)
    profiles = check_clusters(rows)
    if len(rows) >= 100:
        assert (
            sum(row.distance**2 for row in rows)
            < 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


@pytest.mark.parametrize("distinct_profiles", [3, 4, 5])
def test_no_cluster_is_empty_when_most_profiles_are_equal(
    spark, tmp_path, distinct_profiles
):
    allele_a_counts = [0] * 200 + list(range(distinct_profiles))
    rows = [
        make_variant_call(
            f"p{i}_T", position, tumor_seq_allele2="A" if position < count else "T"
        )
        for i, count in enumerate(allele_a_counts)
        for position in range(20)
    ]
    check_clusters(
        models.sample_spectrum_clusters(
            spark, write_tables(tmp_path, variant_calls=rows).folder
        ).collect()
    )
