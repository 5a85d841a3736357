"""Predict a patient's diagnosis from their mutated genes.

The model is naive Bayes over marker genes, which a likelihood-ratio test selects as enriched in a
diagnosis. This feature selection keeps thousands of passenger genes from overwhelming the signal.
Training needs only counts, so one aggregation produces the models for all cross-validation folds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count_if,
    exp,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from variantlake.functions.fhir import DIAGNOSES
from variantlake.functions.text import label_rollup_total
from variantlake.operators.cohort import get_mutated_genes
from variantlake.sources.scratch import stage

NUM_FOLDS = 5
# Id of the model trained on all labelled patients, with no held-out fold.
FULL_MODEL = NUM_FOLDS
# Chi-squared critical value with one degree of freedom at p = 0.001.
_MARKER_THRESHOLD = 10.83
# Weights are fixed-point log-odds (integer millionths), so results don't depend on summation order.
_SCALE = 1_000_000


def build_features(calls: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Extend `get_mutated_genes` with each patient's `label` and the id of the `model` trained without that patient."""
    labels = diagnoses.select("patient_id", col("diagnosis").alias("label")).where(
        col("label").isin(*DIAGNOSES)
    )
    model_id = when(isnull("label"), FULL_MODEL).otherwise(
        pmod(F.hash("patient_id"), NUM_FOLDS)
    )
    return (
        get_mutated_genes(calls)
        .join(labels, "patient_id", "left")
        .withColumn("model", model_id)
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    def term(count: Column) -> Column:
        return when(count > 0, count * log(try_divide(count, trials))).otherwise(0.0)

    return term(successes) + term(trials - successes)


def train(features: DataFrame) -> DataFrame:
    """Train all models and return (model, label, gene, weight) rows. A label's null-gene row is its intercept."""
    counts_per_model = array(
        *(count_if(col("model") != model_id) for model_id in range(NUM_FOLDS + 1))
    )
    counts = stage(
        features.where(isnotnull("label"))
        .groupBy("gene", "label")
        .agg(counts_per_model.alias("counts"))
        .select("gene", "label", posexplode("counts").alias("model", "hits"))
        .where(col("hits") > 0)
        .withColumn(
            "other_hits",
            F.sum("hits").over(Window.partitionBy("gene", "model")) - col("hits"),
        )
    )
    # A model trained on a single label can't discriminate between classes, so it produces no rows.
    class_sizes = counts.where(isnull("gene") & (col("other_hits") > 0)).select(
        "model",
        "label",
        col("hits").alias("size"),
        col("other_hits").alias("other_size"),
    )
    hits, size, other_hits, other_size = map(
        col, ("hits", "size", "other_hits", "other_size")
    )
    alt_log_likelihood = _log_likelihood(hits, size) + _log_likelihood(
        other_hits, other_size
    )
    g_statistic = 2 * (
        alt_log_likelihood - _log_likelihood(hits + other_hits, size + other_size)
    )
    is_marker = (g_statistic > _MARKER_THRESHOLD) & (
        hits / size > other_hits / other_size
    )
    rate = (hits + 0.5) / (size + 1)
    other_rate = (other_hits + 0.5) / (other_size + 1)
    mutated_weight = log(rate / other_rate)
    unmutated_weight = log((1 - rate) / (1 - other_rate))

    def build_term(gene: Column, weight: Column) -> Column:
        return struct(
            gene.alias("gene"), F.round(weight * _SCALE).cast("bigint").alias("weight")
        )

    intercept = lit(None).cast("string")
    terms = when(isnull("gene"), array(build_term(intercept, log(size)))).when(
        is_marker,
        array(
            build_term(intercept, unmutated_weight),
            build_term(col("gene"), mutated_weight - unmutated_weight),
        ),
    )
    weights = counts.join(class_sizes, ["model", "label"]).select(
        "model", "label", inline(terms)
    )
    return weights.groupBy("model", "label", "gene").agg(
        F.sum("weight").alias("weight")
    )


def predict(features: DataFrame, models: DataFrame) -> DataFrame:
    """Predict each patient's most likely label and its probability from `get_mutated_genes` rows with an assigned `model`."""
    weights = models.select(
        col("model").alias("by_model"),
        col("gene").alias("marker"),
        col("label").alias("candidate"),
        "weight",
    )
    join_condition = (col("model") == col("by_model")) & col("gene").eqNullSafe(
        col("marker")
    )
    scores = (
        features.join(weights, join_condition)
        .groupBy("patient_id", "candidate")
        .agg(F.sum("weight").alias("score"))
    )
    ranked = scores.groupBy("patient_id").agg(
        sort_array(collect_list(struct("score", "candidate")), False).alias("ranked")
    )
    best = get("ranked", 0)
    softmax_denominator = aggregate(
        "ranked",
        lit(0.0),
        lambda acc, x: acc + exp((x["score"] - best["score"]) / _SCALE),
    )
    return ranked.select(
        "patient_id",
        best["candidate"].alias("predicted"),
        (1 / softmax_denominator).alias("confidence"),
    )


def compute_held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy on labelled patients, per label and overall."""
    is_correct = col("predicted").eqNullSafe(col("label"))
    labelled = predictions.where(isnotnull("label"))
    accuracy_by_label = labelled.rollup("label").agg(
        label_rollup_total("label").alias("diagnosis"),
        F.count("*").alias("patients"),
        avg(is_correct.cast("int")).alias("accuracy"),
    )
    return accuracy_by_label.drop("label")
