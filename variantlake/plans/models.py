"""Jobs that train models on the lake's cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from variantlake.operators import diagnosis_model, signatures
from variantlake.operators.clinical import get_patient_diagnoses
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job, stage
from variantlake.sources.tables import DataDir, read_table, read_tables


@job
def diagnosis_classifier(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Predict each patient's diagnosis from their mutated genes, to impute missing labels and flag suspect ones.

    Labelled patients get out-of-fold predictions. Writes the model trained on all labels to
    `models/diagnosis`, and the held-out accuracy to `models/diagnosis_accuracy`.
    """
    out = Outputs(spark, out_dir)
    calls, store = read_tables(spark, data_dir, "variant_calls", "central_resources")
    features = stage(
        diagnosis_model.build_features(calls, get_patient_diagnoses(store))
    )
    models = stage(diagnosis_model.train(features))
    patients = features.where(isnull("gene")).select("patient_id", "label")
    predictions, _ = run_concurrently(
        spark,
        lambda: stage(
            patients.join(
                diagnosis_model.predict(features, models), "patient_id", "left"
            )
        ),
        lambda: out.table("models/diagnosis").replace(
            models.where(col("model") == diagnosis_model.FULL_MODEL)
        ),
    )
    out.table("models/diagnosis_accuracy").replace(
        diagnosis_model.compute_held_out_accuracy(predictions)
    )
    return predictions


@job
def mutation_signatures(
    spark: SparkSession, data_dir: DataDir, count: int = 4
) -> DataFrame:
    """Fit the cohort's mutational signatures and estimate how many mutations each contributes to each tumor."""
    return signatures.fit_signatures(
        read_table(spark, data_dir, "variant_calls"), count
    )


@job
def sample_spectrum_clusters(
    spark: SparkSession, data_dir: DataDir, count: int = 4
) -> DataFrame:
    """Cluster tumors by base substitution spectrum to reveal subtypes and batch effects."""
    profiles = stage(
        signatures.compute_substitution_profiles(
            read_table(spark, data_dir, "variant_calls")
        )
    )
    return signatures.cluster_profiles(profiles, count)
