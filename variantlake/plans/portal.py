"""Warehouse jobs that export to a cancer-genomics portal. A rerun overwrites the exported files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from variantlake.operators import portal
from variantlake.operators.clinical import get_patient_diagnoses
from variantlake.operators.portal import (
    HEADERS,
    PATIENT_FILE,
    SAMPLE_FILE,
    StudyMetadata,
)
from variantlake.operators.raw_zone import (
    FILE_KEY,
    validate_maf_objects,
    describe_stored_files,
    read_stored_files,
)
from variantlake.session import run_concurrently
from variantlake.sources.files import read_files, write_files, write_text_file
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job, stage
from variantlake.sources.tables import DataDir, read_table, read_tables


@job
def portal_package_export(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    study: StudyMetadata = StudyMetadata(),
) -> DataFrame:
    """Write an import package for every stored file, under `packages/<partner_id>/<maf_id>/`.

    A package contains the plain-text mutation file, the patient and sample files, and four metadata files.
    Returns the lines of the patient and sample files, read back from the output.
    """
    folder = Outputs(spark, out_dir).path("packages")
    files = portal.build_package_files(
        read_stored_files(read_table(spark, data_dir, "raw_objects")), study
    )
    written_files = write_files(files, folder, overwrite=True)
    return portal.split_clinical_lines(
        read_files(
            written_files.where(col("file_name").isin(PATIENT_FILE, SAMPLE_FILE)),
            folder,
        )
    )


@job
def portal_meta_files(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    study: StudyMetadata = StudyMetadata(),
) -> DataFrame:
    """Write only the four metadata files of each package, e.g. after renaming the study, and return their text."""
    folder = Outputs(spark, out_dir).path("packages")
    files = portal.build_descriptor_files(
        describe_stored_files(
            validate_maf_objects(read_table(spark, data_dir, "raw_objects"))
        ),
        study,
    )
    written_files = write_files(files, folder, overwrite=True)
    return read_files(written_files, folder).select(
        *FILE_KEY, "file_name", col("content").cast("string")
    )


@job
def portal_cohort_study(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    study: StudyMetadata = StudyMetadata(),
) -> DataFrame:
    """Export the whole lake as one study under `study/`, with each patient's recorded diagnosis.

    Returns the lines of the patient and sample files, read back from the output.
    """
    folder = Outputs(spark, out_dir).path("study")
    calls, store = read_tables(spark, data_dir, "variant_calls", "central_resources")
    lines_by_file = portal.build_study_lines(
        stage(portal.get_study_samples(calls)), calls, get_patient_diagnoses(store)
    )
    run_concurrently(
        spark,
        *(
            partial(write_text_file, HEADERS[name], lines, f"{folder}/{name}")
            for name, lines in lines_by_file.items()
        ),
        lambda: write_files(
            portal.build_study_descriptors(spark, study), folder, overwrite=True
        ),
    )
    clinical_dfs = (
        portal.read_study_file(spark, name, f"{folder}/{name}")
        for name in (PATIENT_FILE, SAMPLE_FILE)
    )
    return next(clinical_dfs).union(next(clinical_dfs))
