"""Build the import files for a cancer-genomics portal: clinical tables, mutation data and their descriptors."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    inline,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from variantlake.functions.ids import is_sample_id, patient_of
from variantlake.functions.maf import LAKE_COLUMNS, format_record
from variantlake.functions.text import ColumnOrName, column
from variantlake.functions.variants import TUMOR_BARCODE_COLUMN
from variantlake.operators.frames import evaluate_once, repartition_by_key
from variantlake.operators.lake import barcodes
from variantlake.operators.maf_files import MafFiles, is_first_piece
from variantlake.operators.raw_zone import FILE_KEY

PATIENT_FILE = "data_clinical_patient.txt"
SAMPLE_FILE = "data_clinical_sample.txt"
MUTATION_FILE = "data_mutations.maf"
DEFAULT_DIAGNOSIS = "Other"

# The portal's header lines: display names, types, priorities, and then the column names.
HEADERS = {
    PATIENT_FILE: [
        "#Patient Identifier\tDiagnosis",
        "#STRING\tSTRING",
        "#1\t1",
        "PATIENT_ID\tDIAGNOSIS",
    ],
    SAMPLE_FILE: [
        "#Sample Identifier\tPatient Identifier",
        "#STRING\tSTRING",
        "#1\t1",
        "SAMPLE_ID\tPATIENT_ID",
    ],
    MUTATION_FILE: ["\t".join(LAKE_COLUMNS)],
}


@dataclass(frozen=True)
class StudyMetadata:
    """Study metadata displayed in the portal."""

    identifier: str = "cohort"
    name: str = "Cohort study"
    description: str = "Cohort data set"
    reference_genome: str | None = None

    def descriptors(self, mutation_file: Column) -> dict[str, Column]:
        """Return the contents of the four descriptor files, keyed by file name."""
        # The keys and fixed values are defined by the portal's import format.
        files = {
            "meta_study.txt": {
                "type_of_cancer": "mixed",
                "name": self.name,
                "description": self.description,
                "reference_genome": self.reference_genome,
                "add_global_case_list": "true",
            },
            "meta_clinical_patient.txt": {
                "genetic_alteration_type": "CLINICAL",
                "datatype": "PATIENT_ATTRIBUTES",
                "data_filename": PATIENT_FILE,
            },
            "meta_clinical_sample.txt": {
                "genetic_alteration_type": "CLINICAL",
                "datatype": "SAMPLE_ATTRIBUTES",
                "data_filename": SAMPLE_FILE,
            },
            "meta_mutation.txt": {
                "genetic_alteration_type": "MUTATION_EXTENDED",
                "datatype": "MAF",
                "data_filename": mutation_file,
                "stable_id": "mutations",
                "profile_name": "Mutations",
                "profile_description": "WGS mutations",
                "show_profile_in_analysis_tab": "true",
                "swissprot_identifier": "name",
            },
        }
        return {
            name: _render_metadata(
                {"cancer_study_identifier": self.identifier, **fields}
            )
            for name, fields in files.items()
        }


def _render_metadata(fields: dict[str, Column | str | None]) -> Column:
    present_fields = {key: value for key, value in fields.items() if value is not None}
    return format_string(
        "".join(f"{key}: %s\n" for key in present_fields),
        *map(lit, present_fields.values()),
    )


def _is_valid_sample_id(barcode: ColumnOrName) -> Column:
    """Check that a barcode is a sample id with no tabs or line breaks, which would corrupt a clinical file."""
    return is_sample_id(barcode) & ~column(barcode).rlike(r"[\t\r\n]")


def _explode_files(
    df: DataFrame,
    folder_columns: list[str],
    contents: list[tuple[Column, Column]],
    *extra_columns: str,
) -> DataFrame:
    """Explode each row into one row per (name, content) pair, building `object_key` from the folders and name."""
    file_structs = [
        struct(name.alias("file_name"), content.cast("binary").alias("content"))
        for name, content in contents
    ]
    exploded = df.select(*folder_columns, *extra_columns, inline(array(*file_structs)))
    return exploded.withColumn(
        "object_key", concat_ws("/", *folder_columns, "file_name")
    )


def _to_name_content_pairs(contents: dict[str, Column]) -> list[tuple[Column, Column]]:
    return [(lit(name), content) for name, content in contents.items()]


def _maf_file_name() -> Column:
    return concat("maf_id", lit(".maf"))


def build_descriptor_files(files: DataFrame, study: StudyMetadata) -> DataFrame:
    """Build the four descriptors of each stored file's package."""
    return _explode_files(
        repartition_by_key(files, *FILE_KEY),
        FILE_KEY,
        _to_name_content_pairs(study.descriptors(_maf_file_name())),
    )


def build_package_files(files: MafFiles, study: StudyMetadata) -> DataFrame:
    """Build the seven-file package for each stored file, using only that file's data."""

    def render_clinical_file(name: str, lines: Column) -> Column:
        return concat_ws(
            "\n", lit(HEADERS[name]), sort_array(array_distinct(lines)), lit("")
        )

    chunk_columns = ["piece_no", "is_last_piece"]
    chunks = files.apply(
        lambda df: df.select(
            *FILE_KEY, "object_key", *chunk_columns, "samples", "content"
        )
    )
    with_valid_samples = evaluate_once(
        chunks.in_order(), listed=F.filter("samples", _is_valid_sample_id)
    )
    patient_lines = transform(
        "listed",
        lambda sample: concat_ws("\t", patient_of(sample), lit(DEFAULT_DIAGNOSIS)),
    )
    sample_lines = transform(
        "listed", lambda sample: concat_ws("\t", sample, patient_of(sample))
    )
    contents = {
        PATIENT_FILE: render_clinical_file(PATIENT_FILE, patient_lines),
        SAMPLE_FILE: render_clinical_file(SAMPLE_FILE, sample_lines),
        **study.descriptors(_maf_file_name()),
    }
    # Put the mutation file last so that the remaining chunks of a large file directly follow its first chunk.
    package = _explode_files(
        with_valid_samples,
        FILE_KEY,
        [*_to_name_content_pairs(contents), (_maf_file_name(), col("content"))],
        *chunk_columns,
    )
    is_mutation_file = col("file_name") == _maf_file_name()
    is_last_chunk = col("is_last_piece") | ~is_mutation_file
    return package.where(is_first_piece() | is_mutation_file).withColumn(
        "is_last_piece", is_last_chunk
    )


def split_clinical_lines(files: DataFrame) -> DataFrame:
    """Split clinical files into lines, with `header_no` 1 to 4 for header lines and 0 for data lines."""
    lines = array_remove(split(col("content").cast("string"), "\n"), "")
    numbered = files.select(
        *FILE_KEY, "file_name", posexplode(lines).alias("at", "line")
    )
    header_no = when(col("at") < len(HEADERS[PATIENT_FILE]), col("at") + 1).otherwise(0)
    return numbered.select(*FILE_KEY, "file_name", header_no.alias("header_no"), "line")


def get_study_samples(calls: DataFrame) -> DataFrame:
    """Return the study's valid tumor and normal samples with their patient ids."""
    return (
        barcodes(calls)
        .where(_is_valid_sample_id("sample_id"))
        .withColumn("patient_id", patient_of("sample_id"))
    )


def build_study_lines(
    samples: DataFrame, calls: DataFrame, diagnoses: DataFrame
) -> dict[str, DataFrame]:
    """Build the data lines of the study's three data files, keyed by file name."""
    diagnosis = coalesce(
        regexp_replace("diagnosis", r"[\t\r\n]", " "), lit(DEFAULT_DIAGNOSIS)
    )
    patients = (
        samples.select("patient_id").distinct().join(diagnoses, "patient_id", "left")
    )
    return {
        PATIENT_FILE: patients.select(concat_ws("\t", "patient_id", diagnosis)),
        SAMPLE_FILE: samples.select(concat_ws("\t", "sample_id", "patient_id")),
        MUTATION_FILE: calls.where(_is_valid_sample_id(TUMOR_BARCODE_COLUMN)).select(
            _format_mutation_record()
        ),
    }


def _format_mutation_record() -> Column:
    fields = [
        coalesce(col(name.lower()).cast("string"), lit("")) for name in LAKE_COLUMNS
    ]
    record = format_record(array(*fields))
    # Quote a first field that starts with "#" so the row isn't parsed as a comment.
    return when(
        fields[0].startswith("#"), regexp_replace(record, r"\A(#[^\t]*)", '"$1"')
    ).otherwise(record)


def read_study_file(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a study's clinical file as lines, with `header_no` 1 to 4 for header lines and 0 for data lines."""
    # The file is read in splits, so headers are matched by text rather than position. A data line may also match.
    lines = spark.read.text(path, lineSep="\n").select(lit(name), lit(0), "value")
    lines = lines.toDF("file_name", "header_no", "line")
    matches_header = col("line").isin(HEADERS[name])
    is_first = row_number().over(Window.partitionBy("line").orderBy("line")) == 1
    header_no = when(
        is_first, array_position(lit(HEADERS[name]), col("line")).cast("int")
    ).otherwise(0)
    return (
        lines.where(matches_header)
        .withColumn("header_no", header_no)
        .union(lines.where(~matches_header))
    )


def build_study_descriptors(spark: SparkSession, study: StudyMetadata) -> DataFrame:
    """Build the four descriptors of a study that covers the whole lake."""
    return _explode_files(
        spark.range(1, numPartitions=1),
        [],
        _to_name_content_pairs(study.descriptors(lit(MUTATION_FILE))),
    )
