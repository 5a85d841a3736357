"""Import folders of files into the input tables. Imports are incremental: a rerun appends only new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from variantlake.operators.landed_files import to_uploads
from variantlake.sources.files import list_files, read_files
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job, stage_with_metrics
from variantlake.sources.tables import SCHEMAS

_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, expressed as an equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 32 << 10


def _import_new_files(
    listing: DataFrame, source_dir: str, data_dir: str, table_name: str
) -> DataFrame:
    """Append the listed files with new ids to an input table, whose first column is the id and last the content."""
    table = Outputs(listing.sparkSession, data_dir).table(
        f"{table_name}.parquet", SCHEMAS[table_name]
    )
    id_col, *metadata_cols, content_col = table.read().columns
    new_files, metrics = stage_with_metrics(
        listing.join(table.read(), id_col, "left_anti"),
        cost=F.sum(col("size_bytes") + _FILE_OPEN_COST_BYTES),
    )
    files = read_files(
        new_files.repartition(
            (metrics["cost"] or 0) // _BYTES_PER_TASK + 1, "object_key"
        ),
        source_dir,
    )
    table.append(
        files.select(id_col, *metadata_cols, col("content").alias(content_col))
    )
    return new_files


@job
def import_raw_zone(spark: SparkSession, data_dir: str, source_dir: str) -> DataFrame:
    """Import an existing raw zone, or a copy of one, into raw_objects and return the newly added files."""
    return _import_new_files(
        list_files(spark, source_dir), source_dir, data_dir, "raw_objects"
    )


@job
def import_uploads(spark: SparkSession, data_dir: str, source_dir: str) -> DataFrame:
    """Import new files under `<source_dir>/<partner_id>/` into maf_uploads and return each with its upload_id."""
    return _import_new_files(
        to_uploads(list_files(spark, source_dir)), source_dir, data_dir, "maf_uploads"
    )
