"""Hadoop file system operations that Spark's readers and writers don't provide."""

import uuid
from collections.abc import Sequence
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

_PARQUET_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # A row can hold an entire file, so the writer must not buffer 100 rows before checking the page size.
    "parquet.page.size.row.check.min": "1",
}
# File systems with atomic folder renames. Object stores copy the files one by one instead.
_ATOMIC_RENAME_SCHEMES = {"file", "hdfs", "viewfs", "webhdfs", "swebhdfs"}
_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _hadoop(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_parquet(
    frame: DataFrame, path: str, options: dict, partition_by: str | None = None
) -> None:
    """Write a new Parquet folder, adding a `_SUCCESS` marker on completion."""
    frame.write.options(**_PARQUET_OPTIONS, **options).parquet(
        path, partitionBy=partition_by
    )


def write_bucketed(
    frame: DataFrame, path: str, options: dict, bucket_column: str, n_buckets: int
) -> DataFrame:
    """Write a new bucketed Parquet folder and return a DataFrame that joins on `bucket_column` without a shuffle."""
    spark = frame.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    writer = frame.write.options(
        **_PARQUET_OPTIONS, **options, path=qualify_path(spark, path)
    )
    writer.bucketBy(n_buckets, bucket_column).saveAsTable(table_name, format="parquet")
    # Spark only reads bucketing metadata from the catalog. The DataFrame retains it, and the drop keeps the files.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and folders that match a glob pattern."""
    fs, hadoop_path = _hadoop(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path)]


def list_claim_markers(spark: SparkSession, folders: str) -> list[str]:
    """Return the names of the markers written by `claim` in the folders that match a glob pattern."""
    return [
        name.removesuffix(".mark") for name in glob_names(spark, f"{folders}/*.mark")
    ]


def claim(spark: SparkSession, folder: str, name: str) -> bool:
    """Try to create a folder containing a named marker file. Exactly one concurrent writer succeeds.

    Requires atomic folder renames, as on HDFS and POSIX file systems. A rename onto an existing folder
    either fails or moves the source inside it, leaving the existing marker unchanged in both cases.
    """
    parent = folder.rpartition("/")[0]
    fs, temp_path = _hadoop(spark, f"{parent}-drafts/{uuid.uuid4().hex}")
    fs.create(temp_path.suffix(f"/{name}.mark")).close()
    fs.mkdirs(_hadoop(spark, parent)[1])
    fs.rename(temp_path, _hadoop(spark, folder)[1])
    return list_claim_markers(spark, folder) == [name]


def require_atomic_rename(spark: SparkSession, path: str) -> None:
    """Raise ValueError unless `path` is known to support atomic renames, which `claim` needs for mutual exclusion."""
    scheme = urlsplit(path).scheme or urlsplit(qualify_path(spark, path)).scheme
    if scheme not in _ATOMIC_RENAME_SCHEMES:
        raise ValueError(
            f"{scheme} is not known to rename folders atomically, so {path} can have only one writer"
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI. Paths without a scheme use the cluster's default file system."""
    fs, hadoop_path = _hadoop(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def concatenate(
    spark: SparkSession, folder: str, names: Sequence[str], target: str
) -> bool:
    """Natively concatenate non-empty files into a new file in the same folder, and return whether it succeeded.

    HDFS does this atomically by relinking blocks. In an encryption zone it fails, leaving the inputs unchanged.
    """
    fs, target_path = _hadoop(spark, f"{folder}/{target}")
    if not fs.hasPathCapability(target_path, "fs.capability.paths.concat"):
        return False
    part_paths = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, _HADOOP_PATH_CLASS), len(names)
    )
    for index, name in enumerate(names):
        part_paths[index] = target_path.getParent().suffix(f"/{name}")
    fs.create(target_path).close()
    try:
        fs.concat(target_path, part_paths)
    except (Py4JJavaError, IllegalArgumentException):
        return False
    return True


def get_content_summary(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes at or under a path."""
    fs, hadoop_path = _hadoop(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only use this on folders that the running job created for its own use."""
    fs, hadoop_path = _hadoop(spark, path)
    fs.delete(hadoop_path, True)
