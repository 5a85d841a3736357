"""Staging tables in the cluster's shared scratch folder.

A result that several steps read is materialised there once. Unlike a cache, it survives executor
loss and truncates the lineage, and Spark plans downstream joins using its actual size.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from variantlake.session import (
    by_default,
    enable_skew_join_optimisation,
    run_concurrently,
)
from variantlake.sources.filesystem import remove_folder, write_bucketed, write_parquet

# Limit the row group size, as a reader may hold an entire uncompressed group of large rows in memory.
_STAGING_OPTIONS = {"parquet.block.size": 32 << 20}
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_staged_folders: ContextVar[list[str]] = ContextVar("staged_folders")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="variantlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the scratch root."""
    return f"{get_scratch_root(spark)}/variantlake/{prefix}-{uuid.uuid4().hex}"


def _new_staging_folder(spark: SparkSession) -> str:
    folder = new_scratch_path(spark, "stage")
    _staged_folders.get([]).append(folder)
    return folder


def stage(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Materialise a DataFrame as Parquet in the scratch folder and read it back."""
    folder = _new_staging_folder(df.sparkSession)
    write_parquet(df, folder, {"maxRecordsPerFile": rows_per_file, **_STAGING_OPTIONS})
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stage_partitioned(df: DataFrame, partition_column: str) -> DataFrame:
    """Stage a DataFrame partitioned by a boolean column, so filters on that column use partition pruning."""
    spark = df.sparkSession
    folder = _new_staging_folder(df.sparkSession)
    # Allow more concurrent file writers than partition values, so tasks don't have to sort rows by partition.
    with by_default(spark, {_MAX_FILE_WRITERS_CONF: "4"}):
        write_parquet(df, folder, _STAGING_OPTIONS, partition_column)
    return spark.read.schema(df.schema).parquet(folder)


def stage_bucketed(df: DataFrame, bucket_column: str, n_buckets: int) -> DataFrame:
    """Stage a DataFrame bucketed by a join key to avoid shuffling it. Each task writes one file per bucket it holds."""
    return write_bucketed(
        df,
        _new_staging_folder(df.sparkSession),
        _STAGING_OPTIONS,
        bucket_column,
        n_buckets,
    )


def _get_input_folders(df: DataFrame) -> set[str]:
    """Return the base names of the folders read by the leaf nodes of a DataFrame's plan, including subqueries."""

    def iter_scala_seq(seq: JavaObject) -> Iterator[JavaObject]:
        return map(seq.apply, range(seq.size()))

    plan = df._jdf.queryExecution().analyzed()
    leaves = (
        leaf
        for subplan in (plan, *iter_scala_seq(plan.subqueriesAll()))
        for leaf in iter_scala_seq(subplan.collectLeaves())
    )
    relations = (
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    )
    file_relations = (
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return {
        root.getName()
        for relation in file_relations
        for root in iter_scala_seq(relation.location().rootPaths())
    }


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(lambda df=df: stage(df) for df in dfs)
    )


def stage_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    staged_df = stage(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, observation.get


@contextmanager
def cleaning_up(spark: SparkSession) -> Iterator[Callable[[DataFrame], None]]:
    """On exit, delete the tables staged in this context. DataFrames that depend on them become unreadable.

    Yields a function that retains the tables a DataFrame reads, deferring their cleanup to any enclosing context.
    """
    outer_folders = _staged_folders.get([])
    folders = []

    def retain_inputs(df: DataFrame) -> None:
        input_names = _get_input_folders(df) if folders else ()
        retained_folders = [
            folder for folder in folders if folder.rpartition("/")[2] in input_names
        ]
        outer_folders.extend(retained_folders)
        folders[:] = [folder for folder in folders if folder not in retained_folders]

    token = _staged_folders.set(folders)
    try:
        yield retain_inputs
    finally:
        _staged_folders.reset(token)
        for folder in folders:
            remove_folder(spark, folder)


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to enable skew join optimisation and delete the staged tables that its result doesn't read."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        enable_skew_join_optimisation(spark)
        with cleaning_up(spark) as retain_inputs:
            result_df = function(spark, *args, **kwargs)
            retain_inputs(result_df)
        return result_df

    return wrapper
