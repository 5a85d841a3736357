"""Spark session configuration and a helper for running independent actions concurrently."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The jobs also work in any other classic (non-Connect) session."""
    builder = (
        SparkSession.builder.appName("variantlake")
        .config("spark.ui.enabled", "false")
        # Recording the Python call site of every column makes large plans several times slower to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # One job can overflow the default codegen cache, which would force recompilation for every batch.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimisation(spark: SparkSession) -> None:
    """Force AQE to split skewed join partitions, even if that introduces an extra shuffle.

    The jobs rely on this to maintain parallelism. Does not override a value set by the user.
    """
    set_defaults(spark, {_FORCE_SKEW_JOIN_CONF: "true"})


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MiB, for steps where each row holds a file.

    Each Python worker retains several batches' worth of memory. Does not override a value set by the user.
    """
    set_defaults(spark, {_ARROW_BATCH_BYTES_CONF: str(4 << 20)})


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set, and unset them on exit."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action within this context. Intended for steps that each stage their result."""
    return by_default(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include class definitions that executors may lack."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
