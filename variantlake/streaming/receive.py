"""Streams that ingest broker tasks and socket transfers into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from variantlake.operators.receiving import summarise_key_outcomes
from variantlake.operators.warehouse import Warehouse
from variantlake.session import run_concurrently
from variantlake.sources.filesystem import require_atomic_rename
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job
from variantlake.sources.tables import DataDir, read_table, read_tables
from variantlake.streaming.runner import drain_in_order


@job
def task_receive_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Store each task's files and bundles, and return an acknowledgement for every item.

    Files and sidecars go to the write-once `warehouse/raw_zone`, bundles to `warehouse/clinical`,
    acknowledgements to `warehouse/task_acks`, and malformed tasks to `quarantine/tasks`. An item is
    acknowledged only after it is stored.
    """
    out = Outputs(spark, out_dir)
    warehouse = Warehouse(
        out, *read_tables(spark, data_dir, "raw_objects", "central_resources")
    )
    drain_in_order(
        data_dir,
        {"tasks": "broker_tasks"},
        out,
        "tasks",
        warehouse.receive,
        files_per_batch,
        poll_seconds,
    )
    return warehouse.task_acks.read()


@job
def socket_receive_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Validate each transfer's envelope, store its file and sidecar once, and return every transfer's outcome.

    Files go unchanged to the write-once `warehouse/raw_zone`, outcomes to `warehouse/socket_acks`,
    and transfers with an invalid envelope to `quarantine/transfers`.
    """
    out = Outputs(spark, out_dir)
    warehouse = Warehouse(out, read_table(spark, data_dir, "raw_objects"))
    source_tables = {"transfers": "socket_transfers"}
    drain_in_order(
        data_dir,
        source_tables,
        out,
        "sockets",
        warehouse.receive,
        files_per_batch,
        poll_seconds,
    )
    return warehouse.socket_acks.read()


@job
def raw_zone_concurrent_writers(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Run both receive streams concurrently against one raw zone, and summarise the writes to each key.

    The streams share only the output directory, so they could also run as separate applications. If
    one stops, the other continues. Returns, per key, each stream's number of write attempts, how many stored
    the file or found that the key already existed, and the writer and hash of the stored object.

    Object stores are rejected, since both streams could commit the same key. Use `warehouse_lake_stream` instead.
    """
    out = Outputs(spark, out_dir)
    require_atomic_rename(spark, out.folder)
    acks = run_concurrently(
        spark,
        lambda: task_receive_stream(
            spark, data_dir, out.folder, files_per_batch, poll_seconds
        ),
        lambda: socket_receive_stream(
            spark, data_dir, out.folder, files_per_batch, poll_seconds
        ),
    )
    return summarise_key_outcomes(
        *acks,
        Warehouse(out, read_table(spark, data_dir, "raw_objects")).raw_zone.read()
    )
