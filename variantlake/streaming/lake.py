"""End-to-end warehouse stream, from broker tasks and socket transfers to the lake tables."""

from pyspark.sql import DataFrame, SparkSession

from variantlake.operators.live_lake import LiveLake
from variantlake.operators.warehouse import Warehouse
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job
from variantlake.sources.tables import DataDir, read_tables
from variantlake.streaming.runner import drain_in_order

_LANE_TABLES = {"tasks": "broker_tasks", "transfers": "socket_transfers"}


@job
def warehouse_lake_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Ingest files and patient charts from tasks and transfers, and update the variant, sample and patient tables.

    Produces the outputs of both receive streams from a single writer, so it is safe on object stores. Each
    new readable file is then loaded from the raw zone into `lake/variant_calls`, in full and exactly once.
    Unreadable files are listed in `quarantine/files`. `lake/sample_revisions` and `lake/patient_revisions` get
    a new row for each record changed by a file or chart. Returns the latest revision of each patient.
    """
    out = Outputs(spark, out_dir)
    raw_objects, resources, variant_calls = read_tables(
        spark, data_dir, "raw_objects", "central_resources", "variant_calls"
    )
    warehouse = Warehouse(out, raw_objects, resources)
    lake = LiveLake(out, variant_calls)

    def process_batch(batch: str, tasks: DataFrame, transfers: DataFrame) -> None:
        arrivals = warehouse.receive(batch, tasks, transfers)
        lake.advance(
            warehouse.raw_zone.labelled(batch),
            arrivals,
            warehouse.clinical.log.labelled(batch),
            batch,
        )

    lake.start(raw_objects, resources)
    drain_in_order(
        data_dir,
        _LANE_TABLES,
        out,
        "warehouse",
        process_batch,
        files_per_batch,
        poll_seconds,
    )
    return lake.patients()
