"""The central warehouse's stores and the batch ingestion of deliveries into them."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from variantlake.operators import receiving
from variantlake.operators.messages import parse_transfers, explode_task_items
from variantlake.operators.zone_table import ZoneTable
from variantlake.session import run_concurrently
from variantlake.sources.outputs import ConcurrentWriteError, Outputs, empty_frame
from variantlake.sources.resource_store import open_central_store
from variantlake.sources.scratch import stage
from variantlake.sources.tables import SCHEMAS

_TASK_ACKS_SCHEMA = """
    delivery_id bigint, item_no int, task_id string, kind string, object_key string, outcome string, ok boolean"""
_SOCKET_ACKS_SCHEMA = (
    "transfer_id bigint, outcome string, object_key string, stored_hash string"
)


class Warehouse:
    """The raw zone, clinical store and acknowledgement tables under one output directory.

    The raw zone is an append-only table of objects. Keys are only column values, so a sender-supplied
    name can't cause path traversal, and a file and its sidecar are written in the same commit.
    Pre-existing objects and resources are read in place.
    """

    def __init__(
        self,
        out: Outputs,
        objects: DataFrame | None = None,
        resources: DataFrame | None = None,
    ):
        if objects is None:
            objects = empty_frame(out.spark, SCHEMAS["raw_objects"])
        if resources is None:
            resources = empty_frame(out.spark, SCHEMAS["central_resources"])
        lineage_columns = {
            "source": lit("existing"),
            "source_id": lit(None).cast("bigint"),
            "is_sidecar": lit(False),
        }
        self.out = out
        self.raw_zone = ZoneTable(out, objects.withColumns(lineage_columns))
        self.clinical = open_central_store(out, resources)
        self.task_acks = out.table("warehouse/task_acks", _TASK_ACKS_SCHEMA)
        self.socket_acks = out.table("warehouse/socket_acks", _SOCKET_ACKS_SCHEMA)

    def store(
        self, puts: DataFrame, batch_id: str = "", claims: DataFrame | None = None
    ) -> DataFrame:
        """Store the puts whose key doesn't exist yet, and return them as `receiving.select_accepted_puts` does.

        If a concurrent writer commits one of the same keys, the puts are re-evaluated, so a key is never
        stored twice. Contents are read once, but keys several times: pass staged put metadata as `claims`
        unless the puts are already staged.
        """
        claims = receiving.select_put_metadata(puts) if claims is None else claims
        zone = self.raw_zone
        # Updating the catalog is only worth the cost when the zone is queried across multiple batches.
        if batch_id and zone.versions():
            zone.update_catalog()
        while True:
            read_version = zone.number_before(batch_id or None)
            accepted_puts = receiving.select_accepted_puts(
                claims, zone.entries(read_version)
            )
            with suppress(ConcurrentWriteError):
                if batch_id or not accepted_puts.isEmpty():
                    zone.append_after(
                        read_version,
                        receiving.build_new_objects(puts, claims, accepted_puts),
                        batch_id,
                    )
                return accepted_puts

    def receive(
        self,
        batch_id: str,
        tasks: DataFrame | None = None,
        transfers: DataFrame | None = None,
    ) -> DataFrame:
        """Store and acknowledge a micro-batch of tasks, transfers or both. Return each new file's key and `arrival`.

        A batch replayed after an interruption is evaluated against the zone version preceding that batch,
        so it produces the same outcomes and only completes the missing writes.
        """
        puts, data_writes, ack_writes = [], [], []
        if tasks is not None:
            items = stage(explode_task_items(tasks, ["exchange_json"]))
            malformed_tasks = tasks.join(
                items.where(col("refusal") == "malformed"), "delivery_id", "left_semi"
            )
            puts.append(receiving.task_puts(items))
            data_writes.append(
                lambda: self.clinical.upsert_batch(
                    receiving.extract_clinical_writes(items), batch_id
                )
            )
            data_writes.append(
                lambda: self.out.table("quarantine/tasks").append(
                    malformed_tasks, batch_id
                )
            )
            ack_writes.append(
                lambda: self.task_acks.append(
                    receiving.task_acks(items, accepted_puts), batch_id
                )
            )
        if transfers is not None:
            parsed_transfers = stage(parse_transfers(transfers))
            rejected_transfers = parsed_transfers.where(isnotnull("refusal")).select(
                *transfers.columns, "refusal"
            )
            puts.append(receiving.socket_puts(parsed_transfers))
            data_writes.append(
                lambda: self.out.table("quarantine/transfers").append(
                    rejected_transfers, batch_id
                )
            )
            ack_writes.append(
                lambda: self.socket_acks.append(
                    receiving.socket_acks(parsed_transfers, accepted_puts), batch_id
                )
            )
        puts = reduce(DataFrame.union, puts)
        accepted_puts, *_ = run_concurrently(
            self.out.spark, lambda: self.store(puts, batch_id), *data_writes
        )
        run_concurrently(self.out.spark, *ack_writes)
        return puts.join(accepted_puts, receiving.PUT_KEY).select(
            "object_key", receiving.arrival()
        )

    def receive_files(self, tasks: DataFrame, transfers: DataFrame) -> DataFrame:
        """Store the files from tasks and transfers in arrival order, and return the metadata of all puts.

        File contents are written directly to the zone without staging. Idempotent, as existing keys are skipped.
        """
        puts = receiving.extract_puts(tasks, transfers)
        put_metadata = stage(receiving.select_put_metadata(puts))
        self.store(puts, claims=put_metadata)
        return put_metadata

    def receive_bundles(self, tasks: DataFrame) -> None:
        """Upsert the valid transaction bundles in these tasks. Idempotent."""
        self.clinical.upsert(
            receiving.extract_clinical_writes(
                explode_task_items(tasks, ["exchange_json"])
            )
        )
