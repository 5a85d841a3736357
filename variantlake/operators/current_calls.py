"""The current calls table, in which each sample's latest file supersedes its earlier files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from variantlake.functions.variants import TUMOR_BARCODE_COLUMN, sample_id, variant
from variantlake.operators.frames import (
    BROADCAST_BYTES,
    PARTS_PER_TASK,
    lookup_side,
    get_rows_per_task,
    repartition_by_row_count,
)
from variantlake.operators.raw_zone import FILE_KEY
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import stage, stage_with_metrics

_LEDGER_SCHEMA = f"""
    {TUMOR_BARCODE_COLUMN} string, partner_id string, maf_id string, received_at timestamp, rows bigint, first_load bigint,
    merge bigint"""
# Hash table overhead per row, excluding the key's string bytes.
_ENTRY_BYTES = 64


class CurrentCalls:
    """Current calls, merged incrementally from the variants table.

    A merge appends rows only for samples whose current file changed, then records each sample's file
    history in a ledger. The ledger determines which appended rows are current, so a merge is atomic
    and existing data is never rewritten.
    """

    def __init__(self, out: Outputs, name: str, history: DataFrame):
        self.history = history
        self.rows = out.table(
            f"{name}/rows", history.withColumn("merge", col("ingest_id")).schema
        )
        self.ledger = out.table(f"{name}/ledger", _LEDGER_SCHEMA)

    def merged_through(self) -> int | None:
        """Return the highest merged ingest_id, or None if nothing has been merged."""
        versions = self.ledger.versions()
        return int(versions[-1].label) if versions else None

    def merge(self, through: int) -> None:
        """Merge all pending loads with an ingest_id up to and including `through`."""
        watermark = self.merged_through()
        if watermark is not None and through <= watermark:
            return
        snapshot = self.history.where(col("ingest_id") <= through).withColumn(
            "merge", lit(through).cast("bigint")
        )
        new_calls = (
            snapshot
            if watermark is None
            else snapshot.where(col("ingest_id") > watermark)
        )
        new_entries = stage(
            new_calls.groupBy(TUMOR_BARCODE_COLUMN, *FILE_KEY).agg(
                F.max("received_at").alias("received_at"),
                count("*").alias("rows"),
                F.min("ingest_id").alias("first_load"),
                F.max("merge").alias("merge"),
            )
        )
        changed_files = _get_current_files(
            self.ledger.read().unionByName(new_entries)
        ).where(col("merge") == through)
        changed_files, metrics = stage_with_metrics(
            changed_files.select(TUMOR_BARCODE_COLUMN, *FILE_KEY, "first_load"),
            first=F.min("first_load"),
            size=F.sum(
                octet_length(concat(TUMOR_BARCODE_COLUMN, *FILE_KEY)) + _ENTRY_BYTES
            ),
        )
        # Use a hash join. A sort-merge join would sort all of a sample's rows in one task.
        changed_files = changed_files.hint(
            "broadcast" if (metrics["size"] or 0) <= BROADCAST_BYTES else "shuffle_hash"
        )
        # A file can span several loads, so some of its rows may come from loads that were already merged.
        rows = snapshot.where(col("ingest_id") >= lit(metrics["first"])).join(
            changed_files, [TUMOR_BARCODE_COLUMN, *FILE_KEY], "left_semi"
        )
        self.rows.append(rows.select(*snapshot.columns), str(through))
        self.ledger.append(new_entries, str(through))

    def read(self) -> DataFrame:
        """Return the rows from each sample's current file."""
        current = lookup_side(
            _get_current_files(self.ledger.read()).select(TUMOR_BARCODE_COLUMN, "merge")
        )
        return (
            self.rows.read()
            .join(current, [TUMOR_BARCODE_COLUMN, "merge"], "left_semi")
            .select(*self.history.columns)
        )

    def summary(self) -> DataFrame:
        """Return one row per sample with statistics for its current rows and a count of its superseded rows."""
        current = stage(_get_current_files(self.ledger.read()).drop("received_at"))
        partial_stats = (
            _in_parts(self.rows.read(), current)
            .groupBy(TUMOR_BARCODE_COLUMN, "merge", "part")
            .agg(
                F.max("received_at").alias("received_at"),
                count("*").alias("row_count"),
                count_distinct("variant").alias("variant_count"),
            )
        )
        agg_funcs = {"received_at": F.max, "row_count": F.sum, "variant_count": F.sum}
        sample_stats = partial_stats.groupBy(TUMOR_BARCODE_COLUMN, "merge").agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )
        return sample_stats.join(current, [TUMOR_BARCODE_COLUMN, "merge"]).select(
            sample_id(), *FILE_KEY, *agg_funcs, "superseded_rows"
        )


def _in_parts(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Repartition rows by sample and salt to bound the number of variants per task.

    Large samples are salted by variant hash. Equal variants share a `part`, so per-part distinct counts can be summed.
    """
    n_salts = ceil(
        (col("rows") + col("superseded_rows"))
        * PARTS_PER_TASK
        / get_rows_per_task(rows.sparkSession)
    )
    large_samples = current.select(
        TUMOR_BARCODE_COLUMN, n_salts.alias("n_parts")
    ).where("n_parts > 1")
    salt = pmod(xxhash64(variant()), coalesce("n_parts", lit(1))).alias("part")
    joined = rows.join(broadcast(large_samples), TUMOR_BARCODE_COLUMN, "left")
    salted = joined.select(
        TUMOR_BARCODE_COLUMN, "merge", salt, "received_at", variant().alias("variant")
    )
    return repartition_by_row_count(salted, rows.count(), TUMOR_BARCODE_COLUMN, "part")


def _get_current_files(ledger: DataFrame) -> DataFrame:
    """Return each sample's latest file and the last merge that added rows to it."""
    files = ledger.groupBy(TUMOR_BARCODE_COLUMN, *FILE_KEY).agg(
        F.max("received_at").alias("received_at"),
        F.sum("rows").alias("rows"),
        F.min("first_load").alias("first_load"),
        F.max("merge").alias("merge"),
    )
    latest_file = F.max(
        struct("received_at", "maf_id", "partner_id", "rows", "first_load", "merge")
    )
    samples = files.groupBy(TUMOR_BARCODE_COLUMN).agg(
        latest_file.alias("newest"), F.sum("rows").alias("all_rows")
    )
    return samples.select(
        TUMOR_BARCODE_COLUMN,
        "newest.*",
        (col("all_rows") - col("newest.rows")).alias("superseded_rows"),
    )
