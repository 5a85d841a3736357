"""Incrementally update the lake's variants, samples and patients, at a cost proportional to the batch size.

Each file and resource is parsed once, and the fields the tables need are appended to a narrow log. Each batch
then recomputes only the affected samples and patients, and appends their rows as a new `revision`.
All writes are idempotent per batch ID, so retrying an interrupted batch only writes what is missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    when,
)

from variantlake.functions.ids import is_maf_key, parse_maf_key, patient_of
from variantlake.functions.variants import NORMAL_BARCODE_COLUMN, TUMOR_BARCODE_COLUMN
from variantlake.operators.charts import (
    chart_count_columns,
    is_patient,
    with_patient_key,
)
from variantlake.operators.clinical import PROFILE_FACTS, build_profiles_from_members
from variantlake.operators.frames import (
    BROADCAST_BYTES,
    first_per_key,
    last_per_key,
    stage_lookup,
)
from variantlake.operators.lake import build_next_load
from variantlake.operators.maf_files import is_first_piece
from variantlake.operators.raw_zone import FILE_KEY, parse_maf_objects
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs, Table
from variantlake.sources.resource_store import CENTRAL_KEY
from variantlake.sources.scratch import cleaning_up, stage, stage_with_metrics
from variantlake.sources.tables import APPEND_TABLE_PATHS

_START = "start"


class LiveLake:
    """The lake tables in an output directory. The variants table is seeded with `calls`, which is read in place."""

    def __init__(self, out: Outputs, calls: DataFrame):
        self.out = out
        self.variants = out.table(APPEND_TABLE_PATHS["variant_calls"], calls)
        self.files = out.table(
            "lake/loaded_files", "partner_id string, maf_id string, ingest_id bigint"
        )
        self.sample_files = out.table("lake/sample_files")
        self.members = out.table("lake/chart_members")
        self.sample_revisions = out.table("lake/sample_revisions")
        self.patient_revisions = out.table("lake/patient_revisions")

    def samples(self) -> DataFrame:
        """Return each tumor and normal sample with its patient, file count and tumor row count."""
        return _get_latest_revisions(self.sample_revisions, "sample_id")

    def patients(self) -> DataFrame:
        """Return each sequenced patient with sample, file and row counts, chart size, gender and diagnosis."""
        return _get_latest_revisions(self.patient_revisions, "patient_id")

    def start(self, objects: DataFrame, resources: DataFrame) -> None:
        """Run the initial load from the calls, the raw zone and the clinical store. No-op once completed."""
        if self.patient_revisions.versions():
            return
        spark, calls = self.out.spark, self.variants.start

        def load_initial_variants() -> None:
            max_ingest_id = F.max("ingest_id").alias("ingest_id")
            barcode_pairs = stage(_aggregate_barcode_pairs(calls, max_ingest_id))
            self.files.append(
                barcode_pairs.groupBy(*FILE_KEY).agg(max_ingest_id), "adopted"
            )
            self.sample_files.append(_summarize_sample_files(barcode_pairs), "adopted")
            self._load(
                objects,
                objects.select("object_key", col("object_key").alias("arrival")),
                _START,
            )

        initial_resources = resources.withColumns(
            {"source_id": lit(None).cast("bigint"), "item_no": lit(0)}
        )
        with cleaning_up(spark):
            run_concurrently(
                spark,
                load_initial_variants,
                lambda: self._note_resources(initial_resources, _START),
            )
            self._revise(self.sample_files.read(), self.members.read(), _START)

    def advance(
        self, objects: DataFrame, arrivals: DataFrame, writes: DataFrame, batch_id: str
    ) -> None:
        """Ingest a batch's stored objects, ordered by each key's `arrival`, and its clinical writes."""
        new_samples, new_members = run_concurrently(
            self.out.spark,
            lambda: self._load(objects, arrivals, batch_id),
            lambda: self._note_resources(writes, batch_id),
        )
        # Use all versions of a resource, since moving it to another chart also affects its previous chart.
        history = self.members.read()
        id_map = history.where(is_patient()).select(
            "patient_key", explode("identifiers").alias("patient_id")
        )
        changed = _filter_by_keys(
            id_map,
            _filter_by_keys(history, new_members.select(*CENTRAL_KEY)).select(
                "patient_key"
            ),
        )
        affected_ids = _stage_key_lookup(
            changed.select("patient_id").union(new_samples.select("patient_id"))
        )
        chart_history = _filter_by_keys(
            history,
            id_map.join(affected_ids, "patient_id", "left_semi").select("patient_key"),
        )
        members = _filter_by_keys(history, chart_history.select(*CENTRAL_KEY))
        latest = last_per_key(
            members,
            CENTRAL_KEY,
            [isnotnull("source_id"), "last_updated", "source_id", "item_no"],
        )
        self._revise(
            self.sample_files.read().join(affected_ids, "patient_id", "left_semi"),
            latest,
            batch_id,
        )

    def _load(
        self, objects: DataFrame, arrivals: DataFrame, batch_id: str
    ) -> DataFrame:
        """Append the first readable object of each file not yet loaded, and return the new `sample_files` rows."""
        existing_files = self.files.read(before=batch_id)
        key_bytes = octet_length("object_key")
        incoming = arrivals.where(is_maf_key("object_key")).select(
            "*", *parse_maf_key("object_key")
        )
        incoming, metrics = stage_with_metrics(incoming, size=F.sum(key_bytes + 48))
        incoming_lookup = (
            broadcast(incoming)
            if (metrics["size"] or 0) <= BROADCAST_BYTES
            else incoming
        )
        new_keys = incoming.join(
            existing_files.join(incoming_lookup, FILE_KEY, "left_semi"),
            FILE_KEY,
            "left_anti",
        )
        new_keys = stage_lookup(
            new_keys.select("object_key", "arrival"), row_bytes=2 * key_bytes + 64
        )
        pieces = parse_maf_objects(
            objects.join(new_keys, "object_key", "left_semi")
        ).frame()
        parse_results = pieces.where(is_first_piece()).select(
            "object_key", *FILE_KEY, "readable", "reason"
        )
        parse_results = stage(parse_results.join(new_keys, "object_key"))
        to_load = first_per_key(parse_results.where("readable"), FILE_KEY, ["arrival"])
        to_load = stage_lookup(
            to_load.select("object_key", *FILE_KEY), row_bytes=key_bytes + 48
        )
        ingest_id = 1 + (existing_files.agg(F.max("ingest_id")).first()[0] or 0)

        def append_rows() -> DataFrame:
            new_pieces = pieces.join(to_load, "object_key", "left_semi")
            appended = self.variants.append(
                build_next_load(new_pieces, ingest_id).select(
                    *self.variants.start.columns
                ),
                batch_id,
            )
            return self.sample_files.append(
                _summarize_sample_files(_aggregate_barcode_pairs(appended)), batch_id
            )

        unreadable = parse_results.where(~col("readable")).select(
            "object_key", *FILE_KEY, "reason"
        )
        new_samples, *_ = run_concurrently(
            self.out.spark,
            append_rows,
            lambda: self.files.append(
                to_load.select(
                    *FILE_KEY, lit(ingest_id).cast("bigint").alias("ingest_id")
                ),
                batch_id,
            ),
            lambda: self.out.table("quarantine/files").append(unreadable, batch_id),
        )
        return new_samples

    def _note_resources(self, writes: DataFrame, batch_id: str) -> DataFrame:
        return self.members.append(with_patient_key(writes, PROFILE_FACTS), batch_id)

    def _revise(
        self, sample_files: DataFrame, members: DataFrame, batch_id: str
    ) -> None:
        """Append a revision for the given patients and their samples. Requires all their files and chart members."""
        revision = lit(self.patient_revisions.number_before(batch_id) + 1).alias(
            "revision"
        )
        tumor_rows = F.sum("tumor_rows").alias("tumor_rows")
        # Each file is loaded only once, so there is exactly one row per sample and file.
        samples = sample_files.groupBy("sample_id", "patient_id").agg(
            count(concat(*FILE_KEY)).alias("file_count"), tumor_rows, revision
        )
        counts = sample_files.groupBy("patient_id").agg(
            count_distinct("sample_id").alias("sample_count"),
            count_distinct(*FILE_KEY).alias("file_count"),
            tumor_rows,
        )
        enriched = counts.join(
            build_profiles_from_members(members.dropna(subset="patient_key")),
            "patient_id",
            "left",
        )
        chart_columns = (
            sum(chart_count_columns()).alias("chart_resources"),
            "gender",
            "diagnosis",
        )
        # Write patients last, since their first revision marks the initial load as complete.
        self.sample_revisions.append(samples, batch_id)
        self.patient_revisions.append(
            enriched.select(*counts.columns, *chart_columns, revision), batch_id
        )


def _aggregate_barcode_pairs(calls: DataFrame, *aggregates: Column) -> DataFrame:
    """Group calls by file and tumor/normal barcode pair, computing the row `count` and any extra aggregates."""
    return calls.groupBy(*FILE_KEY, TUMOR_BARCODE_COLUMN, NORMAL_BARCODE_COLUMN).agg(
        count("*").alias("count"), *aggregates
    )


def _summarize_sample_files(pairs: DataFrame) -> DataFrame:
    """Roll up `_aggregate_barcode_pairs` output to one row per sample and file, with patient and tumor row count."""
    exploded = pairs.select(
        "*",
        posexplode(array(TUMOR_BARCODE_COLUMN, NORMAL_BARCODE_COLUMN)).alias(
            "role", "sample_id"
        ),
    )
    samples = exploded.dropna(subset="sample_id").withColumn(
        "patient_id", patient_of("sample_id")
    )
    by_sample = samples.groupBy("patient_id", "sample_id", *FILE_KEY)
    return by_sample.agg(
        F.sum(when(col("role") == 0, col("count")).otherwise(0)).alias("tumor_rows")
    )


def _stage_key_lookup(keys: DataFrame) -> DataFrame:
    return stage_lookup(
        keys.dropna().distinct(), row_bytes=octet_length(concat(*keys.columns)) + 48
    )


def _filter_by_keys(log_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a log table with `keys`. A typical batch's keys are broadcast, which avoids shuffling the log."""
    return log_df.join(_stage_key_lookup(keys), keys.columns, "left_semi")


def _get_latest_revisions(revisions: Table, key: str) -> DataFrame:
    return last_per_key(revisions.read(), [key], ["revision"]).drop("revision")
