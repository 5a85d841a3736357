"""Incrementally update per-gene counts as mutation files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, lit, posexplode, when

from variantlake.functions.ids import patient_of
from variantlake.functions.text import non_empty, index_of, trimmed
from variantlake.operators.maf_files import explode_rows
from variantlake.operators.raw_zone import parse_payloads
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs
from variantlake.sources.scratch import job, stage
from variantlake.sources.tables import DataDir, read_stream
from variantlake.streaming.runner import drain
from variantlake.streaming.state import StatefulStream

_OCCURRENCES_SCHEMA = "gene string, kind string, member string, rows bigint"
_COUNTS_SCHEMA = "gene string, row_count bigint, file_count bigint, sample_count bigint, patient_count bigint"
_MEMBER_KINDS = "file", "sample", "patient"


def _extract_gene_occurrences(parsed_files: DataFrame) -> DataFrame:
    """Return the files, samples and patients (`member`) each gene occurs in, with a row count (`rows`) for files.

    Identical files produce identical records, so the output can safely be deduplicated downstream.
    """
    maf_rows = explode_rows(
        parsed_files.where("readable"),
        ["transfer_id", "file_hash", "gene_at", "tumor_at"],
    )
    gene = get("fields", "gene_at").alias("gene")
    sample = non_empty(trimmed(get("fields", "tumor_at")))
    members = posexplode(array("file_hash", sample, patient_of(sample))).alias(
        "at", "member"
    )
    occurrences = (
        maf_rows.select("transfer_id", gene, members)
        .where(~col("gene").isin("", "Unknown"))
        .dropna()
    )
    is_file = col("at") == 0
    grouped = occurrences.groupBy(
        "gene", "at", "member", when(is_file, col("transfer_id"))
    )
    kind = get(lit(list(_MEMBER_KINDS)), "at").alias("kind")
    return grouped.agg(count_if(is_file).alias("rows")).select(
        "gene", kind, "member", "rows"
    )


@job
def gene_counts_stream(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count rows, files, samples and patients per gene as files arrive, ignoring duplicate files.

    The first stream parses the files, appends gene occurrences to `monitor/gene_facts`, and writes unreadable
    payloads to `quarantine/payloads`. The second deduplicates the occurrences, which handles both duplicate
    files and replayed batches, and keeps `monitor/gene_counts` up to date.
    """
    out = Outputs(spark, out_dir)
    counts_table = out.table("monitor/gene_counts", _COUNTS_SCHEMA)
    occurrences_dir = out.path("monitor/gene_facts")

    def process_batch(transfers: DataFrame, batch: str) -> None:
        payloads = transfers.select("transfer_id", col("payload").alias("content"))
        columns = [
            "transfer_id",
            "readable",
            "file_hash",
            "rows_before",
            "rows",
            "tumor_at",
        ]
        gene_index = index_of("names", "Hugo_Symbol").alias("gene_at")
        parsed_files = stage(
            parse_payloads(payloads, "transfer_id", lit(True))
            .frame()
            .select(*columns, gene_index)
        )
        unreadable = transfers.join(
            parsed_files.where(~col("readable")), "transfer_id", "left_semi"
        )
        run_concurrently(
            spark,
            lambda: _extract_gene_occurrences(parsed_files).write.parquet(
                occurrences_dir, mode="append"
            ),
            lambda: out.table("quarantine/payloads").append(unreadable, batch),
        )

    drain(
        read_stream(spark, data_dir, "socket_transfers", files_per_batch).drop(
            "landed_in"
        ),
        out,
        "genes",
        process_batch,
    )
    occurrences = spark.readStream.schema(_OCCURRENCES_SCHEMA).parquet(
        f"{occurrences_dir}/*.parquet"
    )
    member_counts = (
        count_if(col("kind") == kind).alias(f"{kind}_count") for kind in _MEMBER_KINDS
    )
    by_gene = occurrences.dropDuplicates(["gene", "kind", "member"]).groupBy("gene")
    totals = by_gene.agg(F.sum("rows").alias("row_count"), *member_counts)
    StatefulStream(out, "gene_counts").drain(
        totals, counts_table.replace, mode="complete"
    )
    return counts_table.read()
