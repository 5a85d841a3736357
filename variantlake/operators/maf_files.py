"""Parse MAF files, each stored as one binary value, into rows using each file's own header."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    flatten,
    get,
    is_valid_utf8,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    spark_partition_id,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from variantlake.functions.codecs import decompress_stream
from variantlake.functions.ids import is_sample_id
from variantlake.functions.maf import (
    NORMAL_BARCODE,
    TUMOR_BARCODE,
    FileSplit,
    iter_file_splits,
    fields_of,
    split_into_records,
)
from variantlake.functions.text import (
    ascii_lower,
    content_hash,
    let,
    string_array_literal,
    non_empty,
    coalesce_empty_array,
    coalesce_false,
    index_of,
    collect_sorted_list,
    trimmed,
)
from variantlake.operators.frames import BROADCAST_BYTES, evaluate_once, get_parallelism
from variantlake.session import limit_arrow_batch_size
from variantlake.sources.scratch import stage, stage_bucketed, stage_with_metrics

PIECE_BYTES_SETTING = "spark.variantlake.pieceBytes"
_DEFAULT_PIECE_BYTES = 8 << 20
_BATCH_BYTES = 8 << 20
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000
_PIECES_SCHEMA = pa.schema(
    {
        "content": pa.binary(),
        "piece_no": pa.int32(),
        "is_last_piece": pa.bool_(),
        "rows_before": pa.int64(),
        "lead_in": pa.binary(),
        "file_hash": pa.string(),
    }
)


@dataclass(frozen=True)
class MafFiles:
    """Decompressed, hashed and split files, held in two DataFrames according to uncompressed size.

    A small file is a single piece, stored as one row of `whole`, and is validated and parsed without
    a shuffle. A large file is split into several `pieces` that are processed in parallel, so no task
    holds more than a few megabytes of it at a time. `pieces` is None if there are no large files.

    Both DataFrames have the input's metadata columns, `content`, a zero-based `piece_no`, `is_last_piece`
    and `rows_before`. The last piece has the whole file's `file_hash`.
    """

    key: str
    whole: DataFrame
    pieces: DataFrame | None
    comments: bool
    attach: Callable[..., DataFrame] = lambda files, decisions, key: files.join(
        decisions, key
    )

    @classmethod
    def read(
        cls,
        files: DataFrame,
        key: str,
        compressed: Column | bool = False,
        comments: bool = True,
    ) -> "MafFiles":
        """Eagerly read the `content` of each file, identified by `key`. If decompression fails, its last piece is null.

        Disable `comments` for files that are known to have none, so that a data row may start with `#`.
        """
        is_whole = is_first_piece() & col("is_last_piece")
        pieces, metrics = stage_with_metrics(
            _split_into_pieces(files, compressed, comments), partial=count_if(~is_whole)
        )
        return cls(
            key,
            pieces.where(is_whole),
            pieces.where(~is_whole) if metrics["partial"] else None,
            comments,
        )

    @classmethod
    def scan(cls, files: DataFrame, key: str) -> "MafFiles":
        """Like `read`, but for uncompressed files in a persisted table, which is cheaper to rescan than to copy.

        Small files are read in place and never leave the JVM. Only large files are eagerly split and staged.
        """
        is_large = coalesce_false(
            length("content") > get_piece_bytes(files.sparkSession)
        )
        pieces, metrics = stage_with_metrics(
            _split_into_pieces(files.where(is_large), False, True), pieces=count("*")
        )
        return cls(
            key,
            as_single_pieces(files.where(~is_large)),
            pieces if metrics["pieces"] else None,
            True,
        )

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> "MafFiles":
        """Apply a transformation to both `whole` and `pieces`."""
        return replace(
            self,
            whole=transform(self.whole),
            pieces=None if self.pieces is None else transform(self.pieces),
        )

    def expecting(self, decision_bytes: int) -> "MafFiles":
        """Choose a `join` strategy that avoids shuffling the small files, given the measured size of the decisions.

        A small decisions table is broadcast. If it is too large or broadcast joins are disabled, each task writes
        its files to one bucket of a staged table, and the decisions are shuffled to match those buckets.
        """
        spark = self.whole.sparkSession
        if (
            decision_bytes <= BROADCAST_BYTES
            and spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
        ):
            return replace(
                self,
                attach=lambda files, decisions, key: files.join(
                    broadcast(decisions), key
                ),
            )
        # The lower 33 bits of this ID are the row index within the partition.
        position_columns = {
            "_task": spark_partition_id(),
            "_place": (monotonically_increasing_id() % (1 << 33)).cast("int"),
        }
        bucketed = stage_bucketed(
            self.whole.withColumns(position_columns),
            "_task",
            min(get_parallelism(spark), _MAX_BUCKETS),
        )
        return replace(self, whole=bucketed, attach=_attach_by_bucket)

    def join(self, decisions: DataFrame) -> "MafFiles":
        """Inner-join the files with `decisions` on the file key. The files must not be parsed yet."""
        pieces = None if self.pieces is None else self.pieces.join(decisions, self.key)
        return MafFiles(
            self.key,
            self.attach(self.whole, decisions, self.key),
            pieces,
            self.comments,
        )

    def open(self) -> "MafFiles":
        """Parse the file content into header and record columns.

        `header` holds the raw column names and `names` the trimmed ones; `header_is_text` indicates whether
        they are valid UTF-8. `tumor_at` and `normal_at` are the indexes of the barcode columns. `rows` holds
        the remaining records, not yet split into fields.
        """
        return self.apply(partial(_parse_files, self.comments))

    def check(self, all_samples: bool = False) -> "MafFiles":
        """Parse and validate the files, adding the file-level results to every piece.

        The results are `file_hash`, `is_text`, `row_count`, `samples` (the distinct trimmed barcodes, or null if
        any row has the wrong field count or invalid UTF-8) and `offenders` (the malformed barcodes, in order).
        Only the first piece has both lists in full. Later pieces get at most one malformed barcode in each,
        unless `all_samples` is set, which keeps `samples` complete.
        """
        parsed = self.open()
        pieces = (
            None
            if parsed.pieces is None
            else _validate_across_pieces(parsed.pieces, self.key, all_samples)
        )
        return replace(self, whole=_validate_files(parsed.whole), pieces=pieces)

    def frame(self) -> DataFrame:
        """Return the union of `whole` and `pieces`."""
        return (
            self.whole if self.pieces is None else self.whole.unionByName(self.pieces)
        )

    def in_order(self) -> DataFrame:
        """Like `frame`, but with each file's pieces contiguous and sorted in one partition, for hashing or writing."""
        if self.pieces is None:
            return self.whole
        # Partition by a hash: after a join on the key itself, Spark would skip this shuffle and might split a file as a skewed key.
        repartitioned = self.pieces.repartition(xxhash64(self.key))
        return self.whole.unionByName(
            repartitioned.sortWithinPartitions(self.key, "piece_no")
        )


def is_first_piece() -> Column:
    """Check whether a row is its file's first piece, which is true for exactly one row per file."""
    return col("piece_no") == 0


def get_piece_bytes(spark: SparkSession) -> int:
    """Return the target piece size in bytes, which is also the threshold for splitting a file."""
    return int(spark.conf.get(PIECE_BYTES_SETTING, str(_DEFAULT_PIECE_BYTES)))


def as_single_pieces(files: DataFrame) -> DataFrame:
    """Convert uncompressed files to single-piece rows with the schema of `MafFiles.whole`."""
    content = coalesce("content", lit(b""))
    exprs = (
        content,
        lit(0),
        lit(True),
        lit(0).cast("bigint"),
        lit(None).cast("binary"),
        content_hash(content),
    )
    return files.select(
        *files.drop("content").columns,
        *(expr.alias(name) for name, expr in zip(_PIECES_SCHEMA.names, exprs)),
    )


def _attach_by_bucket(files: DataFrame, decisions: DataFrame, key: str) -> DataFrame:
    """Join bucketed files with one array of decisions per writer task, then look up each file's by row index."""
    decision = when(col("_is_decided"), struct(*decisions.drop(key).columns))
    indexed = files.select(key, "_task", "_place").join(
        decisions.withColumn("_is_decided", lit(True)), key, "left"
    )
    indexed = indexed.withColumn("_decision", decision)
    by_task = indexed.groupBy("_task").agg(
        collect_sorted_list(struct("_place", "_decision"))["_decision"].alias(
            "_decisions"
        )
    )
    joined = files.join(by_task.hint("shuffle_hash"), "_task").withColumn(
        "_decision", get("_decisions", "_place")
    )
    return joined.where(isnotnull("_decision")).select(
        *files.drop("_task", "_place").columns, "_decision.*"
    )


def _split_into_pieces(
    files: DataFrame, compressed: Column | bool, comments: bool
) -> DataFrame:
    """Split files into pieces, streaming large files in slices so the Python worker never holds one in full."""
    limit_arrow_batch_size(files.sparkSession)
    metadata = files.drop("content")
    piece_bytes = get_piece_bytes(files.sparkSession)
    slice_size = lit(piece_bytes)

    def slice_content(data: Column) -> Column:
        return F.transform(
            sequence(lit(1), length(data), slice_size),
            lambda start: substr(data, start, slice_size),
        )

    slices = when(
        length("content") > slice_size, let("content", slice_content)
    ).otherwise(array("content"))
    flagged = files.withColumn("_inflate", lit(compressed))
    exploded = flagged.select(
        *metadata.columns, "_inflate", posexplode(slices).alias("_slice", "_data")
    )
    schema = StructType(
        [*metadata.schema.toNullable(), *from_arrow_schema(_PIECES_SCHEMA)]
    )
    return exploded.mapInArrow(partial(_split_batches, piece_bytes, comments), schema)


def _split_batches(
    piece_bytes: int, comments: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()

    def iter_slices() -> Iterator[tuple]:
        """Yield each slice with its file number, and the batch and row index of the file's metadata columns."""
        file_no = 0
        for batch in batches:
            metadata = batch.drop_columns(["_inflate", "_slice", "_data"])
            slice_info = (batch[name].to_pylist() for name in ("_slice", "_inflate"))
            for row_index, (data, slice_no, is_compressed) in enumerate(
                zip(batch["_data"], *slice_info)
            ):
                file_no += slice_no == 0
                yield file_no, metadata, row_index, is_compressed, memoryview(
                    data.as_buffer() or b""
                )

    def iter_pieces(
        raw_slices: Iterator[memoryview], is_compressed: bool
    ) -> Iterator[tuple]:
        digest, piece_count = hashlib.sha256(), 0
        try:
            chunks = (
                decompress_stream(raw_slices, decompressor)
                if is_compressed
                else raw_slices
            )
            for piece in iter_file_splits(chunks, piece_bytes, comments):
                digest.update(piece.content)
                piece_count += 1
                yield *piece, digest.hexdigest() if piece.is_last_piece else None
        except zstandard.ZstdError:
            yield *FileSplit(None, piece_count), None

    def build_batch(
        metadata: pa.RecordBatch, indices: list[int], pieces: list[tuple]
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [*metadata.take(indices).columns, *zip(*pieces)],
            schema=pa.schema([*metadata.schema, *_PIECES_SCHEMA]),
        )

    buffered_metadata, indices, pieces, buffered_bytes = None, [], [], 0
    for _, file_slices in groupby(iter_slices(), itemgetter(0)):
        _, metadata, row_index, is_compressed, first_slice = next(file_slices)
        for piece in iter_pieces(
            chain([first_slice], map(itemgetter(-1), file_slices)), is_compressed
        ):
            if indices and (
                metadata is not buffered_metadata or buffered_bytes >= _BATCH_BYTES
            ):
                yield build_batch(buffered_metadata, indices, pieces)
                indices, pieces, buffered_bytes = [], [], 0
            buffered_metadata = metadata
            indices.append(row_index)
            pieces.append(piece)
            buffered_bytes += len(piece[0] or b"")
    if indices:
        yield build_batch(buffered_metadata, indices, pieces)


def _parse_files(comments: bool, files: DataFrame) -> DataFrame:
    is_text, records, header_and_rows, header_metadata = _parsing_expressions(comments)
    parsed = evaluate_once(files.withColumn("is_text", is_text), records=records)
    return parsed.select(*files.columns, "is_text", *header_and_rows).select(
        "*", *header_metadata
    )


@cache
def _parsing_expressions(
    comments: bool,
) -> tuple[Column, Column, list[Column], list[Column]]:
    data = coalesce(concat("lead_in", "content"), "content")
    header_record = get("records", 0)
    header_and_rows = [
        coalesce_empty_array(fields_of(header_record)).alias("header"),
        coalesce(is_valid_utf8(header_record), lit(True)).alias("header_is_text"),
        F.slice("records", 2, array_size("records")).alias("rows"),
    ]
    header_metadata = [
        F.transform("header", trimmed).alias("names"),
        index_of("header", TUMOR_BARCODE).alias("tumor_at"),
        index_of("header", NORMAL_BARCODE).alias("normal_at"),
    ]
    return (
        is_valid_utf8(data.cast("string")),
        split_into_records(data, "is_text", comments),
        header_and_rows,
        header_metadata,
    )


def has_barcode_columns() -> Column:
    return least("tumor_at", "normal_at") >= 0


def is_ill_formed(barcode: Column) -> Column:
    """Check whether a trimmed barcode is neither empty nor a valid sample ID."""
    return (barcode != "") & ~is_sample_id(barcode)


def _validate_files(parsed: DataFrame) -> DataFrame:
    validated = evaluate_once(parsed, barcodes=_barcode_stats())
    return validated.select(
        *parsed.columns,
        "barcodes.*",
        array_size("rows").cast("bigint").alias("row_count"),
    )


@cache
def _barcode_stats() -> Column:
    def extract_barcodes(row: Column) -> Column:
        return let(
            fields_of(row),
            lambda fields: when(
                (size(fields) == size("header"))
                & (col("is_text") | is_valid_utf8(row)),
                array(get(fields, "tumor_at"), get(fields, "normal_at")),
            ),
        )

    def summarize_barcodes(barcodes: Column) -> Column:
        malformed_barcodes = F.filter(F.transform(barcodes, trimmed), is_ill_formed)
        return let(
            array_distinct(F.transform(array_distinct(barcodes), trimmed)),
            lambda samples: struct(
                samples.alias("samples"),
                coalesce_empty_array(
                    when(exists(samples, is_ill_formed), malformed_barcodes)
                ).alias("offenders"),
            ),
        )

    # A malformed row yields null, which makes the whole flattened array null.
    return let(flatten(F.transform("rows", extract_barcodes)), summarize_barcodes)


def _validate_across_pieces(
    pieces: DataFrame, key: str, all_samples: bool
) -> DataFrame:
    """Validate each parsed piece, aggregate the results per file, and join them back to the pieces."""
    all_rows_valid = bool_and(isnotnull("samples"))
    aggregates = {
        "file_hash": F.max("file_hash"),
        "is_text": when(bool_and(isnotnull("is_text")), bool_and("is_text")),
        "row_count": F.sum("row_count"),
        "samples": when(
            all_rows_valid, array_distinct(flatten(collect_list("samples")))
        ),
        "offenders": flatten(
            collect_sorted_list(struct("piece_no", "offenders"))["offenders"]
        ),
    }
    file_stats = stage(
        _validate_files(pieces)
        .groupBy(key)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    first_pieces = (
        pieces.where(is_first_piece()).drop(*aggregates).join(file_stats, key)
    )
    first_malformed = when(isnotnull("samples"), F.slice("offenders", 1, 1))
    truncated = file_stats.withColumns(
        {
            "samples": col("samples") if all_samples else first_malformed,
            "offenders": first_malformed,
        }
    )
    return first_pieces.union(
        pieces.where(~is_first_piece()).drop(*aggregates).join(truncated, key)
    )


def explode_rows(parsed: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode parsed files into one row per record, with `keep_columns`, `row_no`, `record` and `fields`."""
    rows = parsed.select(
        *keep_columns, "rows_before", posexplode("rows").alias("position", "record")
    )
    row_no = col("rows_before") + col("position") + 1
    return rows.select(
        *keep_columns,
        row_no.alias("row_no"),
        "record",
        fields_of("record").alias("fields"),
    )


def select_columns(
    parsed: DataFrame,
    keep_columns: Sequence[str],
    columns: Sequence[str],
    aliases: Sequence[str] | None = None,
    empty_as_null: bool = False,
) -> DataFrame:
    """Explode parsed files into rows and select `columns`, given in ASCII lowercase, with optional `aliases`.

    Each column resolves to the leftmost field whose trimmed name matches, ignoring ASCII case, and is null
    if the file has no such field. Names are resolved once per file.
    """
    column_indices = let(
        F.transform("names", ascii_lower),
        lambda names: F.transform(
            string_array_literal(columns), lambda name: index_of(names, name)
        ),
    )
    rows = explode_rows(
        parsed.withColumn("places", column_indices), [*keep_columns, "places"]
    )
    if empty_as_null:
        rows = evaluate_once(rows, filled=F.transform("fields", non_empty))
    source_column = "filled" if empty_as_null else "fields"
    select_exprs = [
        f"get({source_column}, places[{i}]) AS `{name}`"
        for i, name in enumerate(aliases or columns)
    ]
    return rows.selectExpr(*keep_columns, "row_no", *select_exprs)
