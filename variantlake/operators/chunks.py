"""Fingerprint uploads with content-defined chunking: hash each chunk of lines, then hash the chunk hashes.

A chunk ends after each line whose hash starts with 0, about one line in sixteen. Because boundaries depend
on content, an inserted line affects only its own chunk, and tasks processing a large file find the same
chunks regardless of how it was split. No text encoding is assumed, so any bytes can be fingerprinted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    count,
    instr,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
)

from variantlake.functions.text import (
    ColumnOrName,
    decode_latin1,
    content_hash,
    encode_latin1,
    concat_bytes_ordered,
    let,
    coalesce_empty_array,
    coalesce_zero,
    collect_sorted_list,
)
from variantlake.operators.frames import evaluate_once, lookup_side, repartition_by_key
from variantlake.operators.maf_files import get_piece_bytes
from variantlake.sources.scratch import stage_with_metrics

_UPLOAD_COLUMNS = ["upload_id", "partner_id", "uploaded_at"]
_CHUNK_COLUMNS = ["chunk_no", "size_bytes", "chunk_hash"]


def upload_chunks(uploads: DataFrame) -> DataFrame:
    """Return one row per chunk of each upload, with `chunk_no` (1-based), `size_bytes` and `chunk_hash`.

    Small bodies are chunked without a shuffle. Large ones are split into parts and repartitioned across tasks.
    """
    part_bytes = get_piece_bytes(uploads.sparkSession)
    is_large = length("body") > part_bytes
    small_upload_chunks = uploads.where(~is_large).select(
        *_UPLOAD_COLUMNS,
        posexplode(_split_into_chunks("body")["chunks"]).alias("at", "content")
    )
    chunks = small_upload_chunks.select(
        *_UPLOAD_COLUMNS, *_chunk_metadata_columns(col("at") + 1, "content")
    )

    parts = evaluate_once(
        repartition_by_key(
            _parts(uploads.where(is_large), part_bytes), "upload_id", "part_no"
        ),
        cut=_split_into_chunks("part"),
    )
    part_chunks = parts.select(
        *_UPLOAD_COLUMNS,
        "part_no",
        "cut.ended",
        posexplode("cut.chunks").alias("at", "content")
    )
    # A part's first and last chunks may cross a part boundary, so keep the raw bytes only for those.
    fragment = when(
        (col("at") == 0) | (col("at") == col("ended")), col("content")
    ).alias("fragment")
    part_chunks = part_chunks.select(
        *_UPLOAD_COLUMNS,
        "part_no",
        "ended",
        fragment,
        *_chunk_metadata_columns(col("at") + 1, "content")
    )
    part_chunks, metrics = stage_with_metrics(part_chunks, chunks=count("*"))
    return (
        chunks.union(_merge_chunks_across_parts(part_chunks))
        if metrics["chunks"]
        else chunks
    )


def detect_chunk_changes(uploads: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each upload's fingerprint and the chunks not seen in any earlier upload from the same site."""
    upload_order = struct("uploaded_at", "upload_id")
    chunk_key = ["partner_id", "chunk_hash"]
    first_uploads = chunks.groupBy(*chunk_key).agg(
        min_by("upload_id", upload_order).alias("first_id")
    )
    is_new = col("upload_id") == col("first_id")
    upload_summaries = (
        chunks.join(lookup_side(first_uploads), chunk_key)
        .groupBy("upload_id")
        .agg(
            collect_sorted_list(struct("chunk_no", "chunk_hash"))["chunk_hash"].alias(
                "hashes"
            ),
            collect_sorted_list(when(is_new, col("chunk_no"))).alias("new_chunks"),
            F.sum(when(is_new, col("size_bytes"))).alias("new_bytes"),
        )
    )
    return (
        uploads.select("upload_id")
        .join(upload_summaries, "upload_id", "left")
        .select(
            "upload_id",
            size(coalesce_empty_array("hashes")).cast("bigint").alias("chunk_count"),
            content_hash(concat_ws("", "hashes")).alias("fingerprint"),
            coalesce_empty_array("new_chunks").alias("new_chunks"),
            coalesce_zero("new_bytes").alias("new_bytes"),
        )
    )


def diff_upload_chunks(chunks: DataFrame, first_id: int, second_id: int) -> DataFrame:
    """Return the chunks that differ between two uploads, with `upload_id`, `first_byte` (1-based) and `change`.

    A chunk is `removed` if only the first upload has it and `added` if only the second does. Duplicates are
    matched in order. A common chunk in the second upload is `moved` if the preceding common chunk has changed.
    """
    upload_window = Window.partitionBy("upload_id").orderBy("chunk_no")
    match_window = Window.partitionBy("chunk_hash", "repeat")
    pair_chunks = chunks.where(
        col("upload_id").isin(first_id, second_id) & lit(first_id != second_id)
    ).withColumns(
        {
            "first_byte": F.sum("size_bytes").over(upload_window)
            - col("size_bytes")
            + 1,
            "repeat": row_number().over(
                Window.partitionBy("upload_id", "chunk_hash").orderBy("chunk_no")
            ),
        }
    )
    pair_chunks = pair_chunks.withColumn(
        "is_common", count("*").over(match_window) == 2
    )
    common_window = Window.partitionBy("upload_id", "is_common").orderBy("chunk_no")
    pair_chunks = pair_chunks.withColumn(
        "follows", lag(concat("chunk_hash", "repeat"), default="").over(common_window)
    )
    is_second = col("upload_id") == second_id
    is_moved = F.min("follows").over(match_window) != F.max("follows").over(
        match_window
    )
    change_type = when(~col("is_common"), when(is_second, "added").otherwise("removed"))
    changed_chunks = pair_chunks.withColumn(
        "change", change_type.when(is_second & is_moved, "moved")
    ).dropna(subset="change")
    return changed_chunks.select(
        "upload_id", "chunk_no", "first_byte", "size_bytes", "change"
    )


def _chunk_metadata_columns(chunk_no: Column, content: ColumnOrName) -> list[Column]:
    columns = (
        chunk_no.cast("bigint"),
        length(content).cast("bigint"),
        content_hash(content),
    )
    return [column.alias(name) for name, column in zip(_CHUNK_COLUMNS, columns)]


def _spans(end_offsets: Column, total_length: Column) -> Column:
    """Split a length at ascending end offsets and return each non-empty span's `start` (1-based) and `size`."""

    def bounds_to_spans(bounds: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (bounds[i] + 1).alias("start"), (end - bounds[i]).alias("size")
            )

        return transform(F.slice(bounds, 2, size(bounds)), build_span)

    return let(
        array_distinct(concat(lit([0]), end_offsets, array(total_length))),
        bounds_to_spans,
    )


def _split_into_chunks(data: ColumnOrName) -> Column:
    """Split bytes into `chunks`. `ended` counts those terminated by a boundary line rather than by end of input."""

    def chunk_lines(lines: Column) -> Column:
        def get_boundary_offset(line: Column, i: Column) -> Column:
            return when(content_hash(encode_latin1(line)).startswith("0"), i + 1)

        def build_chunk(span: Column) -> Column:
            return encode_latin1(
                array_join(F.slice(lines, span["start"], span["size"]), "")
            )

        def split_at(end_offsets: Column) -> Column:
            chunks = transform(_spans(end_offsets, size(lines)), build_chunk)
            return struct(chunks.alias("chunks"), size(end_offsets).alias("ended"))

        return let(array_compact(transform(lines, get_boundary_offset)), split_at)

    return let(
        regexp_extract_all(decode_latin1(data), lit(r"[^\n]*+\n|[^\n]++"), 0),
        chunk_lines,
    )


def _parts(uploads: DataFrame, part_bytes: int) -> DataFrame:
    """Split each body after the first newline in every block of `part_bytes` bytes, except the first block."""

    def split_body(body: Column) -> Column:
        def find_first_line_end(offset: Column) -> Column:
            block = decode_latin1(substr(body, offset + 1, lit(part_bytes)))
            return let(
                instr(block, "\n"),
                lambda position: when(position > 0, offset + position),
            )

        block_offsets = array_remove(sequence(lit(0), length(body), lit(part_bytes)), 0)
        spans = _spans(
            array_compact(transform(block_offsets, find_first_line_end)), length(body)
        )
        return transform(spans, lambda span: substr(body, span["start"], span["size"]))

    # Every reference to a binary column copies the whole value, so bind the body once with `let`.
    return uploads.select(
        *_UPLOAD_COLUMNS, posexplode(let("body", split_body)).alias("part_no", "part")
    )


def _merge_chunks_across_parts(part_chunks: DataFrame) -> DataFrame:
    """Renumber chunks sequentially within each upload, then merge and hash those that span multiple parts."""
    preceding_window = (
        Window.partitionBy("upload_id")
        .orderBy("part_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offset = coalesce_zero(F.sum("ended").over(preceding_window)).alias("before")
    part_offsets = part_chunks.where(col("chunk_no") == 1).select(
        "upload_id", "part_no", chunk_offset
    )
    renumbered = part_chunks.join(part_offsets, ["upload_id", "part_no"]).withColumn(
        "chunk_no", col("before") + col("chunk_no")
    )
    boundary_chunks = renumbered.where(isnotnull("fragment")).groupBy(
        *_UPLOAD_COLUMNS, "chunk_no"
    )
    boundary_chunks = boundary_chunks.agg(
        concat_bytes_ordered("fragment", "part_no").alias("content")
    )
    interior_chunks = renumbered.where(isnull("fragment")).select(
        *_UPLOAD_COLUMNS, *_CHUNK_COLUMNS
    )
    return interior_chunks.union(
        boundary_chunks.select(
            *_UPLOAD_COLUMNS, *_chunk_metadata_columns(col("chunk_no"), "content")
        )
    )
