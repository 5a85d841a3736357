"""Read MAF files from the landing zone, splitting large files across tasks so that no task holds one in full.

Spark's text source splits files at newlines, but a newline may be inside a quoted field, and a task can't
tell from its own split. Each *block* of lines is therefore scanned for both initial quote states. A window over
this small metadata resolves the actual state, and the rest of a partial record moves to the block where it began.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_trunc,
    expr,
    first,
    get,
    greatest,
    is_valid_utf8,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    shiftrightunsigned,
    size,
    split_part,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from variantlake.functions.maf import (
    BYTE_ORDER_MARK,
    ends_in_quotes,
    split_into_records,
    count_remaining_record_bytes,
)
from variantlake.functions.text import (
    concat_bytes_ordered,
    coalesce_false,
    collect_sorted_list,
)
from variantlake.operators.frames import evaluate_once, repartition_by_key, stage_lookup
from variantlake.operators.maf_files import (
    MafFiles,
    as_single_pieces,
    is_first_piece,
    get_piece_bytes,
)
from variantlake.session import run_concurrently
from variantlake.sources.files import hash_files, list_files
from variantlake.sources.filesystem import qualify_path
from variantlake.sources.scratch import stage, stage_with_metrics

_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.maf"}
# Matches the hidden paths that Spark's readers skip.
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|$))"
_SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(//[^/]*)?"
# Assumed line size, used to derive the lines per block from the piece size. A block never crosses its input split.
_LINE_BYTES = 1024


def landed_files(spark: SparkSession, landing_dir: str) -> MafFiles:
    """Read `*.maf` files recursively, keyed by `path`, with their `file_name` and parent directory as `partner_id`.

    Files without records may be omitted. Names with a leading dot or underscore, such as in-progress
    uploads, are skipped. Large files have no `file_hash`, because hashing cannot be split across tasks.
    """
    small_files = as_single_pieces(
        _read_small_files(spark, landing_dir).select("path", "content")
    )
    dir_name, file_name = (
        _decode_path(split_part("path", lit("/"), lit(index))) for index in (-2, -1)
    )
    files = MafFiles(
        "path", small_files, _read_large_file_pieces(spark, landing_dir), comments=True
    )
    return files.apply(
        lambda df: df.withColumns({"partner_id": dir_name, "file_name": file_name})
    )


def to_uploads(listing: DataFrame) -> DataFrame:
    """Filter a listing to files under a site directory, and add partner_id, uploaded_at and upload_id.

    The ID is a hash of the object key, timestamp and size, so it is deterministic across runs and an
    overwritten file counts as a new upload.
    """
    uploads = listing.where(col("object_key").contains("/")).withColumnRenamed(
        "stored_at", "uploaded_at"
    )
    return uploads.withColumns(
        {
            "upload_id": shiftrightunsigned(
                xxhash64("object_key", "uploaded_at", "size_bytes"), 1
            ),
            "partner_id": substring_index("object_key", "/", 1),
        }
    )


def read_landed_uploads(spark: SparkSession, landing_dir: str) -> MafFiles:
    """Read each `*.maf` file under `<landing_dir>/<partner_id>/` as an upload with its `object_key`, ready to ship.

    Unlike `landed_files`, this includes files without records and hashes every file. Names with a
    leading dot or underscore are in-progress uploads and are skipped. All content is staged eagerly, so
    validation and rewriting see the same bytes, even if the site overwrites a file in between.
    """
    root = re.sub(
        _SCHEME_AND_HOST_PATTERN, "", qualify_path(spark, landing_dir)
    ).rstrip("/")
    key = substr(
        regexp_replace(_decode_path(col("path")), _SCHEME_AND_HOST_PATTERN, ""),
        lit(len(root) + 2),
    )
    # Spark's readers report modification times with only millisecond precision.
    listing = list_files(spark, landing_dir).withColumn(
        "stored_at", date_trunc("millisecond", "stored_at")
    )
    is_landed = col("object_key").endswith(".maf") & ~col("object_key").rlike(
        _HIDDEN_PATH_PATTERN
    )
    empty_or_large = to_uploads(
        listing.where(is_landed & ~col("size_bytes").between(1, get_piece_bytes(spark)))
    )
    small_uploads = to_uploads(
        _read_small_files(spark, landing_dir).withColumn("object_key", key).drop("path")
    )
    small_files, pieces, hashed_files = run_concurrently(
        spark,
        lambda: stage(as_single_pieces(small_uploads.where(col("size_bytes") > 0))),
        lambda: _read_large_file_pieces(spark, landing_dir),
        lambda: stage_lookup(
            hash_files(repartition_by_key(empty_or_large, "upload_id"), landing_dir),
            row_bytes=2 * octet_length("object_key") + 160,
        ),
    )
    empty_files = hashed_files
    if pieces is not None:
        pieces = (
            pieces.withColumn("object_key", key)
            .drop("path", "file_hash")
            .join(hashed_files, "object_key")
        )
        empty_files = hashed_files.join(
            pieces.where(is_first_piece()).select("upload_id"), "upload_id", "left_anti"
        )
    empty_files = as_single_pieces(
        empty_files.withColumnRenamed("file_hash", "_hash").withColumn(
            "content", lit(b"")
        )
    )
    empty_files = stage(
        empty_files.drop("file_hash").withColumnRenamed("_hash", "file_hash")
    )
    return MafFiles(
        "upload_id", small_files.unionByName(empty_files), pieces, comments=True
    )


def _decode_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _read_small_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the files that fit in one piece, returning path, stored_at, size_bytes and content."""
    files = (
        spark.read.format("binaryFile").options(**_LISTING_OPTIONS).load(landing_dir)
    )
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "modification_time", "size")
    )
    small_files = files.where(
        col("_metadata.file_size") <= get_piece_bytes(spark)
    ).select(*metadata_cols, "content")
    return small_files.toDF("path", "stored_at", "size_bytes", "content")


def _read_large_file_pieces(spark: SparkSession, landing_dir: str) -> DataFrame | None:
    """Stage the files larger than one piece and split them at record boundaries. Return None if there are none."""
    piece_bytes = get_piece_bytes(spark)
    path = col("_metadata.file_path").alias("path")
    lines = (
        spark.read.options(**_LISTING_OPTIONS)
        .text(landing_dir, lineSep="\n")
        .where(col("_metadata.file_size") > piece_bytes)
    )
    lines = lines.select(
        path, col("_metadata.file_block_start").alias("split"), "value"
    )
    blocks, metrics = stage_with_metrics(
        _group_lines_into_blocks(lines, max(piece_bytes // _LINE_BYTES, 2)),
        blocks=count("*"),
    )
    return (
        _number_pieces(_split_at_record_boundaries(blocks))
        if metrics["blocks"]
        else None
    )


def _stage_file_lookup(df: DataFrame, *payload_cols: str) -> DataFrame:
    return stage_lookup(
        df, row_bytes=sum(map(octet_length, payload_cols), octet_length("path") + 64)
    )


def _group_lines_into_blocks(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Return each block's `content` and its final quote state when starting outside and inside quotes."""
    numbered = lines.withColumn("line", monotonically_increasing_id())
    block = struct("split", expr(f"line div {lines_per_block}").alias("run")).alias(
        "block"
    )
    content = concat_ws(
        "\n", collect_sorted_list(struct("line", "value"))["value"], lit("")
    ).cast("binary")
    return (
        numbered.groupBy("path", block)
        .agg(content.alias("content"))
        .withColumns(
            {
                "opens": ends_in_quotes("content", starts_inside=False),
                "stays_open": ends_in_quotes("content", starts_inside=True),
                "head_bytes": count_remaining_record_bytes("content"),
            }
        )
    )


def _split_at_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Regroup the blocks' bytes into `part`s that start and end on record boundaries."""
    window = Window.partitionBy("path").orderBy("block")
    opens_quote = col("opens")
    stays_quoted = col("stays_open")
    # A block preserves, flips or resets the quote state, so only the flips since the last reset matter.
    is_flipped = count_if(opens_quote & ~stays_quoted).over(window) % 2 == 1
    metadata = blocks.drop("content").withColumn("is_flipped", is_flipped)
    reset_state = last(
        when(opens_quote == stays_quoted, opens_quote != col("is_flipped")),
        ignorenulls=True,
    ).over(window)
    metadata = metadata.withColumn(
        "ends_inside", coalesce_false(reset_state) != col("is_flipped")
    )
    metadata = metadata.withColumn(
        "starts_inside", lag("ends_inside", default=False).over(window)
    )
    metadata = metadata.withColumn(
        "cut", when(col("starts_inside"), col("head_bytes")).otherwise(0)
    )
    metadata = metadata.select(
        "path", "block", "starts_inside", "cut", count("cut").over(window).alias("part")
    )
    assigned_blocks = blocks.join(_stage_file_lookup(metadata), ["path", "block"])

    starts_part = isnotnull("cut")
    continuation = when(starts_part, substr("content", lit(1), "cut")).otherwise(
        col("content")
    )
    continuations = assigned_blocks.where("starts_inside").groupBy(
        "path", (col("part") - starts_part.cast("int")).alias("part")
    )
    continuations = _stage_file_lookup(
        continuations.agg(concat_bytes_ordered(continuation, "block").alias("ending")),
        "ending",
    )
    content = concat(substr("content", col("cut") + 1), coalesce("ending", lit(b"")))
    parts = assigned_blocks.where(starts_part).join(
        continuations, ["path", "part"], "left"
    )
    return parts.select("path", "part", content.alias("content"))


def _number_pieces(parts: DataFrame) -> DataFrame:
    """Number the parts from the header onward as pieces, adding the header and preceding row count to each."""
    # The text source already stripped the file's BOM. Prepend a placeholder so that a second BOM is not stripped.
    bom = lit(BYTE_ORDER_MARK)
    records = split_into_records(
        concat(bom, "content"), is_valid_utf8(col("content").cast("string"))
    )
    record_counts = evaluate_once(parts, records=records).select(
        "path",
        "part",
        size("records").alias("count"),
        get("records", 0).cast("binary").alias("first"),
    )
    window = Window.partitionBy("path").orderBy("part")
    running_cols = {
        "header": first("first", ignorenulls=True).over(window),
        "seen": F.sum("count").over(window),
    }
    record_offset = col("seen") - col("count")
    metadata = (
        record_counts.withColumns(running_cols)
        .where(col("seen") > 0)
        .select(
            "path",
            "part",
            (row_number().over(window) - 1).alias("piece_no"),
            isnull(lead("part").over(window)).alias("is_last_piece"),
            greatest(record_offset - 1, lit(0)).alias("rows_before"),
            when(record_offset > 0, concat(bom, "header", lit(b"\r\n")))
            .otherwise(bom)
            .alias("lead_in"),
        )
    )
    pieces = parts.join(_stage_file_lookup(metadata, "lead_in"), ["path", "part"]).drop(
        "part"
    )
    return pieces.withColumn("file_hash", lit(None).cast("string"))
