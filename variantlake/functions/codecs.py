"""Base64 encoding and zstd compression for file transfers."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    base64,
    lit,
    octet_length,
    replace,
    startswith,
    unbase64,
    when,
)
from pyspark.sql.types import StringType

from variantlake.functions.text import ColumnOrName, column
from variantlake.session import limit_arrow_batch_size

ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
# Decompress the input in small chunks to bound the output size of each call.
_DECOMPRESS_CHUNK_BYTES = 2 << 10
_BATCH_BYTES = 32 << 20


def to_base64(content: ColumnOrName) -> Column:
    """Encode as standard base64 without line breaks."""
    return replace(base64(content), lit("\r\n"), lit(""))


def from_base64(text: ColumnOrName) -> Column:
    """Decode strict base64 (standard alphabet, padded, no whitespace); return null for any other input."""
    is_valid = (octet_length(text) % 4 == 0) & column(text).rlike(
        r"\A[A-Za-z0-9+/]*+={0,2}\z"
    )
    return when(is_valid, unbase64(text))


def is_zstd(content: ColumnOrName) -> Column:
    return startswith(content, lit(ZSTD_MAGIC))


def compress(chunks_df: DataFrame) -> DataFrame:
    """Compress each file's `content` into one zstd frame at its `zstd_level`.

    Adds `plain_hash`, the SHA-256 of the uncompressed bytes. A file's chunks must be contiguous and
    in order. They are streamed through the compressor, and only the file's last row is kept.
    """
    limit_arrow_batch_size(chunks_df.sparkSession)
    content_idx = chunks_df.columns.index("content")

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_compressor = cache(
            lambda level: zstandard.ZstdCompressor(
                min(level, zstandard.MAX_COMPRESSION_LEVEL)
            )
        )
        compressed_chunks = []
        for batch in batches:
            frames, hashes = [], []
            metadata_columns = (
                batch[name].to_pylist()
                for name in ("zstd_level", "piece_no", "is_last_piece")
            )
            for content, level, piece_no, is_last in zip(
                batch[content_idx], *metadata_columns
            ):
                data = content.as_buffer()
                if piece_no == 0:
                    frame = get_compressor(level).compressobj(
                        len(data) if is_last else -1
                    )
                    digest, compressed_chunks = hashlib.sha256(), []
                if piece_no != len(compressed_chunks):
                    raise ValueError("the pieces of a file are out of order")
                digest.update(data)
                compressed_chunks.append(frame.compress(data))
                if is_last:
                    frames.append(b"".join([*compressed_chunks, frame.flush()]))
                    hashes.append(digest.hexdigest())
            files = batch.filter(batch["is_last_piece"]).set_column(
                content_idx, "content", pa.array(frames, pa.binary())
            )
            yield files.append_column("plain_hash", pa.array(hashes, pa.string()))

    return chunks_df.mapInArrow(
        compress_batches, chunks_df.schema.toNullable().add("plain_hash", "string")
    )


def replace_batch_contents(
    batch: pa.RecordBatch, contents: Iterable[bytes | None]
) -> Iterator[pa.RecordBatch]:
    """Replace a batch's `content` column, splitting the batch by size because a few rows can total gigabytes."""
    content_idx = batch.schema.get_field_index("content")
    buffer = []
    buffered_bytes = 0
    for end, content in enumerate(contents, 1):
        buffer.append(content)
        buffered_bytes += len(content or b"")
        if buffered_bytes >= _BATCH_BYTES or end == len(batch):
            yield batch.slice(end - len(buffer), len(buffer)).set_column(
                content_idx, "content", pa.array(buffer, pa.binary())
            )
            buffer, buffered_bytes = [], 0


def decompress_stream(
    chunks: Iterable[bytes | memoryview], decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    """Incrementally decompress one or more zstd frames. Raises ZstdError on truncated, corrupt or non-zstd input."""
    frame = None
    for data in chunks:
        offset = 0
        while offset < len(data):
            if frame is None or frame.eof:
                frame = decompressor.decompressobj()
            input_slice = data[offset : offset + _DECOMPRESS_CHUNK_BYTES]
            yield frame.decompress(input_slice)
            offset += len(input_slice) - len(frame.unused_data)
    if frame is None or not frame.eof:
        raise zstandard.ZstdError("the last frame is cut off")


@arrow_udf(StringType())
def inflated_hash(payloads: pa.Array) -> pa.Array:
    """Return the SHA-256 of each decompressed payload, regardless of size, or null if decompression fails."""
    decompressor = zstandard.ZstdDecompressor()

    def hash_decompressed(data: bytes) -> str | None:
        digest = hashlib.sha256()
        try:
            for chunk in decompress_stream([data], decompressor):
                digest.update(chunk)
        except zstandard.ZstdError:
            return None
        return digest.hexdigest()

    return pa.array(
        [hash_decompressed(data or b"") for data in payloads.to_pylist()], pa.string()
    )
