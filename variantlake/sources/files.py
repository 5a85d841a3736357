"""Read and write individual files at `<folder>/<key>`, for consumers that need files rather than a table.

Spark's writers can't set file names, and its readers skip empty files and names that begin with
a dot or an underscore, so tasks perform the file I/O directly. DataFrames have the columns
`object_key` and `content`.
"""

import hashlib
import os
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, batched, repeat

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    regexp_replace,
    substr,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from variantlake.functions.codecs import replace_batch_contents
from variantlake.session import limit_arrow_batch_size
from variantlake.sources.filesystem import concatenate, qualify_path
from variantlake.sources.scratch import stage, stage_with_metrics

# Keys come from input data. A key that is not a valid path, or would allow path traversal, is
# hex-encoded and stored under this subfolder.
_ESCAPED_FOLDER = "%escaped"
_MAX_NAME_BYTES = 255
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "stored_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)
_COPY_RESULT_SCHEMA = pa.schema(
    {
        "source_key": pa.string(),
        "dest_key": pa.string(),
        "size_bytes": pa.int64(),
        "content_hash": pa.string(),
        "is_equal": pa.bool_(),
    }
)


def write_files(files: DataFrame, folder: str, overwrite: bool = False) -> DataFrame:
    """Eagerly write each row's binary `content` to its `object_key`. Each file is written atomically.

    Existing files are kept unless `overwrite` is set. Rows with the same key must have the same content. If
    the DataFrame has `piece_no` and `is_last_piece`, a file may be split across consecutive rows. Returns
    the input rows without the `content` column.
    """
    limit_arrow_batch_size(files.sparkSession)
    uri = qualify_path(files.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _AtomicFileWriter(*locate(uri), overwrite)
        for batch in batches:
            is_chunked = "piece_no" in batch.schema.names
            piece_numbers = batch["piece_no"].to_pylist() if is_chunked else repeat(0)
            is_last_flags = (
                batch["is_last_piece"].to_pylist() if is_chunked else repeat(True)
            )
            for key, content, piece_no, is_last in zip(
                batch["object_key"], batch["content"], piece_numbers, is_last_flags
            ):
                writer.add(key.as_py(), piece_no, content.as_buffer())
                # A killed task's input can end without an error, so only commit a file after its last piece.
                if is_last:
                    writer.finish()
            yield batch.drop_columns("content")

    return stage(files.mapInArrow(write_batches, files.drop("content").schema))


def read_files(keys: DataFrame, folder: str) -> DataFrame:
    """Add a `content` column with the bytes of the file at each `object_key`, or null if the file is missing."""
    uri = qualify_path(keys.sparkSession, folder)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = locate(uri)
        for batch in batches:
            yield from replace_batch_contents(
                batch,
                (
                    _read_object(system, root, key)
                    for key in batch["object_key"].to_pylist()
                ),
            )

    placeholder_df = keys.withColumn("content", lit(None).cast("binary"))
    return placeholder_df.mapInArrow(read_batches, placeholder_df.schema)


def copy_files(
    keys: DataFrame, source: str, target: str, read_back: bool = True
) -> DataFrame:
    """Eagerly copy each `source_key` in `source` to its `dest_key` in `target`. Each file is copied atomically.

    Copies within a file system use its native copy operation. Across file systems, a task streams the file
    without loading it fully into memory. Existing files are kept. Returns both keys, the destination's
    `size_bytes` and `content_hash` (null if it is missing), and `is_equal`, which is true if it matches the
    source. If `read_back` is false, no hash is computed and only sizes are compared.
    """
    uris = [qualify_path(keys.sparkSession, folder) for folder in (source, target)]

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (system, root), writer = locate(uris[0]), _AtomicFileWriter(
            *locate(uris[1]), overwrite=False
        )

        def copy_file(source_key: str, dest_key: str) -> tuple:
            source_path = _find(system, root, source_key)
            dest_path = _find(writer.system, writer.root, dest_key)
            if source_path and not dest_path:
                dest_path = writer.copy(dest_key, system, source_path)
            dest_stats = (
                _get_size_and_hash(writer.system, dest_path, read_back)
                if dest_path
                else (None, None)
            )
            return (
                source_key,
                dest_key,
                *dest_stats,
                bool(source_path)
                and dest_stats == _get_size_and_hash(system, source_path, read_back),
            )

        for batch in filter(len, batches):
            rows = map(copy_file, *(column.to_pylist() for column in batch.columns))
            yield pa.record_batch(list(zip(*rows)), schema=_COPY_RESULT_SCHEMA)

    return stage(
        keys.select("source_key", "dest_key").mapInArrow(
            copy_batches, from_arrow_schema(_COPY_RESULT_SCHEMA)
        )
    )


def hash_files(listed: DataFrame, folder: str) -> DataFrame:
    """Add each file's SHA-256 as `file_hash` to the output of `list_files`. Tasks stream files of any size.

    Fails if a file's size has changed since it was listed, as the hash would not match the listed content.
    """
    uri = qualify_path(listed.sparkSession, folder)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = locate(uri)

        def hash_file(key: str, expected_size: int) -> str:
            path = _find(system, root, key)
            size, digest = (
                _get_size_and_hash(system, path, with_hash=True)
                if path
                else (None, None)
            )
            if size != expected_size:
                raise OSError(f"{key} has changed since it was listed")
            return digest

        for batch in batches:
            hashes = map(
                hash_file,
                batch["object_key"].to_pylist(),
                batch["size_bytes"].to_pylist(),
            )
            yield batch.append_column("file_hash", pa.array(hashes, pa.string()))

    return listed.mapInArrow(
        hash_batches, listed.schema.toNullable().add("file_hash", "string")
    )


def _get_size_and_hash(
    system: fs.FileSystem, path: str, with_hash: bool
) -> tuple[int, str | None]:
    """Return a file's size and SHA-256. The hash is None unless `with_hash` is set."""
    size = system.get_file_info(path).size
    if not with_hash:
        return size, None
    digest = hashlib.sha256()
    with system.open_input_stream(path, compression=None) as file:
        while chunk := file.read(min(size, 8 << 20)):
            digest.update(chunk)
    return size, digest.hexdigest()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files as `object_key`, `stored_at` and `size_bytes`. Tasks scan one folder level per pass.

    A mounted file system needs a stat call per file, so each listing task only streams the names and the
    stat calls are distributed across all tasks. Other stores include size and modification time in the listing.
    """
    uri = qualify_path(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    system, root = locate(uri)
    is_mounted = system.type_name == "local"
    folders_df = spark.range(1).select(lit(root).alias("path"))
    n_pending = 1
    entries_df = None
    while n_pending:
        level_df = _scan_paths(
            folders_df.repartition(min(n_pending, parallelism)),
            uri,
            _list_local_folder if is_mounted else _list_folder,
        )
        level_df, counts = stage_with_metrics(
            level_df, folders=count_if(~col("is_file"))
        )
        entries_df = level_df if entries_df is None else entries_df.union(level_df)
        folders_df = level_df.where(~col("is_file")).select("path")
        n_pending = counts["folders"]
    if is_mounted:
        entries_df = stage(
            _scan_paths(
                entries_df.where("is_file").repartition(parallelism, "path"),
                uri,
                _stat_path,
            )
        )

    relative_path = substr("path", lit(len(root) + 2))
    decoded_key = unhex(
        regexp_replace(relative_path, rf"^{_ESCAPED_FOLDER}|/|\.object$", "")
    ).cast("string")
    return entries_df.where(
        col("is_file") & ~relative_path.rlike(r"^\.[0-9a-f]{32}\.partial$")
    ).select(
        when(relative_path.startswith(f"{_ESCAPED_FOLDER}/"), decoded_key)
        .otherwise(relative_path)
        .alias("object_key"),
        "stored_at",
        col("size").alias("size_bytes"),
    )


def _scan_paths(
    paths: DataFrame, uri: str, scan_fn: Callable[[fs.FileSystem, str], Iterator[tuple]]
) -> DataFrame:
    """Apply `scan_fn` to each `path` and return the resulting file system entries."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = locate(uri)
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in scan_fn(system, path)
        )
        for rows in batched(entries, 8192):
            yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_SCHEMA)

    return paths.mapInArrow(scan_batches, from_arrow_schema(_ENTRY_SCHEMA))


def _list_local_folder(_: fs.FileSystem, folder: str) -> Iterator[tuple]:
    with os.scandir(folder) as entries:
        yield from ((entry.path, not entry.is_dir(), None, None) for entry in entries)


def _list_folder(system: fs.FileSystem, folder: str) -> Iterator[tuple]:
    return map(_to_entry, system.get_file_info(fs.FileSelector(folder)))


def _stat_path(system: fs.FileSystem, path: str) -> Iterator[tuple]:
    yield _to_entry(system.get_file_info(path))


def _to_entry(info: fs.FileInfo) -> tuple:
    return info.path, info.is_file, info.mtime, info.size


def write_text_file(header: Sequence[str], lines: DataFrame, path: str) -> None:
    """Overwrite `path` with the header lines followed by the rows of a single-column DataFrame, in any order.

    Spark writes the rows as part files, which are then concatenated. HDFS does this natively. On a mounted
    file system, each task copies one part to its byte offset. Arrow only supports sequential writes to
    object stores, so there a single task streams all parts.
    """
    spark = lines.sparkSession
    uri = qualify_path(lines.sparkSession, path)
    parts_uri = f"{uri}.{uuid.uuid4().hex}"
    lines.write.text(parts_uri, compression="none", lineSep="\n")
    (system, parts_path), (_, target) = locate(parts_uri), locate(uri)
    try:
        _write_lines(system, f"{parts_path}/header.txt", header)
        entries = system.get_file_info(fs.FileSelector(parts_path))
        parts = sorted(
            (info for info in entries if info.extension == "txt"),
            key=lambda info: info.base_name,
        )
        if not concatenate(
            spark, parts_uri, [part.base_name for part in parts if part.size], "whole"
        ):
            if system.type_name == "local":
                _concat_parts_parallel(spark, parts, f"{parts_path}/whole")
            else:
                _concat_parts_sequential(
                    spark, system, [part.path for part in parts], f"{parts_path}/whole"
                )
        system.move(f"{parts_path}/whole", target)
    finally:
        system.delete_dir(parts_path)


def _write_lines(system: fs.FileSystem, path: str, lines: Sequence[str]) -> None:
    with system.open_output_stream(path, compression=None) as file:
        file.write("".join(f"{line}\n" for line in lines).encode())


def _concat_parts_parallel(
    spark: SparkSession, parts: list[fs.FileInfo], target: str
) -> None:
    """Concatenate part files into a new file using one task per part. Task retries are idempotent."""
    paths = [part.path for part in parts]
    offsets = list(accumulate((part.size for part in parts), initial=0))
    with open(target, "xb") as target_file:
        target_file.truncate(offsets[-1])

    def copy_part(index: int) -> None:
        with open(paths[index], "rb") as part_file, open(target, "r+b") as target_file:
            target_file.seek(offsets[index])
            shutil.copyfileobj(part_file, target_file, 1 << 20)

    _run_tasks(spark, len(paths), copy_part)


def _concat_parts_sequential(
    spark: SparkSession, system: fs.FileSystem, paths: list[str], target: str
) -> None:
    def copy_parts(_: int) -> None:
        with system.open_output_stream(target, compression=None) as target_file:
            for path in paths:
                with system.open_input_stream(path, compression=None) as part_file:
                    shutil.copyfileobj(part_file, target_file, 8 << 20)

    _run_tasks(spark, 1, copy_parts)


def _run_tasks(spark: SparkSession, count: int, action: Callable[[int], None]) -> None:
    def run_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_index in batch["id"].to_pylist():
                action(task_index)
            yield batch

    tasks_df = spark.range(count, numPartitions=count)
    tasks_df.mapInArrow(run_action, tasks_df.schema).write.format("noop").mode(
        "append"
    ).save()


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def _candidate_paths(root: str, key: str) -> list[str]:
    """Return a key's possible paths in lookup order: the literal path, if safe, then the hex-encoded path."""
    hex_key = key.encode().hex()
    hex_segments = [
        hex_key[offset : offset + 200] for offset in range(0, len(hex_key), 200)
    ]
    escaped_path = f"{root}/{_ESCAPED_FOLDER}/{'/'.join(hex_segments)}.object"
    segments = key.split("/")
    is_safe = segments[0] != _ESCAPED_FOLDER and all(
        segment not in ("", ".", "..")
        and "\0" not in segment
        and len(segment.encode()) <= _MAX_NAME_BYTES
        for segment in segments
    )
    return [f"{root}/{key}", escaped_path] if is_safe else [escaped_path]


def _has_path_conflict(system: fs.FileSystem, path: str) -> bool:
    """Return whether `path` is an existing folder or any of its parents is a file."""
    parents = [path[:index] for index, char in enumerate(path) if char == "/" and index]
    path_info, *parent_infos = system.get_file_info([path, *parents])
    return path_info.type == fs.FileType.Directory or any(
        info.is_file for info in parent_infos
    )


class _AtomicFileWriter:
    """Writes files one at a time through a temporary path, so readers never see a partial file."""

    def __init__(self, system: fs.FileSystem, root: str, overwrite: bool):
        self.system = system
        self.root = root
        self.overwrite = overwrite
        self.temporary = f"{root}/.{uuid.uuid4().hex}.partial"
        self.stream = None
        self.places = []
        self.next_piece = None
        system.create_dir(root)

    def add(self, key: str, piece_no: int, data: pa.Buffer) -> None:
        if piece_no == 0:
            self.places = _candidate_paths(self.root, key)
            if self.overwrite or not any(
                info.is_file for info in self.system.get_file_info(self.places)
            ):
                self.stream = self.system.open_output_stream(
                    self.temporary, compression=None
                )
        elif (key, piece_no) != self.next_piece:
            raise ValueError("the pieces of a file are out of order")
        self.next_piece = key, piece_no + 1
        if self.stream is not None:
            self.stream.write(data)

    def finish(self) -> None:
        """Close the current file, if any, and move it to its first candidate path without a conflict."""
        if self.stream is None:
            return
        self.stream.close()
        self.stream = None
        self._publish()

    def copy(self, key: str, system: fs.FileSystem, path: str) -> str:
        """Copy a file from any file system to `key` and return the destination path."""
        self.places = _candidate_paths(self.root, key)
        fs.copy_files(
            path,
            self.temporary,
            source_filesystem=system,
            destination_filesystem=self.system,
        )
        return self._publish()

    def _publish(self) -> str:
        for path in self.places:
            try:
                self.system.create_dir(os.path.dirname(path))
                self.system.move(self.temporary, path)
                return path
            except OSError:
                if path == self.places[-1] or not _has_path_conflict(self.system, path):
                    raise


def _find(system: fs.FileSystem, root: str, key: str) -> str | None:
    return next(
        (
            path
            for path in _candidate_paths(root, key)
            if system.get_file_info(path).is_file
        ),
        None,
    )


def _read_object(system: fs.FileSystem, root: str, key: str) -> bytes | None:
    if path := _find(system, root, key):
        with system.open_input_file(path) as file:
            return file.read()
    return None
