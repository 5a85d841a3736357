"""Web archives with a two-level capture index.

An archive folder contains the WARC and index files in `files/`, and the `index_parts` table. The index
has one line `<url key> <page id> <file> <offset> <length>` per record. The lines are sorted and split into
gzip blocks, and a sparse directory stores the first line and byte range of each block. A lookup
searches the directory, reads and searches one block, then reads the record's byte range. The directory
is split into parts, so a task loads only the ones it needs.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from variantlake.llm.batches import sanitize_text
from variantlake.llm.shard_files import FileStore
from variantlake.llm.warc_format import (
    Page,
    Record,
    capture_key,
    gunzip,
    gzip_member,
    read_record,
    url_key,
    write_record,
)
from variantlake.operators.frames import repartition_by_key
from variantlake.operators.lookups import Lookup
from variantlake.sources.filesystem import write_parquet
from variantlake.sources.scratch import stage

_INDEX_PARTS_SCHEMA = pa.schema({"first_line": pa.string(), "directory": pa.string()})
_BLOCK_LOOKUPS_SCHEMA = pa.schema({"block": pa.string(), "prefix": pa.string()})
_CAPTURES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
# Sorts after every character that can appear in an index line.
_MAX_ASCII_CHAR = "\x7f"
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """File and index sizing settings. Payloads under `min_revisit_bytes` are never deduplicated."""

    min_revisit_bytes: int = 100
    file_bytes: int = 64 << 20
    gzip_level: int = 1
    lines_per_block: int = 512
    blocks_per_part: int = 2048


def write_archive(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record per page (page_id, url, html) to a new archive, and build its index.

    Among pages with identical payloads, the one with the smallest id is the response and the others are
    revisits of it. A null html becomes an empty payload and a null url an empty target URI. Payloads are
    never truncated, and duplicate rows produce duplicate records. A page with a null id can be a revisit,
    but never the original of one. Other columns are ignored, and empty input gives an empty archive.
    """
    files = FileStore(pages.sparkSession, f"{folder}/files")
    timestamp = (date or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def iter_gzip_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for page_id, url, payload, original_id, original_url in _iter_rows(batches):
            page = Page(page_id, url)
            original = (
                None
                if original_id in (None, page_id)
                else Page(original_id, original_url)
            )
            record = write_record(
                page, timestamp, payload, hashlib.sha256(payload).hexdigest(), original
            )
            yield capture_key(page), gzip_member(record, layout.gzip_level)

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _batch_by_bytes(iter_gzip_members(batches), layout.file_bytes):
            keys, members = zip(*records)
            yield pa.record_batch(
                {
                    "line": [
                        *map(
                            str.__add__,
                            keys,
                            _write_gzip_members(files, members, ".warc.gz"),
                        )
                    ]
                }
            )

    def write_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = batched(
            (line for line, in _iter_rows(batches)), layout.lines_per_block
        )
        for part in batched(
            ((lines[0], _compress_lines(lines)) for lines in blocks),
            layout.blocks_per_part,
        ):
            first_lines, members = zip(*part)
            directory = map(
                "\t".join,
                zip(first_lines, _write_gzip_members(files, members, ".cdx.gz")),
            )
            yield _to_record_batch(
                [(first_lines[0], files.put(_compress_lines(directory), ".idx.gz"))],
                _INDEX_PARTS_SCHEMA,
            )

    lines = stage(
        _with_originals(pages, layout.min_revisit_bytes).mapInArrow(
            write_records, "line string"
        )
    )
    sorted_lines = lines.repartitionByRange("line").sortWithinPartitions("line")
    index_parts = sorted_lines.mapInArrow(
        write_index, from_arrow_schema(_INDEX_PARTS_SCHEMA)
    )
    write_parquet(index_parts, f"{folder}/index_parts", {})


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the original page of each duplicate payload. Only digests are grouped, and a prefilter skips unique payloads."""
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
    )
    pages = pages.withColumn("digest", sha2("payload", 256))
    first_page = F.min(when(isnotnull("page_id"), struct("page_id", "url")))
    by_digest = pages.where(F.length("payload") >= min_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        first_page.alias("original"), count("*").alias("copies")
    ).where(col("copies") > 1)
    duplicates = Lookup.of(
        duplicates.dropna(), ["digest"], row_bytes=octet_length("original.url") + 128
    )
    original_cols = col("original.page_id").alias("original_id"), col(
        "original.url"
    ).alias("original_url")
    return duplicates.join(pages, "left").select(
        "page_id", "url", "payload", *original_cols
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=schema)


def _batch_by_bytes(rows: Iterable[tuple], target_bytes: int) -> Iterator[list[tuple]]:
    """Yield batches of about `target_bytes`, estimating each row's size from its last field."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[-1]) + 256
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _write_gzip_members(
    files: FileStore, members: tuple[bytes, ...], suffix: str
) -> list[str]:
    """Write gzip members as one file, and return the address of each: `<file> <offset> <length>`."""
    name = files.put(b"".join(members), suffix)
    sizes = [len(member) for member in members]
    return [
        f"{name} {offset} {size}"
        for offset, size in zip(accumulate(sizes, initial=0), sizes)
    ]


def _compress_lines(lines: Iterable[str]) -> bytes:
    return gzip_member("".join(f"{line}\n" for line in lines).encode(), 6)


class _ArchiveReader:
    """A per-task archive reader with LRU caches for directories, index blocks and original payloads."""

    def __init__(
        self, files: FileStore, first_lines: list[str], directories: list[str]
    ):
        self.files = files
        self.first_lines = first_lines
        self.directories = directories
        self.directory, self.block, self.original = map(
            lru_cache(8), (self._directory, self._block, self._original)
        )

    def blocks(self, prefix: str) -> Iterator[str]:
        """Yield the addresses of the index blocks that may contain lines starting with `prefix`."""
        for name in self.directories[_find_prefix_range(self.first_lines, prefix)]:
            first_lines, addresses = self.directory(name)
            yield from addresses[_find_prefix_range(first_lines, prefix)]

    def records(self, block_address: str, prefix: str) -> Iterator[Record]:
        lines = self.block(block_address)
        for line in lines[
            bisect_left(lines, prefix) : bisect_left(lines, prefix + _MAX_ASCII_CHAR)
        ]:
            yield read_record(self._member(line.split(" ", 2)[2]))

    def capture(self, record: Record) -> tuple:
        record_type = record.fields["WARC-Type"]
        digest = record.fields["WARC-Payload-Digest"]
        original = record.page("WARC-Refers-To-") if record_type == "revisit" else None
        payload = self.original(original, digest) if original else record.payload
        if digest != f"sha256:{hashlib.sha256(payload).hexdigest()}":
            raise ValueError(
                f"the payload of {record.fields['WARC-Record-ID']} doesn't match its digest"
            )
        return (
            *record.page(),
            record_type,
            original and original.page_id,
            digest.removeprefix("sha256:"),
            payload,
        )

    def _member(self, address: str) -> bytes:
        name, offset, length = address.split(" ")
        return gunzip(self.files.get(name, int(offset), int(length)))

    def _directory(self, name: str) -> list[tuple[str, ...]]:
        return list(
            zip(
                *(
                    line.split("\t")
                    for line in gunzip(self.files.get(name)).decode().splitlines()
                )
            )
        )

    def _block(self, address: str) -> list[str]:
        return self._member(address).decode().splitlines()

    def _original(self, page: Page, digest: str) -> bytes:
        key = capture_key(page)
        for record in (
            record for block in self.blocks(key) for record in self.records(block, key)
        ):
            if (record.fields["WARC-Type"], record.fields["WARC-Payload-Digest"]) == (
                "response",
                digest,
            ):
                return record.payload
        raise ValueError(f"the archive lacks the response of page {page.page_id}")


def _find_prefix_range(first_lines: list[str] | tuple[str, ...], prefix: str) -> slice:
    """Binary search the first lines of sorted blocks or parts, and return the slice that may contain `prefix` matches."""
    return slice(
        max(bisect_left(first_lines, prefix) - 1, 0),
        bisect_left(first_lines, prefix + _MAX_ASCII_CHAR),
    )


class Archive:
    """Lookups on an existing archive. Each returns one row per matching record for every distinct request.

    Rows have page_id, url (with spaces and non-ASCII escaped), record_type, `refers_to`, payload_digest
    and `payload`. A revisit resolves to its response's payload, and every payload is verified against its digest.
    """

    def __init__(self, spark: SparkSession, folder: str):
        index_parts = (
            spark.read.schema(from_arrow_schema(_INDEX_PARTS_SCHEMA))
            .parquet(f"{folder}/index_parts")
            .toArrow()
        )
        self._parts = spark.sparkContext.broadcast(
            list(index_parts.sort_by("first_line").to_pydict().values())
        )
        self._files = FileStore(spark, f"{folder}/files")

    def captures_of_pages(self, pages: DataFrame) -> DataFrame:
        """Return the records that match the given pages on both page_id and url."""
        return self._find(
            pages.select("page_id", sanitize_text("url")),
            lambda *page: capture_key(Page(*page)),
        )

    def captures_of_urls(self, urls: DataFrame) -> DataFrame:
        """Return all records for each `url`, ignoring its scheme and fragment."""
        return self._find(
            urls.select(sanitize_text("url")), lambda url: f"{url_key(url)} "
        )

    def captures_under(self, prefixes: DataFrame) -> DataFrame:
        """Return all records whose URL key starts with a `prefix`, such as `org,example,` for a site's subdomains."""
        return self._find(prefixes.select("prefix").dropna(), str)

    def _find(self, requests: DataFrame, prefix_fn: Callable[..., str]) -> DataFrame:
        files, index_parts = self._files, self._parts

        def search_directory(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reader = _ArchiveReader(files, *index_parts.value)
            prefixes = (prefix_fn(*request) for request in _iter_rows(batches))
            for lookups in batched(
                (
                    (block, prefix)
                    for prefix in prefixes
                    for block in reader.blocks(prefix)
                ),
                8192,
            ):
                yield _to_record_batch(dict.fromkeys(lookups), _BLOCK_LOOKUPS_SCHEMA)

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = _ArchiveReader(files, *index_parts.value)
            captures = (
                reader.capture(record)
                for lookup in _iter_rows(batches)
                for record in reader.records(*lookup)
            )
            return (
                _to_record_batch(rows, _CAPTURES_SCHEMA)
                for rows in _batch_by_bytes(captures, _BATCH_BYTES)
            )

        # Repartition by block, so even a request that matches much of the archive is spread across tasks.
        lookups = repartition_by_key(
            requests.mapInArrow(
                search_directory, from_arrow_schema(_BLOCK_LOOKUPS_SCHEMA)
            ),
            "block",
        ).distinct()
        return lookups.sortWithinPartitions("block").mapInArrow(
            read_ranges, from_arrow_schema(_CAPTURES_SCHEMA)
        )
