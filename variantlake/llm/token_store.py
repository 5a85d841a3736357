"""Store a corpus as token ids in shard files that can be read, counted and searched without a separate index.

A store directory contains the shard files in `files/` and a `shards` table that records each shard's
offset in the token stream. Each shard is a single zstd frame of little-endian 64-bit words:

    header: magic number, document count, token count, bit plane count
    document ids, then their validity flags, then per-document token counts
    bit planes of the tokens' wavelet matrix
"""

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from variantlake.llm.batches import (
    make_list_array,
    get_list_sizes,
    sizes_to_offsets,
    pack_token_ids,
    spans,
    sanitize_text,
)
from variantlake.llm.shard_files import FileStore
from variantlake.llm.wavelet import BitPlane, WaveletMatrix
from variantlake.llm.word_encoder import WordEncoder
from variantlake.operators.frames import repartition_by_key
from variantlake.session import shuffle_cleanup
from variantlake.sources.filesystem import write_parquet
from variantlake.sources.scratch import stage

_MAGIC = int.from_bytes(b"WAVETOK1", "little")
_SLICE_BYTES = 8 << 20


class Shard(NamedTuple):
    doc_ids: pa.Array
    sizes: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        header = [_MAGIC, len(self.sizes), len(self.tokens), len(self.tokens.planes)]
        columns = [
            header,
            self.doc_ids.fill_null(0),
            self.doc_ids.is_valid(),
            self.sizes,
        ]
        buffers = [
            *(np.array(column, "<i8") for column in columns),
            *(plane.words for plane in self.tokens.planes),
        ]
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join(buffers)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        words = np.frombuffer(zstandard.decompress(content), "<i8")
        magic, n_docs, n_tokens, n_planes = words[:4].tolist()
        if magic != _MAGIC:
            raise ValueError("this is not a token shard")
        (doc_ids, has_id, sizes), planes = (
            words[4 : 4 + 3 * n_docs].reshape(3, -1),
            words[4 + 3 * n_docs :],
        )
        planes = [
            BitPlane(plane, n_tokens)
            for plane in planes.view("<u8").reshape(n_planes, -1)
        ]
        return cls(pa.array(doc_ids, mask=has_id == 0), sizes, WaveletMatrix(planes))


def write_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    store_dir: str,
    eos_id: int,
    shard_tokens: int = 1 << 20,
) -> None:
    """Tokenize documents (doc_id, text), append `eos_id` to each, and write them to a new store in id order.

    Each shard holds about `shard_tokens` tokens, but documents are never split, regardless of length. Null
    or empty text encodes to just `eos_id`. Every row is written: null ids sort first, and rows with the
    same id are ordered by text hash. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    file_store = FileStore(spark, f"{store_dir}/files")
    # Workers cache broadcast values across tasks, so an encoder stored here is reused along with its cache.
    worker_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = WordEncoder(
                worker_state.value["definition"]
            )
        row = {"part": TaskContext.get().partitionId(), "offset": 0, "n_tokens": 0}
        for shard in _iter_shards(
            batches, worker_state.value["encoder"], eos_id, shard_tokens
        ):
            row |= {
                "offset": row["offset"] + row["n_tokens"],
                "n_tokens": len(shard.tokens),
            }
            yield pa.RecordBatch.from_pylist(
                [row | {"file": file_store.put(shard.to_bytes(), ".tokens.zst")}]
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = "doc_id", xxhash64("text")
    with shuffle_cleanup(spark):
        sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards = stage(
            sorted_df.mapInArrow(
                write_partition, "part long, offset long, n_tokens long, file string"
            )
        )
    partitions = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partitions = partitions.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("base"),
    )
    manifest = shards.join(partitions, "part").select(
        "file", (col("base") + col("offset")).alias("start"), "n_tokens"
    )
    write_parquet(manifest, f"{store_dir}/shards", {})


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: WordEncoder,
    eos_id: int,
    shard_tokens: int,
) -> Iterator[Shard]:
    def build_shard(rows: pa.RecordBatch) -> Shard:
        sizes = get_list_sizes(rows["ids"])
        tokens = np.insert(rows["ids"].flatten().to_numpy(), np.cumsum(sizes), eos_id)
        return Shard(rows["doc_id"], sizes + 1, WaveletMatrix.of(tokens))

    pending = []
    for batch in batches:
        for start, stop in spans(
            pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
        ):
            encoded = {
                "doc_id": batch["doc_id"][start:stop],
                "ids": encoder.encode(batch["text"][start:stop]),
            }
            rows = pa.concat_batches([*pending, pa.record_batch(encoded)])
            *full_batches, remainder = (
                rows[lo:hi]
                for lo, hi in spans(get_list_sizes(rows["ids"]) + 1, shard_tokens)
            )
            yield from map(build_shard, full_batches)
            pending = [remainder]
    yield from map(build_shard, pending)


class TokenStore:
    """Reader for a store created by `write_tokens`. Positions are zero-based token offsets across the whole corpus."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.shards = spark.read.schema(
            "file string, start long, n_tokens long"
        ).parquet(f"{store_dir}/shards")
        self._files = FileStore(spark, f"{store_dir}/files")

    def documents(self, packed: bool = False) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `token_ids` (an array, or little-endian uint32 bytes if `packed`)."""

        def read_documents(shard: Shard, shard_start: int) -> dict:
            offsets = sizes_to_offsets(shard.sizes)
            token_ids = make_list_array(offsets, shard.tokens.values().astype(np.int32))
            metadata = {
                "doc_id": shard.doc_ids,
                "start": shard_start + offsets[:-1],
                "n_tokens": shard.sizes,
            }
            return metadata | {
                "token_ids": pack_token_ids(token_ids) if packed else token_ids
            }

        schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        return self._scan(self.shards, read_documents, schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return `position` and `token_id` for positions in [start, stop). Only overlapping shards are read."""

        def read_tokens(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start, shard_start), min(stop, shard_start + len(shard.tokens))
            )
            return {
                "position": positions,
                "token_id": shard.tokens.access(positions - shard_start),
            }

        overlapping_shards = self.shards.where(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        return self._scan(
            overlapping_shards, read_tokens, "position long, token_id long"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return `token_id` and `count` for each given id, using two rank queries per bit plane and shard."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard, _: int) -> dict:
            return {
                "token_id": unique_ids,
                "count": np.fromiter(
                    map(shard.tokens.count, unique_ids.tolist()), np.int64
                ),
            }

        shard_counts = self._scan(
            self.shards, count_tokens, "token_id long, count long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the `position` and `doc_id` of every occurrence of `token_id`."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            positions = shard.tokens.locate(token_id)
            doc_idx = np.cumsum(shard.sizes).searchsorted(positions, "right")
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_idx),
            }

        return self._scan(self.shards, find_occurrences, "position long, doc_id long")

    def _scan(
        self, shards: DataFrame, read_shard: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        file_store = self._files

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                yield pa.record_batch(
                    read_shard(
                        Shard.from_bytes(file_store.get(row["file"])), row["start"]
                    )
                )

        return repartition_by_key(shards, "start").mapInArrow(scan_partition, schema)
