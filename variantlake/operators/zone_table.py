"""The raw zone table and its key catalog, which serves listings and lookups without reading object contents."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, length, lit, octet_length

from variantlake.operators.frames import BROADCAST_BYTES, lookup_side
from variantlake.sources.outputs import ConcurrentWriteError, Outputs, Table, Version
from variantlake.sources.scratch import stage, stage_with_metrics
from variantlake.sources.tables import APPEND_TABLE_PATHS

_CATALOG_COLUMNS = ["object_key", "stored_at", "size_bytes"]
# Key sets up to this size (about 2,000 keys) are pushed down as a predicate that Parquet checks against its metadata.
_BLOOM_FILTER_BYTES = 256 << 10


def filter_by_keys(
    entries: DataFrame,
    keys: DataFrame,
    key_bytes: int,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return exactly the entries whose `object_key` is in `keys`. `key_bytes` is the measured size of the keys.

    Small key sets are pushed down to the scan, which uses Bloom filters to skip row groups.
    Larger sets are broadcast, and the entries are only shuffled above `broadcast_bytes`.
    """
    if key_bytes > broadcast_bytes:
        return entries.join(lookup_side(keys.distinct()), "object_key", "left_semi")
    if key_bytes > _BLOOM_FILTER_BYTES:
        return entries.join(broadcast(keys), "object_key", "left_semi")
    # A SQL string sends the whole IN list to the JVM in one call. Hex literals avoid escaping the keys.
    key_literals = {
        f"string(X'{hex_key}')"
        for hex_key, in keys.select(F.hex("object_key")).dropna().collect()
    }
    return entries.where(
        f"object_key IN ({', '.join(key_literals)})" if key_literals else "false"
    )


class _Catalog(Table):
    """Key catalog with a Bloom filter per row group, sorted by key so that prefix filters can prune row groups."""

    _WRITE_OPTIONS = Table._WRITE_OPTIONS | {
        "parquet.block.row.count.limit": 100_000,
        "parquet.enable.dictionary#object_key": "false",
        "parquet.bloom.filter.enabled#object_key": "true",
        "parquet.bloom.filter.expected.ndv#object_key": 100_000,
        # A row group is read if any key in a batch matches its filter, so the false positive rate must be very low.
        "parquet.bloom.filter.fpp#object_key": 1e-6,
    }

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange("object_key").sortWithinPartitions("object_key")


class ZoneTable(Table):
    """Raw zone table combining the initial objects, read in place, with those appended since.

    Payloads are written once: data directories are never compacted, and writers conflict only if they
    store the same key. Only the small catalog is compacted. Versions it doesn't cover yet are read from
    the zone, so results are exact even when the catalog is stale.
    """

    def __init__(self, out: Outputs, start: DataFrame):
        super().__init__(
            out.spark, out.path(APPEND_TABLE_PATHS["raw_objects"]), _with_size(start)
        )
        self.catalog = _Catalog(out.spark, out.path("warehouse/raw_catalog"))

    def append_after(self, version: int, df: DataFrame, label: str = "") -> DataFrame:
        return super().append_after(version, _with_size(df), label)

    def entries(self, version: int | None = None) -> DataFrame:
        """Return the `object_key`, `stored_at` and `size_bytes` of every object as of `version` (default: latest)."""
        catalog_versions = self.catalog.versions()
        version = len(self.versions()) if version is None else version
        entries = self._uncatalogued(
            _last_catalogued_version(catalog_versions), version
        )
        if catalog_versions:
            catalog_entries = self.catalog.read(version=len(catalog_versions)).where(
                col("version") <= version
            )
            entries = entries.unionByName(catalog_entries)
        return entries.drop("version")

    def probe(self, keys: DataFrame) -> DataFrame:
        """Look up each row's `object_key`, adding whether it exists (`taken`) and any `stored_at` and `size_bytes`."""
        keys, metrics = stage_with_metrics(
            keys, size=F.sum(octet_length("object_key") + 32)
        )
        matched_entries = stage(
            filter_by_keys(
                self.entries(), keys.select("object_key"), metrics["size"] or 0
            )
        )
        key_exists = isnotnull("size_bytes").alias("taken")
        return keys.join(matched_entries, "object_key", "left").select(
            *keys.columns, key_exists, *_CATALOG_COLUMNS[1:]
        )

    def update_catalog(self) -> None:
        """Append missing entries to the catalog. The first call reads the initial objects to compute their sizes."""
        catalog_versions = self.catalog.versions()
        version = len(self.versions())
        if _last_catalogued_version(catalog_versions) < version:
            new_entries = self.catalog._laid_out(
                stage(
                    self._uncatalogued(
                        _last_catalogued_version(catalog_versions), version
                    )
                )
            )
            with suppress(ConcurrentWriteError):
                self.catalog.append_after(
                    len(catalog_versions), new_entries, f"through-{version}"
                )

    def compact(self) -> None:
        self.catalog.compact()

    def _uncatalogued(self, after_version: int, version: int) -> DataFrame:
        """Return the entries added after `after_version`, with their `version`. Initial objects have version 0."""
        entries = (self.start if after_version < 0 else self.start.limit(0)).select(
            *_CATALOG_COLUMNS, lit(0).alias("version")
        )
        for commit in self.versions()[max(after_version, 0) : version]:
            entries = entries.union(
                self.added_by(commit).select(*_CATALOG_COLUMNS, lit(commit.number))
            )
        return entries

    def _conflicts(self, df: DataFrame, newer_versions: list[Version]) -> bool:
        return (
            not df.select("object_key")
            .join(self.added_by(*newer_versions), "object_key", "left_semi")
            .isEmpty()
        )

    def _merge_small_folders(self) -> None:
        """Skip compaction, which would rewrite the payloads."""


def _with_size(objects: DataFrame) -> DataFrame:
    return objects.withColumn("size_bytes", length("content").cast("bigint"))


def _last_catalogued_version(catalog_versions: list[Version]) -> int:
    """Return the latest zone version covered by these catalog versions, or -1 if there is none."""
    return max(
        (
            int(commit.label.removeprefix("through-"))
            for commit in catalog_versions
            if commit.label
        ),
        default=-1,
    )
