"""Crash-safe output tables: every write goes to a new Parquet folder, and committed data is never deleted.

A folder is committed once its writer has claimed the next version number for it. This makes writes
atomic, keeps every earlier version readable, and allows concurrent writers.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from variantlake.session import run_concurrently
from variantlake.sources.filesystem import (
    claim,
    list_claim_markers,
    remove_folder,
    write_parquet,
)
from variantlake.sources.scratch import new_scratch_path

_VERSION_PATTERN = re.compile(
    r"v(\d+)\.((append|replace|compact)(\d*)\.[0-9a-f]{12}\.?([\w-]*))"
)
# Number of live folders in one tier that are compacted into a single folder in the next tier.
_COMPACTION_FANOUT = 16


class ConcurrentWriteError(Exception):
    """Another writer has changed the table since it was read."""


class Version(NamedTuple):
    """A committed write. Its folder covers all versions from `first` to `number`, inclusive."""

    number: int
    first: int
    mode: str
    label: str
    path: str


def _get_live_versions(versions: list[Version]) -> list[Version]:
    """Return the versions that have not been superseded by a later replace or compaction."""
    live_versions = []
    for version in versions:
        while live_versions and live_versions[-1].number >= version.first:
            live_versions.pop()
        live_versions.append(version)
    return live_versions


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(struct_type.toNullable()).alias("row"))
        .select("row.*")
    )


class Table:
    """A versioned Parquet table.

    A write may have a label, such as the name of a micro-batch. A second write with the same label
    is a no-op, which makes retries idempotent.

    `start` holds the table's initial rows, before its first write. They are read in place,
    so initialising from a large existing table copies no data.
    """

    _WRITE_OPTIONS = {"compression": "zstd"}

    def __init__(self, spark: SparkSession, path: str, start: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.start = start
        self._schema = None if start is None else start.schema
        self._known: list[Version] = []

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first. Results are cached, so later calls only fetch newer ones."""
        known_versions = self._known or self._claimed("*")
        while known_versions and (
            newer_versions := self._claimed(len(known_versions) + 1)
        ):
            known_versions = known_versions + newer_versions
        self._known = known_versions
        return known_versions

    def _claimed(self, version_glob: int | str) -> list[Version]:
        versions = []
        for marker in list_claim_markers(
            self.spark, f"{self.path}/_versions/{version_glob}"
        ):
            number, folder, mode, first, label = _VERSION_PATTERN.fullmatch(
                marker
            ).groups()
            first = 1 if mode == "replace" else int(first or number)
            versions.append(
                Version(int(number), first, mode, label, f"{self.path}/{folder}")
            )
        versions.sort()
        # During concurrent writes, a listing can include a version but miss its predecessor, so stop at the first gap.
        return [
            version
            for index, version in enumerate(versions)
            if version.number == versions[0].number + index
        ]

    def current_folders(self) -> list[str]:
        """Return the Parquet folders that hold the current rows, for use by external readers."""
        return [version.path for version in _get_live_versions(self.versions())]

    def number_before(self, label: str | None) -> int:
        """Return the number of versions before the write with `label`, or the total if there is no such write."""
        return len(
            list(takewhile(lambda commit: commit.label != label, self.versions()))
        )

    def read(
        self, *, version: int | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the current rows, or time travel to `version` or to just before the write labelled `before`."""
        visible_versions = list(
            takewhile(lambda commit: commit.label != before, self.versions())
        )[:version]
        if not visible_versions and self.start is None:
            raise FileNotFoundError(f"nothing was written to {self.path}")
        if not visible_versions:
            return self.start
        rows = self.added_by(*_get_live_versions(visible_versions))
        include_initial_rows = self.start is not None and all(
            commit.mode != "replace" for commit in visible_versions
        )
        return self.start.unionByName(rows) if include_initial_rows else rows

    def added_by(self, *versions: Version) -> DataFrame:
        """Return the rows written by the given versions."""
        return self._load([version.path for version in versions])

    def labelled(self, label: str) -> DataFrame:
        """Return the rows written with the given label."""
        return self.added_by(self.versions()[self.number_before(label)])

    def replace(
        self, rows: DataFrame, label: str = "", partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table, optionally partitioning by a column, and return the written rows."""
        return self._write(rows, "replace", label, partition_by=partition_by)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append to the table and return the written rows."""
        return self._write(rows, "append", label)

    def append_derived(
        self, derive_fn: Callable[[DataFrame], DataFrame | None], label: str = ""
    ) -> DataFrame | None:
        """Append the rows, if any, that `derive_fn` computes from the table. Recompute them on a write conflict."""
        while True:
            read_version = self.number_before(label or None)
            rows = derive_fn(self.read(version=read_version))
            with suppress(ConcurrentWriteError):
                return (
                    None
                    if rows is None
                    else self.append_after(read_version, rows, label)
                )

    def append_after(self, version: int, rows: DataFrame, label: str = "") -> DataFrame:
        """Append rows derived from `version`. Raises ConcurrentWriteError if `_conflicts` detects a write conflict."""
        return self._write(rows, "append", label, version)

    def _conflicts(self, rows: DataFrame, newer_versions: list[Version]) -> bool:
        """Return whether `rows` must be recomputed because `newer_versions` were committed first."""
        return True

    def append_unseen(
        self, rows: DataFrame, key: Sequence[str], label: str = ""
    ) -> DataFrame:
        """Append and return only the rows whose key is not already in the table."""
        if self.start is None:
            self.start = empty_frame(self.spark, rows.schema)
        return self.append_derived(
            lambda existing_df: rows.join(
                existing_df.select(*key), list(key), "left_anti"
            ).select(*rows.columns),
            label,
        )

    def compact(self) -> None:
        """Compact all live folders into appropriately sized files without changing the data."""
        self._merge(_get_live_versions(self.versions()))

    def _merge(self, versions: list[Version]) -> None:
        if versions:
            rows = self._laid_out(self.added_by(*versions))
            with suppress(ConcurrentWriteError):
                self._commit(
                    rows, f"compact{versions[0].first}", "", versions[-1].number
                )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Repartition rows to set the output file layout for compaction."""
        return rows.hint("rebalance")

    def _merge_small_folders(self) -> None:
        """Run tiered compaction so the live folder count grows logarithmically with the number of writes."""
        recent_versions = _get_live_versions(self.versions())[-_COMPACTION_FANOUT:]
        spans = [version.number - version.first + 1 for version in recent_versions]
        if len(recent_versions) == _COMPACTION_FANOUT and 2 * max(
            spans
        ) < _COMPACTION_FANOUT * min(spans):
            self._merge(recent_versions)
            self._merge_small_folders()

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        label: str,
        after: int | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-': {label!r}"
            )
        self._schema = self._schema or rows.schema
        existing_paths = [
            version.path
            for version in self.versions()
            if label and version.label == label
        ]
        path = (
            existing_paths[0]
            if existing_paths
            else self._commit(rows, mode, label, after, partition_by)
        )
        if mode == "append" and len(self._known) >= _COMPACTION_FANOUT - 1:
            self._merge_small_folders()
        return self._load([path])

    def _commit(
        self,
        rows: DataFrame,
        mode: str,
        label: str,
        after: int | None,
        partition_by: str | None = None,
    ) -> str:
        """Write a folder and commit it as the next available version, unless a version newer than `after` conflicts."""
        name = f"{mode}.{uuid.uuid4().hex[:12]}" + (f".{label}" if label else "")
        write_parquet(rows, f"{self.path}/{name}", self._WRITE_OPTIONS, partition_by)
        next_version = 1 + (len(self._known) if after is None else after)
        while not claim(
            self.spark,
            f"{self.path}/_versions/{next_version}",
            f"v{next_version}.{name}",
        ):
            if not (newer_versions := self.versions()[next_version - 1 :]):
                raise OSError(f"could not commit version {next_version} of {self.path}")
            if after is not None and self._conflicts(
                self._load([f"{self.path}/{name}"]), newer_versions
            ):
                remove_folder(self.spark, f"{self.path}/{name}")
                raise ConcurrentWriteError(self.path)
            next_version = newer_versions[-1].number + 1
        return f"{self.path}/{name}"

    def _load(self, paths: list[str]) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*paths)


class Outputs:
    """A job's output folder. Defaults to a new folder under the cluster's shared scratch root."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "out")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, start: DataFrame | StructType | str | None = None
    ) -> Table:
        """Open the named table. `start` is either its initial rows or the schema of an initially empty table."""
        if isinstance(start, (StructType, str)):
            start = empty_frame(self.spark, start)
        return Table(self.spark, self.path(name), start)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently and return the rows written to each."""
        return run_concurrently(
            self.spark,
            *(partial(self.table(name).replace, rows) for name, rows in tables.items()),
        )
