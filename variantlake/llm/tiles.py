"""Tiled self-joins that compare blocks of rows within tasks to avoid shuffling candidate pairs.

Identical items are first deduplicated into one *row*, which has a unique `row` number, the minimum
`id` of its items and their count in `copies`. Each row belongs to a `group`, and large groups are split
into blocks. A *tile* compares two blocks, or a block with itself. It aggregates the resulting links into
a count and a local component root per row, so its output is no larger than its input.

A group with a negative id is a *clique*: its rows are already known to be linked, so they are only
compared with other groups. This keeps the cost linear for very large groups of near-duplicates.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from variantlake.llm.batches import (
    get_list_sizes,
    map_groups,
    sizes_to_offsets,
    concat_ranges,
    spans,
)
from variantlake.operators.frames import lookup_side, stage_lookup
from variantlake.operators.graphs import components
from variantlake.sources.scratch import stage

Pairs = tuple[np.ndarray, np.ndarray]

_MAX_CELLS_PER_BATCH = 1 << 20
# Dense matrix multiplication processes about this many cells in the time of one scatter-add.
_DENSE_SPEEDUP = 256


class Incidence(NamedTuple):
    """A sparse incidence matrix in coordinate (COO) format. Weights default to 1."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, sets: pa.ListArray, weights: pa.ListArray | None = None) -> "Incidence":
        rows = np.repeat(np.arange(len(sets)), get_list_sizes(sets))
        columns = sets.flatten().to_numpy()
        return cls(
            len(sets),
            rows,
            columns,
            np.ones_like(rows) if weights is None else weights.flatten().to_numpy(),
        )

    def where(self, mask: np.ndarray) -> "Incidence":
        return Incidence(
            self.height, self.rows[mask], self.columns[mask], self.weights[mask]
        )

    def panel(self, start: int, width: int, dtype: type) -> np.ndarray:
        """Return `width` consecutive columns from `start` as a dense matrix."""
        entries = self.where((self.columns >= start) & (self.columns < start + width))
        dense = np.zeros((self.height, width), dtype)
        dense[entries.rows, entries.columns - start] = entries.weights
        return dense


def overlap_counts(left: Incidence, right: Incidence) -> np.ndarray:
    """Compute `left @ right.T`: for each pair of rows, the sum of the `left` weights of their shared columns.

    Sparse columns scatter-add their weight to the cell of each row pair. Columns that would update a
    significant fraction of the cells are multiplied in dense panels instead.
    """
    unique_columns, inverse = np.unique(
        np.concatenate([left.columns, right.columns]), return_inverse=True
    )
    left, right = (
        side._replace(columns=columns)
        for side, columns in zip((left, right), np.split(inverse, [len(left.rows)]))
    )
    left_nnz, right_nnz = (
        np.bincount(side.columns, minlength=len(unique_columns))
        for side in (left, right)
    )
    counts = np.zeros((left.height, right.height), np.int64)
    is_dense = left_nnz * right_nnz * _DENSE_SPEEDUP > counts.size

    sparse = left.where(~is_dense[left.columns])
    postings = right.rows[np.argsort(right.columns)]
    starts = sizes_to_offsets(right_nnz)[sparse.columns]
    sizes = right_nnz[sparse.columns]
    for batch in (slice(*span) for span in spans(sizes, _MAX_CELLS_PER_BATCH)):
        cells = (
            np.repeat(sparse.rows[batch] * right.height, sizes[batch])
            + postings[concat_ranges(starts[batch], sizes[batch])]
        )
        np.add.at(counts.ravel(), cells, np.repeat(sparse.weights[batch], sizes[batch]))

    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    left, right = (
        side._replace(columns=dense_idx[side.columns]) for side in (left, right)
    )
    n_dense = int(is_dense.sum())
    max_width = max(1, _MAX_CELLS_PER_BATCH // max(counts.shape))
    # float32 represents integers exactly up to 2^24.
    dtype = np.float32 if left.weights.sum() <= 1 << 24 else np.float64
    for start in range(0, n_dense, max_width):
        width = min(max_width, n_dense - start)
        counts += (
            left.panel(start, width, dtype) @ right.panel(start, width, dtype).T
        ).astype(np.int64)
    return counts


def needs_comparison() -> Column:
    """Return a predicate for whether a row in `group` must be compared with the group `other`."""
    return (col("group") != col("other")) | (col("group") >= 0)


def link_cliques(rows: DataFrame) -> DataFrame:
    """Return the links within cliques, using the same output schema as `link_tiles`."""
    members = rows.where(col("group") < 0).select("row", "id", "copies", "group")
    cliques = members.groupBy("group").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    link_count = col("total") - col("copies")
    return members.join(lookup_side(cliques), "group").select(
        "row", "id", "root", link_count.alias("links")
    )


def _replicate_to_tiles(
    visits: DataFrame, groups: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Replicate each row of `visits` to every tile that pairs its block with a block of the `other` group."""
    large_groups = stage_lookup(groups.where(col("blocks") > 1), row_bytes=48)
    other_groups = large_groups.withColumnsRenamed(
        {"group": "other", "blocks": "other_blocks"}
    )
    joined_df = visits.join(large_groups, [*within, "group"], "left").join(
        other_groups, [*within, "other"], "left"
    )
    joined_df = joined_df.fillna(1, ["blocks", "other_blocks"])
    replicated_df = joined_df.withColumn(
        "block", explode(sequence(lit(0), col("other_blocks") - 1))
    )
    own_key = xxhash64("group", pmod(xxhash64("row"), "blocks"))
    other_key = xxhash64("other", "block")
    tile_columns = {
        "low": least(own_key, other_key),
        "high": greatest(own_key, other_key),
        "is_high": own_key > other_key,
    }
    return replicated_df.withColumns(tile_columns).drop(
        "group", "other", "block", "blocks", "other_blocks"
    )


def link_tiles(
    visits: DataFrame,
    groups: DataFrame,
    find_links: Callable[[pa.RecordBatch, pa.RecordBatch], Pairs],
    within: Sequence[str] = (),
) -> DataFrame:
    """Eagerly process all tiles. `find_links` returns the indices of the linked row pairs in two blocks.

    `visits` pairs each row with every `other` group that may contain a match. Two matching rows must each
    list the other's group. `groups` holds the number of `blocks` per group. `within` names optional integer
    columns that scope the group ids. Returns row, id, root and links for each linked row of each tile.
    """

    def process_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        is_high = tile["is_high"].to_numpy(zero_copy_only=False)
        if tile["low"][0] == tile["high"][0]:
            src, dst = find_links(tile, tile)
            src, dst = src[src < dst], dst[src < dst]
        elif is_high.all() or not is_high.any():
            src = dst = np.empty(0, np.int64)
        else:
            src, dst = find_links(tile.filter(~is_high), tile.filter(is_high))
            src = np.flatnonzero(~is_high)[src]
            dst = np.flatnonzero(is_high)[dst]
        rows, ids, copies = (tile[name].to_numpy() for name in ("row", "id", "copies"))
        link_counts = (
            np.bincount(src, copies[dst], len(ids))
            + np.bincount(dst, copies[src], len(ids))
        ).astype(np.int64)
        columns = {
            "row": rows,
            "id": ids,
            "root": ids[_find_component_roots(len(ids), src, dst)],
            "links": link_counts,
        }
        return pa.record_batch(
            {name: values[link_counts > 0] for name, values in columns.items()}
        )

    tile_rows = _replicate_to_tiles(visits, groups, within)
    return stage(
        map_groups(
            tile_rows,
            [*within, "low", "high"],
            process_tile,
            "row long, id long, root long, links long",
        )
    )


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def with_components(
    items: DataFrame, rows: DataFrame, linked_rows: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` to items, given the output of `link_tiles`.

    Each item has its own `item_id` and the `fingerprint` of its row, which is null if the item can't be linked.
    """
    edges = linked_rows.select(
        lit(0).alias("scope"), col("id").alias("a"), col("root").alias("b")
    )
    roots = components(edges).select(col("node").alias("id"), "root")
    degrees = linked_rows.groupBy("row").agg(F.sum("links").alias("links"))
    component_lookup = (
        rows.join(degrees, "row", "left")
        .where(isnotnull("links") | (col("copies") > 1))
        .join(roots, "id", "left")
        .select(
            "fingerprint",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("root", "id").alias("component_id"),
        )
    )
    return items.join(lookup_side(component_lookup), "fingerprint", "left").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "item_id"),
        }
    )
