"""Nearest-neighbor search over inverted lists, scanning dimensions in blocks and pruning candidates early.

After a random rotation, the first d of D dimensions account for about d/D of any squared distance. A candidate
whose partial distance is well above that fraction of the query's current k-th best distance is very unlikely
to be in the top k, and is pruned. This is the test of Gao and Long, "High-Dimensional Approximate Nearest
Neighbor Search: with Reliable and Efficient Distance Comparison Operations" (2023).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from variantlake.llm.batches import get_list_sizes, mark_run_starts
from variantlake.llm.vectors import (
    MAX_CELLS_PER_BATCH,
    iter_row_slices,
    to_scaled_matrix,
    normalize_rows,
)

_PAGE_ROWS = 512
# Dense matrix multiplication is cheaper than gathering pairs while more than 1 / _DENSE_SPEEDUP of them remain.
_DENSE_SPEEDUP = 16
# Upper bound on the rounding error of a squared distance. Candidates this close to the k-th may tie with it.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Scan:
    """Settings for the pruning test that runs after every `block_dims` dimensions.

    A larger `caution` prunes later and gives fewer false negatives. With the defaults, a candidate at exactly
    the k-th distance is missed about 0.1% of the time.
    """

    block_dims: int = 16
    caution: float = 2.1

    def limits(self, n_dims: int) -> np.ndarray:
        """Return the pruning threshold after each block, as a fraction of the k-th squared distance."""
        scanned_dims = np.append(
            np.arange(self.block_dims, n_dims, self.block_dims), n_dims
        )
        # The margin reaches zero once all dimensions are scanned, so the last test is exact.
        margin = self.caution * np.sqrt((1 - scanned_dims / n_dims) / scanned_dims)
        return np.minimum(scanned_dims / n_dims * (1 + margin) ** 2, 1)

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Normalize and rotate the vectors, then split them into one contiguous array per block of dimensions."""
        rotated = rotate(normalize_rows(vectors))
        splits = range(self.block_dims, vectors.shape[1], self.block_dims)
        return [np.ascontiguousarray(block) for block in np.hsplit(rotated, splits)]


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Apply a fixed pseudo-random orthogonal transform.

    Sign flips and Hartley transforms work for any number of dimensions and need no rotation matrix.
    """
    for signs in np.random.default_rng(0).choice([-1.0, 1.0], (3, vectors.shape[1])):
        spectrum = np.fft.fft(vectors * signs, norm="ortho")
        vectors = spectrum.real - spectrum.imag
    return vectors


def filter_candidate_pairs(
    query_blocks: Iterator[np.ndarray],
    page_blocks: Iterator[np.ndarray],
    radii: np.ndarray,
    limits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, page row indices and squared distances of pairs that pass every pruning test."""
    blocks = zip(
        query_blocks,
        page_blocks,
        (limit * radii + _ROUNDING_TOLERANCE for limit in limits),
    )
    distances, is_candidate = 0.0, True
    for query_block, page_block, bounds in blocks:
        distances = distances - 2 * query_block @ page_block.T
        distances += np.square(query_block).sum(axis=1)[:, None]
        distances += np.square(page_block).sum(axis=1)
        is_candidate = is_candidate & (distances <= bounds[:, None])
        if np.count_nonzero(is_candidate) * _DENSE_SPEEDUP <= is_candidate.size:
            break
    (query_idx, row_idx), distances = np.nonzero(is_candidate), distances[is_candidate]
    for query_block, page_block, bounds in blocks:
        distances += np.square(query_block[query_idx] - page_block[row_idx]).sum(axis=1)
        is_candidate = distances <= bounds[query_idx]
        query_idx = query_idx[is_candidate]
        row_idx = row_idx[is_candidate]
        distances = distances[is_candidate]
        if not len(query_idx):
            break
    return query_idx, row_idx, distances


def _top_k_per_group(
    group_ids: np.ndarray, k: int, *sort_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of the first `k` items in each group, ordered by `sort_keys`."""
    order = np.lexsort([*reversed(sort_keys), group_ids])
    positions = np.arange(len(order))
    ranks = positions - np.maximum.accumulate(
        np.where(mark_run_starts(group_ids[order]), positions, 0)
    )
    return order[ranks < k], ranks[ranks < k]


class IndexSegment:
    """Indexed vectors (vec_id, list, vector) of equal length, sorted by inverted list and stored in column blocks."""

    def __init__(self, rows: pa.RecordBatch, k: int, scan: Scan):
        ids = rows["vec_id"].to_numpy()
        lists = rows["list"].to_numpy()
        vectors = to_scaled_matrix(rows["vector"])
        # Ties go to the lower id and a query excludes only itself, so k + 1 copies of a duplicated vector are enough.
        _, group_ids = np.unique(
            vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
        )
        _, distinct_idx = np.unique(
            np.column_stack([group_ids, ids]), axis=0, return_index=True
        )
        retained_idx = distinct_idx[
            _top_k_per_group(group_ids[distinct_idx], k + 1, ids[distinct_idx])[0]
        ]
        retained_idx = retained_idx[
            np.lexsort([ids[retained_idx], lists[retained_idx]])
        ]
        self.k, self.scan = k, scan
        self.ids = ids[retained_idx]
        self.lists = lists[retained_idx]
        self.vectors = vectors[retained_idx]
        chunks = map(
            scan.column_blocks, iter_row_slices(self.vectors, 4 * vectors.shape[1])
        )
        self.blocks = [np.vstack(block) for block in zip(*chunks)]
        self.limits = scan.limits(vectors.shape[1])

    def search(
        self, probes: pa.RecordBatch, skip_own: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield this segment's top k matches (query_id, vec_id, score) for each query.

        Each row of `probes` holds a query (vec_id, vector) and the `lists` to probe.
        """
        for chunk in iter_row_slices(probes, max(_PAGE_ROWS, self.vectors.shape[1])):
            ids = chunk["vec_id"].to_numpy()
            queries = to_scaled_matrix(chunk["vector"])
            query_idx, row_idx = self._candidates(
                queries, chunk["lists"], ids if skip_own else None
            )
            scores = _compute_pair_cosines(queries, self.vectors, query_idx, row_idx)
            top_k, _ = _top_k_per_group(query_idx, self.k, -scores, self.ids[row_idx])
            yield pa.record_batch(
                {
                    "query_id": ids[query_idx[top_k]],
                    "vec_id": self.ids[row_idx[top_k]],
                    "score": scores[top_k],
                }
            )

    def _pages(self, probed_lists: pa.ListArray) -> Iterator[tuple[np.ndarray, slice]]:
        """For each page of each probed list, yield the indices of the queries that probe it and its row slice."""
        lists = probed_lists.flatten().to_numpy()
        order = np.argsort(lists, kind="stable")
        lists = lists[order]
        query_idx = np.repeat(
            np.arange(len(probed_lists)), get_list_sizes(probed_lists)
        )[order]
        for run_start, run_end in pairwise(
            [*np.flatnonzero(mark_run_starts(lists)), len(lists)]
        ):
            start, stop = self.lists.searchsorted(
                [lists[run_start], lists[run_start] + 1]
            )
            for page_start in range(start, stop, _PAGE_ROWS):
                yield query_idx[run_start:run_end], slice(
                    page_start, min(page_start + _PAGE_ROWS, stop)
                )

    def _candidates(
        self,
        queries: np.ndarray,
        probed_lists: pa.ListArray,
        excluded_ids: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of each query's k nearest neighbors, including ties with the k-th."""
        blocks = self.scan.column_blocks(queries)
        best_distances = np.full((len(queries), 2 * self.k), np.inf)
        radii, buffer, n_buffered = (
            best_distances[:, self.k - 1],
            [(np.empty(0, np.int64),) * 2 + (np.empty(0),)],
            0,
        )

        def filter_by_radius() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            query_idx, row_idx, distances = map(np.concatenate, zip(*buffer))
            in_radius = np.flatnonzero(
                distances <= radii[query_idx] + _ROUNDING_TOLERANCE
            )
            return query_idx[in_radius], row_idx[in_radius], distances[in_radius]

        for page_queries, page in self._pages(probed_lists):
            block_iters = (block[page_queries] for block in blocks), (
                block[page] for block in self.blocks
            )
            query_idx, row_idx, distances = filter_candidate_pairs(
                *block_iters, radii[page_queries], self.limits
            )
            query_idx, row_idx = page_queries[query_idx], page.start + row_idx
            if excluded_ids is not None:
                query_idx, row_idx, distances = (
                    values[excluded_ids[query_idx] != self.ids[row_idx]]
                    for values in (query_idx, row_idx, distances)
                )
            nearest, ranks = _top_k_per_group(query_idx, self.k, distances)
            best_distances[page_queries, self.k :] = np.inf
            best_distances[query_idx[nearest], self.k + ranks] = distances[nearest]
            best_distances[page_queries] = np.sort(best_distances[page_queries], axis=1)
            in_radius = distances <= radii[query_idx] + _ROUNDING_TOLERANCE
            buffer.append(
                (query_idx[in_radius], row_idx[in_radius], distances[in_radius])
            )
            # Scalar multiples of a vector all tie. Keep only the top k by exact score to bound the buffer size.
            if (n_buffered := n_buffered + in_radius.sum()) > MAX_CELLS_PER_BATCH:
                query_idx, row_idx, distances = filter_by_radius()
                top_k, _ = _top_k_per_group(
                    query_idx,
                    self.k,
                    -_compute_pair_cosines(queries, self.vectors, query_idx, row_idx),
                    self.ids[row_idx],
                )
                buffer, n_buffered = [
                    (query_idx[top_k], row_idx[top_k], distances[top_k])
                ], 0
        return filter_by_radius()[:2]


def _compute_pair_cosines(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each indexed pair.

    Pairs are scored individually because a matrix product may round equal vectors differently and break ties.
    """
    scores = np.empty(len(left_idx))
    for chunk in iter_row_slices(np.arange(len(left_idx)), left.shape[1]):
        x = left[left_idx[chunk]]
        y = right[right_idx[chunk]]
        scores[chunk] = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
    return scores
