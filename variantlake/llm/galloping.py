"""Vectorized intersection of pairs of sorted arrays using galloping search. Cost scales with each pair's shorter array."""

import numpy as np

from variantlake.llm.batches import concat_ranges

# Each cursor processes this many ids of a short array. The cursors of all pairs advance in lockstep.
_IDS_PER_CURSOR = 32


def galloping_search(
    ids: np.ndarray, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """For each target, return the first position in [start, end) with an id >= the target, or end if there is none.

    The stride doubles until it overshoots, and the last interval is then binary searched.
    """
    low = starts.copy()
    high = starts.copy()
    active = np.flatnonzero(starts < ends)
    stride = 1
    while len(active := active[ids[high[active]] < targets[active]]):
        low[active] = high[active] + 1
        high[active] = np.minimum(high[active] + stride, ends[active])
        active = active[high[active] < ends[active]]
        stride = 2 * stride
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = ids[middle] < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        active = active[low[active] < high[active]]
    return low


def intersect(
    ids: np.ndarray, offsets: np.ndarray, short: np.ndarray, long: np.ndarray
) -> np.ndarray:
    """Intersect each pair of ascending arrays `short[i]` and `long[i]`, stored in `ids` and delimited by `offsets`.

    Returns three rows, with a column per common id: the pair index i, and the id's position in `ids` for the
    short array and for the long array.
    """
    n_cursors = -(-np.diff(offsets)[short] // _IDS_PER_CURSOR)
    pair_idx = np.repeat(np.arange(len(short)), n_cursors)
    short_pos = offsets[short][pair_idx] + _IDS_PER_CURSOR * concat_ranges(
        np.zeros_like(n_cursors), n_cursors
    )
    long_pos = offsets[long][pair_idx]
    short_ends = offsets[short + 1]
    long_ends = offsets[long + 1]
    matches = []
    for _ in range(_IDS_PER_CURSOR):
        targets = ids[short_pos]
        ends = long_ends[pair_idx]
        long_pos = galloping_search(ids, targets, long_pos, ends)
        is_match = (long_pos < ends) & (ids.take(long_pos, mode="clip") == targets)
        matches.append([pair_idx[is_match], short_pos[is_match], long_pos[is_match]])
        short_pos = short_pos + 1
        long_pos = long_pos + is_match
        is_active = (long_pos < ends) & (short_pos < short_ends[pair_idx])
        pair_idx = pair_idx[is_active]
        short_pos = short_pos[is_active]
        long_pos = long_pos[is_active]
    return np.hstack(matches)
