"""A learned index that maps ranks to exact, ascending offsets using just over one byte per entry."""

from typing import NamedTuple

import numpy as np

from variantlake.llm.batches import sizes_to_offsets, concat_ranges

# Slopes are fixed-point so that fitting and lookups round identically on every machine.
_FRACTION_BITS = 16
_MAX_SEGMENT_LENGTH = 1024


class RankIndex(NamedTuple):
    """A piecewise linear model: a start rank, intercept and slope per segment, plus a residual per rank."""

    firsts: np.ndarray
    intercepts: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, max_error: int = 127) -> "RankIndex":
        """Fit a line through each segment's endpoints, bisecting segments until all residuals are within `max_error`."""
        residuals = np.empty(len(offsets), np.min_scalar_type(-max_error - 1))
        starts = np.arange(0, len(offsets), _MAX_SEGMENT_LENGTH)
        sizes = np.minimum(_MAX_SEGMENT_LENGTH, len(offsets) - starts)
        fitted_segments = [np.empty((3, 0), np.int64)]
        while len(starts):
            intercepts = offsets[starts]
            ranks = concat_ranges(starts, sizes)
            slopes = (
                (offsets[starts + sizes - 1] - intercepts) << _FRACTION_BITS
            ) // np.maximum(sizes - 1, 1)
            segments = np.stack([starts, intercepts, slopes])
            errors = offsets[ranks] - _predict_linear(
                ranks, *np.repeat(segments, sizes, axis=1)
            )
            residuals[ranks] = errors
            within_bound = (
                np.maximum.reduceat(np.abs(errors), sizes_to_offsets(sizes)[:-1])
                <= max_error
            )
            fitted_segments.append(segments[:, within_bound])
            starts, sizes, half_sizes = (
                starts[~within_bound],
                sizes[~within_bound],
                sizes[~within_bound] // 2,
            )
            starts = np.concatenate([starts, starts + half_sizes])
            sizes = np.concatenate([half_sizes, sizes - half_sizes])
        segments = np.hstack(fitted_segments)
        return cls(*segments[:, np.argsort(segments[0])], residuals)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Estimate offsets from the linear model alone, accurate to within the error bound."""
        segment_idx = self.firsts.searchsorted(ranks, "right") - 1
        return _predict_linear(
            ranks,
            self.firsts[segment_idx],
            self.intercepts[segment_idx],
            self.slopes[segment_idx],
        )

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact offsets for the given ranks."""
        return self.predict(ranks) + self.residuals[ranks]


def _predict_linear(
    ranks: np.ndarray,
    start_ranks: np.ndarray,
    intercepts: np.ndarray,
    slopes: np.ndarray,
) -> np.ndarray:
    return intercepts + ((ranks - start_ranks) * slopes >> _FRACTION_BITS)
