"""Mutational signature extraction and clustering of tumor substitution spectra."""

import warnings
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType

from variantlake.functions import variants as V
from variantlake.functions.text import index_of
from variantlake.operators.cohort import count_by_channel
from variantlake.operators.lake import variant_rows
from variantlake.sources.outputs import empty_frame
from variantlake.sources.scratch import stage

SHARE_COLUMNS = [change.lower().replace(">", "_to_") for change in V.SUBSTITUTION_TYPES]

_NUM_CHANNELS = len(V.CHANNELS)
# Pseudocount that keeps every channel's weight positive in every signature, so no expected count is zero.
_EPSILON = 1e-9
_EXPOSURE_STEPS = 40
# Binning the proportions of the six substitution types into fifths gives fewer than 500 combinations.
_POOLING_BINS = 5


def fit_signatures(
    calls: DataFrame,
    n_signatures: int = 4,
    min_variants: int = 20,
    max_passes: int = 30,
    tolerance: float = 0.002,
) -> DataFrame:
    """Factorise per-sample channel counts into exposures and signatures by maximising Poisson likelihood.

    Uses non-negative matrix factorisation with the multiplicative updates of Lee and Seung (2001).
    Given the signatures, each sample's exposures can be fitted independently, so tasks fit their own
    samples and return only a small aggregate per pass. Initialising from pooled spectra speeds up convergence.
    """
    channel_count = struct(
        index_of(lit(V.CHANNELS), col("channel")).alias("channel"), "variant_count"
    )
    spectra = stage(
        count_by_channel(calls)
        .groupBy("sample_id")
        .agg(
            collect_list(channel_count).alias("counts"),
            F.sum("variant_count").alias("total"),
        )
        .where(col("total") >= min_variants)
    )
    pooled = _sum_by_key(spectra, _pool_spectra)
    if not len(pooled):
        return empty_frame(
            calls.sparkSession, "kind string, signature int, item string, weight double"
        )

    signatures, previous_loss = _initialise_signatures(pooled, n_signatures), np.inf
    for _ in range(max_passes):
        signatures, loss = _update_signatures(spectra, signatures)
        if previous_loss - loss <= tolerance * loss:
            break
        previous_loss = loss
    else:
        warnings.warn(
            f"the signatures were still improving after {max_passes} passes",
            stacklevel=2,
        )

    @arrow_udf(ArrayType(DoubleType()))
    def fit_exposures_udf(counts: pa.Array) -> pa.Array:
        return pa.array(
            _fit_exposures(_to_dense_matrix(counts), signatures).tolist(),
            pa.list_(pa.float64()),
        )

    signature_id = (col("at") + 1).alias("signature")
    exposures = spectra.select(
        "sample_id", posexplode(fit_exposures_udf("counts")).alias("at", "weight")
    )
    weights = pa.table({"item": V.CHANNELS, "weights": signatures.T.tolist()})
    weights = calls.sparkSession.createDataFrame(weights).select(
        "item", posexplode("weights").alias("at", "weight")
    )
    return weights.select(
        lit("signature").alias("kind"), signature_id, "item", "weight"
    ).union(exposures.select(lit("exposure"), signature_id, "sample_id", "weight"))


def _to_dense_matrix(counts: pa.Array) -> np.ndarray:
    """Convert a batch of sparse spectra to a dense matrix with one row per sample."""
    entries = counts.flatten()
    matrix = np.zeros((len(counts), _NUM_CHANNELS))
    row_indices = np.repeat(np.arange(len(counts)), counts.value_lengths())
    matrix[row_indices, entries.field("channel").to_numpy()] = entries.field(
        "variant_count"
    ).to_numpy()
    return matrix


def _sum_by_key(
    spectra: DataFrame, batch_fn: Callable[[np.ndarray], dict[int, np.ndarray]]
) -> np.ndarray:
    """Apply `batch_fn` to each batch and sum its vectors by key. Collects one row per key, sorted by key."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, vector in batch_fn(_to_dense_matrix(batch["counts"])).items():
                yield pa.record_batch({"key": [key], "vector": [vector]})

    partials = spectra.select("counts").mapInArrow(
        summarise_batches, "key bigint, vector array<double>"
    )
    sums = sorted(
        partials.select("key", posexplode("vector"))
        .groupBy("key", "pos")
        .sum("col")
        .collect()
    )
    return np.array(
        [[total for _, _, total in group] for _, group in groupby(sums, itemgetter(0))]
    )


def _pool_spectra(counts: np.ndarray) -> dict[int, np.ndarray]:
    """Sum the spectra whose proportions of the six substitution types fall into the same bins."""
    type_counts = counts.reshape(len(counts), len(V.SUBSTITUTION_TYPES), -1).sum(axis=2)
    bins = (
        _POOLING_BINS * type_counts // type_counts.sum(axis=1, keepdims=True)
    ).astype(int)
    pool_keys = bins @ (_POOLING_BINS + 1) ** np.arange(len(V.SUBSTITUTION_TYPES))
    return {
        int(key): counts[pool_keys == key].sum(axis=0) for key in np.unique(pool_keys)
    }


def _fit_exposures(
    counts: np.ndarray,
    signatures: np.ndarray,
    initial: np.ndarray | None = None,
    steps: int = _EXPOSURE_STEPS,
) -> np.ndarray:
    """Fit exposures to fixed signatures. After every step, each sample's exposures sum to its total count."""
    exposures = np.ones((len(counts), len(signatures))) if initial is None else initial
    for _ in range(steps):
        exposures = exposures * ((counts / (exposures @ signatures)) @ signatures.T)
    return exposures


def _attribute_mutations(
    counts: np.ndarray, exposures: np.ndarray, signatures: np.ndarray
) -> np.ndarray:
    """Return the number of mutations attributed to each signature in each channel."""
    return signatures * (exposures.T @ (counts / (exposures @ signatures)))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return (matrix + _EPSILON) / (matrix + _EPSILON).sum(axis=1, keepdims=True)


def _poisson_loss(counts: np.ndarray, expected: np.ndarray) -> float:
    nonzero = counts > 0
    return (
        (counts[nonzero] * np.log(counts[nonzero] / expected[nonzero])).sum()
        - counts.sum()
        + expected.sum()
    )


def _initialise_signatures(
    pooled: np.ndarray, n_signatures: int, n_init: int = 4, steps: int = 150
) -> np.ndarray:
    """Fit the pooled spectra from `n_init` seeded random initialisations and return the lowest-loss signatures."""
    fits = []
    for seed in range(n_init):
        signatures = np.random.default_rng(seed).dirichlet(
            np.ones(_NUM_CHANNELS), n_signatures
        )
        exposures = None
        for _ in range(steps):
            exposures = _fit_exposures(pooled, signatures, exposures, steps=1)
            signatures = _normalise_rows(
                _attribute_mutations(pooled, exposures, signatures)
            )
        fits.append((_poisson_loss(pooled, exposures @ signatures), signatures))
    return min(fits, key=itemgetter(0))[1]


def _update_signatures(
    spectra: DataFrame, signatures: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one pass over all samples and return the updated signatures and the loss before the update."""

    def fit_batch(counts: np.ndarray) -> dict[int, np.ndarray]:
        exposures = _fit_exposures(counts, signatures)
        return {
            0: np.append(
                _attribute_mutations(counts, exposures, signatures),
                _poisson_loss(counts, exposures @ signatures),
            )
        }

    (sums,) = _sum_by_key(spectra, fit_batch)
    return _normalise_rows(sums[:-1].reshape(signatures.shape)), sums[-1]


def compute_substitution_profiles(
    calls: DataFrame, min_substitutions: int = 20
) -> DataFrame:
    """Return each sample's distinct substitution count and `profile`, the proportions of the six substitution types."""
    variants = variant_rows(calls.where(V.is_substitution()), V.sample_id())
    substitutions = variants.distinct().withColumn("change", V.change())
    shares = array(
        *(
            count_if(col("change") == change) / count("*")
            for change in V.SUBSTITUTION_TYPES
        )
    )
    profiles = substitutions.groupBy("sample_id").agg(
        count("*").alias("substitution_count"), shares.alias("profile")
    )
    return profiles.where(col("substitution_count") >= min_substitutions)


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster profiles with k-means and add each profile's distance to its centroid.

    Expects the staged output of `compute_substitution_profiles`. No cluster is empty, and there are
    fewer than `n_clusters` only if there are fewer distinct profiles.
    """
    fallbacks = [
        row.profile
        for row in profiles.select("profile")
        .distinct()
        .orderBy("profile")
        .take(n_clusters + 1)
    ]
    clustered = profiles.withColumn("cluster", lit(0))
    if len(fallbacks) > n_clusters > 1:
        features = profiles.withColumn("features", array_to_vector(col("profile")))
        clustered = (
            KMeans(k=n_clusters, seed=seed, predictionCol="cluster")
            .fit(features)
            .transform(features)
        )
    centroids = _compute_centroids(clustered)
    # K-means can return too few clusters. If so, move fallback profiles into their own clusters.
    for cluster_id, fallback in enumerate(fallbacks, n_clusters):
        if len(centroids) == min(n_clusters, len(fallbacks)):
            break
        reassigned = when(col("profile") == lit(fallback), cluster_id).otherwise(
            col("cluster")
        )
        clustered = clustered.withColumn("cluster", reassigned)
        centroids = _compute_centroids(clustered)

    cluster_idx = index_of(lit(list(centroids)).cast("array<int>"), col("cluster"))
    distance = _euclidean_distance(
        col("profile"),
        get(lit(list(centroids.values())).cast("array<array<double>>"), cluster_idx),
    )
    shares = [get("profile", i).alias(name) for i, name in enumerate(SHARE_COLUMNS)]
    return clustered.select(
        "sample_id",
        "substitution_count",
        *shares,
        (cluster_idx + 1).alias("cluster"),
        distance.alias("distance"),
    )


def _compute_centroids(clustered: DataFrame) -> dict[int, list[float]]:
    centroid = array(*(avg(get("profile", i)) for i in range(len(SHARE_COLUMNS))))
    return dict(
        sorted(clustered.groupBy("cluster").agg(centroid).collect(), key=itemgetter(1))
    )


def _euclidean_distance(a: Column, b: Column) -> Column:
    squared_diffs = zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
