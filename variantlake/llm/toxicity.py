"""Score the toxicity of documents from their deobfuscated text.

A *cue* is a word or word prefix used as a feature. The model is a sparse logistic regression on the cues
in a text's highest-scoring passage, so isolated cues don't accumulate over a long text. Cue weights are
non-negative. A long text has more passages in which cues co-occur by chance, so its odds are scaled down
by a learned power of its length, which can push a borderline text below the threshold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    sha2,
    size,
    split,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

from variantlake.functions.text import ColumnOrName
from variantlake.llm.batches import get_list_sizes, sizes_to_offsets, iter_text_slices
from variantlake.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from variantlake.llm.training import Adam, sample_labelled_docs, score_column, sigmoid
from variantlake.sources.scratch import stage, stage_with_metrics

Weights = dict[str, np.ndarray]

_STEM_LENGTHS = range(3, 9)
_PASSAGE_LENGTH = 2000
_OCCURRENCES_TYPE = pa.list_(pa.struct({"position": pa.int32(), "cue": pa.int32()}))
_SLICE_BYTES = 1 << 20
# Prior log odds for a text with no cues.
_PRIOR_LOGIT = -3.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. The model is fitted on up to `max_rows` labelled documents, using all their candidate cues.

    At most `fetch_occurrences` cue occurrences are collected to the driver. Above that limit, the gradients
    of each step are aggregated on the executors instead, which gives the same model up to rounding.
    """

    max_rows: int = 12_000
    min_documents: int = 2
    steps: int = 300
    lasso: float = 0.1
    ridge: float = 0.02
    fetch_occurrences: int = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Cues start with a space, and whole-word cues also end with one."""

    deobfuscator: Deobfuscator
    cues: list[str]
    weights: Weights

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is toxic. Texts are never truncated, and null is treated as empty."""
        return score_column(self.probabilities, text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        normalized = _normalize_texts(self.deobfuscator, texts)
        return _PassageFeatures(
            _find_cues(normalized, self.cues),
            np.array([len(text) for text in normalized]),
        ).weigh(self.weights)[0]


def _normalize_texts(deobfuscator: Deobfuscator, texts: pa.Array) -> list[str]:
    """Deobfuscate the texts and reduce them to space-delimited words, padded at both ends."""
    return [
        deobfuscator.alphabet.letters_only(f" {text} ")
        for text in deobfuscator.restore(texts)
    ]


def _find_cues(normalized_texts: list[str], cues: list[str]) -> pa.ListArray:
    """Return the position and cue index of every cue occurrence in each text."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for cue_index, cue in enumerate(cues):
        automaton.add_word(cue, cue_index)
    automaton.make_automaton()
    return pa.array(
        [list(automaton.iter(text)) if cues else [] for text in normalized_texts],
        _OCCURRENCES_TYPE,
    )


class _PassageFeatures:
    """Sparse per-passage cue counts for a batch of texts. Passages overlap by half."""

    def __init__(self, occurrences: pa.ListArray, lengths: np.ndarray):
        self.log_lengths = np.log1p(lengths / _PASSAGE_LENGTH)
        self.n_passages = 2 * lengths // _PASSAGE_LENGTH + 2
        self.firsts = sizes_to_offsets(self.n_passages)[:-1]
        positions, cues = (
            field.to_numpy().astype(np.int64)
            for field in occurrences.flatten().flatten()
        )
        passages = (
            np.repeat(self.firsts, get_list_sizes(occurrences))
            + 2 * positions // _PASSAGE_LENGTH
        )
        packed_keys, counts = np.unique(
            [passages << 32 | cues, passages + 1 << 32 | cues], return_counts=True
        )
        self.passages = packed_keys >> 32
        self.cues = packed_keys & 0xFFFFFFFF
        self.strengths = np.sqrt(counts)

    def weigh(self, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability and a mask of the highest-scoring passages per text."""
        passage_scores = np.bincount(
            self.passages,
            weights["cues"][self.cues] * self.strengths,
            self.n_passages.sum(),
        )
        max_scores = np.maximum.reduceat(passage_scores, self.firsts)
        logits = weights["bias"] + max_scores - weights["length"] * self.log_lengths
        return sigmoid(logits), passage_scores == np.repeat(max_scores, self.n_passages)

    def gradients(self, weights: Weights, labels: np.ndarray) -> Weights:
        """Compute the gradients of the summed log loss."""
        probabilities, is_max = self.weigh(weights)
        error = probabilities - labels
        passage_gradients = is_max * np.repeat(
            error / np.add.reduceat(is_max.astype(int), self.firsts), self.n_passages
        )
        cue_gradients = np.bincount(
            self.cues,
            passage_gradients[self.passages] * self.strengths,
            len(weights["cues"]),
        )
        return {
            "cues": cue_gradients,
            "length": -error @ self.log_lengths,
            "bias": error.sum(),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit the model to the documents (doc_id, text) that `labels` (doc_id, label) marks 1 for toxic or 0 for clean.

    The language model is fitted on all documents. Text is the only input, and other columns are ignored.
    Null text is treated as empty, rows with a null id or label are dropped, and ids and texts are deduplicated.
    Conflicting labels resolve to toxic, and an id with several texts uses the first in UTF-8 sort order.
    Without toxic examples there are no cues, and every text gets the same low score.
    """
    deobfuscator = fit_deobfuscator(docs)

    @arrow_udf(StringType())
    def normalize_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_text_slices(texts, _SLICE_BYTES)
        return pa.array(
            [
                text
                for chunk in chunks
                for text in _normalize_texts(deobfuscator, chunk)
            ],
            pa.string(),
        )

    sample = _deduplicate_texts(sample_labelled_docs(docs, labels, config.max_rows))
    sample, class_counts = stage_with_metrics(
        sample.select("label", normalize_udf("text").alias("plain")),
        toxic=count_if(col("label") == 1),
        clean=count_if(col("label") == 0),
    )
    cues = (
        _select_candidate_cues(
            sample, class_counts["toxic"], class_counts["clean"], config
        )
        if class_counts["toxic"]
        else []
    )
    weights = {
        "cues": np.zeros(len(cues)),
        "length": np.zeros(1),
        "bias": np.full(1, _PRIOR_LOGIT),
    }
    if cues:
        _fit_elastic_net(
            weights,
            _make_loss_gradient_fn(_featurize_sample(sample, cues), config),
            config,
        )
    nonzero = np.flatnonzero(weights["cues"])
    return ToxicityModel(
        deobfuscator,
        [cues[index] for index in nonzero],
        weights | {"cues": weights["cues"][nonzero]},
    )


def _deduplicate_texts(sample: DataFrame) -> DataFrame:
    """Deduplicate by id, then by text. The second step shuffles hashes, not texts, and the sample size bounds the broadcast."""
    by_id = sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    texts = stage(by_id.withColumn("digest", sha2("text", 256)))
    canonical_ids = texts.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    return texts.select("doc_id", "text").join(
        broadcast(canonical_ids.drop("digest")), "doc_id"
    )


def _select_candidate_cues(
    sample: DataFrame, n_toxic: int, n_clean: int, config: ToxicityTrainingConfig
) -> list[str]:
    """Return all cues that are several times as frequent in toxic documents as in clean ones. The lasso selects among them."""
    words = sample.select("label", array_distinct(split("plain", " ")).alias("words"))
    stems = array_distinct(
        transform("words", lambda word: left(concat(word, lit(" ")), col("letters")))
    )
    lengths = lit([*_STEM_LENGTHS, 64])
    cues = words.withColumn("letters", explode(lengths)).select(
        "label", "letters", explode(stems).alias("stem")
    )
    cues = cues.where((col("letters") == 64) == col("stem").endswith(" "))
    doc_counts = cues.groupBy("stem").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    ratio = (col("toxic") / n_toxic) / ((col("clean") + 0.5) / (n_clean + 0.5))
    candidates = doc_counts.where((col("toxic") >= config.min_documents) & (ratio >= 4))
    return sorted(f" {row.stem}" for row in candidates.select("stem").collect())


def _featurize_sample(sample: DataFrame, cues: list[str]) -> DataFrame:
    """Return one row per sampled text with its label, length and cue `occurrences`."""

    @arrow_udf(from_arrow_type(_OCCURRENCES_TYPE))
    def find_cues_udf(normalized_texts: pa.Array) -> pa.Array:
        return _find_cues(normalized_texts.to_pylist(), cues)

    columns = {
        "order": xxhash64("plain", "label"),
        "length": length("plain"),
        "occurrences": find_cues_udf("plain"),
    }
    return sample.withColumns(columns).drop("plain")


def _make_loss_gradient_fn(
    described: DataFrame, config: ToxicityTrainingConfig
) -> Callable[[Weights], Weights]:
    """Return a function that maps weights to the log loss gradients over the whole featurized sample."""
    described, metrics = stage_with_metrics(
        described, occurrences=F.sum(size("occurrences"))
    )
    if metrics["occurrences"] > config.fetch_occurrences:
        return partial(_aggregate_gradients, described)
    return _make_batch_gradient_fn(
        pa.concat_batches(described.toArrow().sort_by("order").to_batches())
    )


def _make_batch_gradient_fn(described: pa.RecordBatch) -> Callable[[Weights], Weights]:
    features = _PassageFeatures(
        described["occurrences"], described["length"].to_numpy().astype(np.int64)
    )
    return partial(features.gradients, labels=described["label"].to_numpy())


def _aggregate_gradients(described: DataFrame, weights: Weights) -> Weights:
    """Compute the gradients in one distributed pass over the staged sample, collecting only one value per weight."""

    def compute_partial_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gradients = _make_batch_gradient_fn(batch)(weights)
            values = np.hstack([gradients[name] for name in weights])
            yield pa.record_batch(
                {"weight": np.flatnonzero(values), "value": values[values != 0]}
            )

    partial_gradients = described.mapInArrow(
        compute_partial_gradients, "weight long, value double"
    )
    summed = (
        partial_gradients.groupBy("weight").agg(F.sum("value").alias("value")).toArrow()
    )
    offsets = sizes_to_offsets([len(values) for values in weights.values()])
    flat_gradients = np.zeros(offsets[-1])
    flat_gradients[summed["weight"].to_numpy()] = summed["value"].to_numpy()
    return dict(zip(weights, np.split(flat_gradients, offsets[1:-1])))


def _fit_elastic_net(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    config: ToxicityTrainingConfig,
) -> None:
    """Minimise the log loss with an elastic net penalty. The L1 term drops cues that only co-occur with predictive ones."""
    optimiser = Adam(weights)
    for step in range(config.steps):
        gradients = gradient_fn(weights)
        gradients["cues"] += config.lasso + config.ridge * weights["cues"]
        gradients["bias"] += weights["bias"] - _PRIOR_LOGIT
        optimiser.step(gradients, 0.1 * (1 - step / config.steps))
        np.maximum(weights["cues"], 0, out=weights["cues"])
        np.clip(weights["length"], 0, 1, out=weights["length"])
