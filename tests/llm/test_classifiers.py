import random
import string
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    frame,
    make_text,
    read_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)
from variantlake.llm import corpus, jobs, quality, toxicity
from variantlake.llm.deobfuscation import fit_deobfuscator
from variantlake.llm.quality import fit_quality
from variantlake.llm.toxicity import fit_toxicity
from variantlake.llm.training import sample_labelled_docs

LABELS_SCHEMA = "doc_id long, label int"
# These insults and their obfuscated forms below are synthetic test data.
INSULTS = ["idiot", "loser", "stupid", "moron"]


def insulting(seed):
    tokens = words(60, seed) + random.Random(seed).sample(INSULTS, 2)
    return " ".join(random.Random(seed).sample(tokens, len(tokens)))


def junk(seed):
    return " ".join(
        f"{word}###" if seed % 2 else f"{word} " * 12 for word in words(40, seed)
    )


def make_training_tables(spark, make_bad_text, bad_label):
    rows = [
        (
            seed,
            make_bad_text(seed) if seed % 5 == 0 else make_text(20 + seed % 90, seed),
        )
        for seed in range(300)
    ]
    labels = [(seed, bad_label if seed % 5 == 0 else 1 - bad_label) for seed, _ in rows]
    docs = frame(
        spark, [*rows, *rows[:9], (300, None), (301, ""), (302, "x"), (None, "no id")]
    )
    labels += [*labels[:9], (300, 1 - bad_label), (302, None), (None, 1), (999, 1)]
    return with_conflicting_columns(docs), with_conflicting_columns(
        frame(spark, labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    return fit_quality(*make_training_tables(spark, junk, 0))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return fit_toxicity(*make_training_tables(spark, insulting, 1))


def score_texts(spark, model, texts):
    docs = with_conflicting_columns(frame(spark, enumerate(texts)))
    return [
        score for _, score in sorted(docs.select("doc_id", model.score()).collect())
    ]


def test_quality_scores_for_edge_case_texts(spark, quality_model):
    long_text = make_text(200_000, 1)
    null_score, empty_score, good_score, duplicate_score, long_score, *junk_scores = (
        score_texts(
            spark,
            quality_model,
            [
                None,
                "",
                make_text(80, 1000),
                make_text(80, 1000),
                long_text,
                junk(1000),
                junk(1001),
            ],
        )
    )
    assert (
        null_score == empty_score
        and good_score == duplicate_score
        and min(empty_score, good_score, long_score) >= 0.3 > max(junk_scores)
    )


def test_junk_at_end_of_long_text_lowers_quality_score(quality_model):
    long_text = make_text(50_000, 1)
    clean_score, junk_score = quality_model.probabilities(
        pa.array([long_text, long_text + " ab### cd### ef###"])
    )
    assert junk_score < clean_score


def test_quality_model_learns_junk_at_end_of_long_training_texts(spark):
    # The junk suffix is synthetic test data.
    texts = [
        make_text(800, seed) + " ab### cd### ef###" * (seed % 2) for seed in range(30)
    ]
    labels = frame(spark, [(seed, 1 - seed % 2) for seed in range(20)], LABELS_SCHEMA)
    held_out_scores = fit_quality(frame(spark, enumerate(texts)), labels).probabilities(
        pa.array(texts[20:])
    )
    assert min(held_out_scores[::2]) >= 0.3 > max(held_out_scores[1::2])


def test_score_is_independent_of_other_texts_in_batch(quality_model, toxicity_model):
    texts = [
        "ab ab ab",
        "ab ab ab ab",
        "i d",
        "i o t",
        "",
        junk(3),
        insulting(3),
        make_text(700, 3),
    ]
    for model in quality_model, toxicity_model:
        individual_scores = [model.probabilities(pa.array([text]))[0] for text in texts]
        assert model.probabilities(pa.array(texts)).tolist() == individual_scores


def test_forward_pass_matches_naive_implementation(quality_model):
    weights = quality_model.weights

    def compute_activations(text, start):
        chunk = text[start : start + quality.CHUNK]
        responses = []
        ngrams = [text[start + i : start + i + 8] for i in range(len(chunk))]
        for position in range(quality.CHUNK - quality.WIDTH + 1):
            response = weights["filter_bias"].copy()
            for tap, i in enumerate(
                range(position, min(position + quality.WIDTH, len(chunk)))
            ):
                class_mask = [
                    chr(chunk[i]) in members for members in quality._BYTE_CLASSES
                ]
                response += weights["byte_filters"][tap, chunk[i]] + weights[
                    "class_filters"
                ][tap, class_mask].sum(axis=0)
                response += weights["repeat_filters"][tap, 0] * (
                    len(ngrams[i]) == 8 and ngrams[i] in ngrams[:i]
                )
            responses.append(response)
        return np.max(responses, axis=0).clip(min=0)

    for text in (
        "",
        "É, 12 AB!",
        junk(1)[:256],
        junk(1)[:257],
        junk(2)[:900],
        make_text(150, 1),
    ):
        data, starts = text.encode(), [0]
        while starts[-1] + quality.CHUNK < len(data):
            starts.append(starts[-1] + quality.STRIDE)
        activations = np.array([compute_activations(data, start) for start in starts])
        logit = (
            np.concatenate([activations.mean(axis=0), activations.max(axis=0)])
            @ weights["output"]
            + weights["output_bias"]
        )
        assert quality_model.probabilities(pa.array([text])) == pytest.approx(
            1 / (1 + np.exp(-logit)), abs=1e-5
        )


def test_fetching_sample_in_batches_gives_same_weights(spark):
    tables = make_training_tables(spark, junk, 0)
    unbatched_model, batched_model = (
        fit_quality(*tables, quality.QualityTrainingConfig(steps=5, fetch_bytes=size))
        for size in (1 << 30, 70_000)
    )
    assert all(
        (unbatched_model.weights[name] == batched_model.weights[name]).all()
        for name in unbatched_model.weights
    )


def test_distributed_gradients_give_same_model_without_collecting_occurrences(
    spark, monkeypatch
):
    tables = make_training_tables(spark, insulting, 1)
    collected_columns = set()
    driver_model = fit_toxicity(*tables, toxicity.ToxicityTrainingConfig(steps=8))
    original_to_arrow = type(tables[0]).toArrow
    monkeypatch.setattr(
        type(tables[0]),
        "toArrow",
        lambda df: collected_columns.update(df.columns) or original_to_arrow(df),
    )
    distributed_model = fit_toxicity(
        *tables, toxicity.ToxicityTrainingConfig(steps=8, fetch_occurrences=10)
    )
    assert "weight" in collected_columns and "occurrences" not in collected_columns
    assert distributed_model.cues == driver_model.cues != []
    assert all(
        distributed_model.weights[name] == pytest.approx(driver_model.weights[name])
        for name in driver_model.weights
    )


def test_conflicting_labels_and_score_at_threshold_resolve_to_positive(spark):
    docs = frame(spark, [(1, "text")])
    assert collect_sorted_tuples(
        sample_labelled_docs(
            docs, frame(spark, [(1, 0), (1, 1), (1, 0)], LABELS_SCHEMA), 9
        )
    ) == [(1, "text", 1)]
    assert jobs._build_score_report(docs, lit(0.3), "toxic").first().predicted == 1


def test_deduplicates_training_texts_and_keeps_min_text_per_id(spark):
    rows = [(doc_id, "copy", int(doc_id == 7)) for doc_id in range(50)] + [
        (60, "b", 0),
        (60, "a", 0),
        (61, "", 1),
    ]
    deduplicated = toxicity._deduplicate_texts(
        frame(spark, rows, "doc_id long, text string, label int")
    )
    assert collect_sorted_tuples(deduplicated) == [
        (0, "copy", 1),
        (60, "a", 0),
        (61, "", 1),
    ]


def test_toxicity_model_learns_large_toxic_vocabulary(spark):
    rng = random.Random(1)
    # Use random strings as placeholders for toxic words.
    toxic_words = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(1000)
    ]
    texts = [
        f"{make_text(20, seed)} {toxic_words[seed // 2 % 1000] * (seed % 2)}"
        for seed in range(12_000)
    ]
    labels = frame(spark, [(seed, seed % 2) for seed in range(10_000)], LABELS_SCHEMA)
    flagged = (
        fit_toxicity(frame(spark, enumerate(texts)), labels).probabilities(
            pa.array(texts[10_000:])
        )
        >= 0.3
    )
    assert flagged[::2].mean() <= 0.05 and flagged[1::2].mean() >= 0.95


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = quality.QualityModel()
    for values in model.weights.values():
        values += rng.normal(0, 0.1, values.shape)
    text = (junk(1)[:150] + junk(2)[:300]).encode()
    starts = np.array([0, quality.STRIDE])
    symbols = quality._encode_chunks(
        quality._pad_bytes(np.frombuffer(text, np.uint8)), starts, len(text) - starts
    )
    for name, gradient in model.gradients(
        symbols, np.array([2]), np.array([0])
    ).items():
        direction = 1e-3 * rng.normal(size=gradient.shape)
        losses = []
        for step in 1, -2, 1:
            model.weights[name] += step * direction
            losses.append(-np.log(1 - model.probabilities(pa.array([text]))[0]))
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * direction).sum(), rel=0.1, abs=1e-5
        ), name


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t", "idiot"),
        ("Bada L0$ER, kemi", "bada loser, kemi"),
        ("bada s t u p i d kemi", "bada stupid kemi"),
        ("m.o.r.o.n!", "moron!"),
        ("bada id iot kemi", "bada idiot kemi"),
        ("stu pid mor on", "stupid moron"),
        ("st up id, s tupid, stupi d", "stupid, stupid, stupid"),
        ("1d 10t", "idiot"),
        ("bada i. d. i. o. t. kemi", "bada idiot. kemi"),
        ("l  o  s  e  r", "loser"),
        ("m - o - r - o - n id--iot", "moron idiot"),
        ("i\td\u00a0i  o   t", "idiot"),
        ("s t u p i d  i d i o t", "stupid  idiot"),
        ("bada  kemi... a loser - sotu", "bada  kemi... a loser - sotu"),
        ("looooserrrr", "loser"),
        ("5-t-u-p-1-d mor000n", "stupid moron"),
        ("sttupid iiddiioott", "stupid idiot"),
        ("s t u p ! d id!07", "stupid idiot"),
        ("mo\u200bron lo\u00adser", "moron loser"),
        ("l\u043es\u0435r m\u03bfr\u03bfn", "loser moron"),
        ("ｉｄｉｏｔ 𝐋𝐨𝐬𝐞𝐫", "idiot loser"),
        ("st*pid idi-ot", "stupid idiot"),
        ("stupid-idiot", "stupid-idiot"),
        ("хорошо και", "хорошо και"),
        ("in 1984, a bada!! kemi$$$ 1 2 3", "in 1984, a bada!! kemi$$$ 1 2 3"),
        ("", ""),
    ],
)
def test_deobfuscator_restores_plain_text(toxicity_model, disguised, plain):
    assert toxicity_model.deobfuscator.restore(pa.array(["l0ser", disguised, "İ"])) == [
        "loser",
        plain,
        "İ".lower(),
    ]


@pytest.mark.parametrize(
    "span",
    ["1d10t", "m.o.r.0.n!", "st*p1d", "l 0 s e r", "looser id iot", "|1|1", "a--b c"],
)
def test_viterbi_finds_minimum_cost_path(toxicity_model, span):
    decoder = toxicity_model.deobfuscator

    def evaluate_path(path):
        decoded = "".join(fragment for fragment, _ in path)
        cost = sum(edge_cost for _, edge_cost in path)
        for word in decoder.alphabet.letters_only(decoded).split():
            symbols = [
                0,
                0,
                0,
                *(int(decoder.alphabet.symbols[ord(letter)]) for letter in word),
                0,
            ]
            ngrams = (symbols[i : i + 4] for i in range(len(word) + 1))
            cost += sum(
                float(decoder.costs[a << 15 | b << 10 | c << 5 | d])
                for a, b, c, d in ngrams
            )
        return decoded, cost

    paths = list(map(evaluate_path, product(*decoder.lattice(span))))
    min_cost = min(cost for _, cost in paths)
    assert len(paths) > 1 and decoder.decode(span) in {
        decoded for decoded, cost in paths if cost < min_cost + 1e-6
    }


def test_decoding_suspicious_spans_finds_same_insults_as_full_decoding(toxicity_model):
    decoder = toxicity_model.deobfuscator
    variants = ["1d10t", "l o s e r", "stuuupid", "mor on", "m*ron", "idiot"]
    for seed in range(30):
        text = f"{make_text(20, seed)} {variants[seed % 6]} {make_text(20, -seed)}"
        decoded_texts = decoder.restore(pa.array([text]))[0], decoder.decode(text)
        span_insults, full_text_insults = (
            [word for word in decoded.split() if word in INSULTS]
            for decoded in decoded_texts
        )
        assert span_insults == full_text_insults != []


def test_toxicity_scores_for_obfuscated_and_edge_case_texts(spark, toxicity_model):
    clean = [
        None,
        "",
        make_text(60, 1000),
        make_text(200_000, 1),
        "a1" * 20_000,
        "z" * 50_000,
        "東京 🙂",
    ]
    toxic = [
        insulting(1000),
        f"{make_text(30, 1)} 1d!0t {make_text(30, 2)} L O S E R",
        f"{make_text(30, 1)} stuuupid m*o*r*o*n",
    ]
    toxic.append(f"{make_text(3000, 3)} {' '.join(INSULTS * 5)}")
    toxic += [
        f"{make_text(30, 1)} id iot {make_text(30, 2)} stu pid",
        f"{make_text(30, 1)} i. d. i. o. t bada l  o  s  e  r",
    ]
    scores = score_texts(spark, toxicity_model, clean + toxic)
    assert scores[0] == scores[1] and max(scores[: len(clean)]) < 0.3 <= min(
        scores[len(clean) :]
    )


def test_models_without_training_data_reject_nothing(spark):
    empty_labels = frame(spark, [], LABELS_SCHEMA)
    for docs in frame(spark, []), frame(spark, [(1, "some text")]):
        assert all(
            score >= 0.3
            for score, in collect_sorted_tuples(
                docs.select(fit_quality(docs, empty_labels).score())
            )
        )
        assert all(
            score < 0.3
            for score, in collect_sorted_tuples(
                docs.select(fit_toxicity(docs, empty_labels).score())
            )
        )
    restored = fit_deobfuscator(frame(spark, [])).restored()
    assert collect_sorted_tuples(
        frame(spark, [(1, None), (2, "Plain")]).select(restored)
    ) == [("",), ("plain",)]


@pytest.mark.parametrize(
    ("job", "label", "modulus", "remainder"),
    [(jobs.quality_scores, "quality", 5, 0), (jobs.toxicity_scores, "toxic", 4, 2)],
)
def test_held_out_accuracy(spark, larger_dir, job, label, modulus, remainder):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % modulus == remainder

    assert not any(
        is_held_out(row.doc_id)
        for row in corpus.read_training_labels(spark, larger_dir, label).collect()
    )
    labels = dict(read_rows(larger_dir, "labels", "doc_id", label))
    report = job(spark, larger_dir).collect()
    assert len(report) == len(read_rows(larger_dir, "documents", "doc_id"))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in report
    )
    for value in 0, 1:
        held_out = [
            row for row in report if row.held_out and labels.get(row.doc_id) == value
        ]
        assert np.mean([row.predicted == value for row in held_out]) >= 0.9
