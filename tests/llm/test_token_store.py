import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    frame,
    sort_rows,
    make_text,
    read_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from variantlake.llm import corpus, jobs
from variantlake.llm.token_store import TokenStore, write_tokens
from variantlake.llm.wavelet import WaveletMatrix
from variantlake.llm.word_encoder import WordEncoder

WORD_TOKENIZER = corpus.resolve_tokenizer_path(corpus.WORD_TOKENIZER_FILE)


def brute_force_token_store(ordered_rows, tokenizer_file=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded_docs = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in ordered_rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(ordered_rows, offsets, encoded_docs)
    ]


@pytest.mark.parametrize(
    ("length", "largest"),
    [(0, 5), (1, 0), (64, 1), (128, 300), (5000, 49_407), (700, 1 << 20)],
)
def test_wavelet_matrix_queries_match_numpy(length, largest):
    values = np.minimum(np.random.default_rng(length).zipf(1.2, length) - 1, largest)
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in 0, 1, 7, largest, 4 * largest + 9, -1:
        assert matrix.locate(value).tolist() == np.flatnonzero(values == value).tolist()
        assert (
            matrix.count(value, length // 3, length // 2)
            == (values[length // 3 : length // 2] == value).sum()
        )


@pytest.mark.parametrize(
    "tokenizer_file",
    [WORD_TOKENIZER, corpus.resolve_tokenizer_path("byte_bpe_50k.json")],
)
def test_edge_case_documents_round_trip(spark, tmp_path, tokenizer_file):
    texts = [None, "", " \n", 'It\'s "quoted"', "ΟΔΟΣ e \u0301 İ a\u00a0b\x1cc 東京 🙂"]
    texts += ["a<|endoftext|> b", "a \x01 b\x01", make_text(60_000, 1)]
    rows = [(None, "first"), (-3, "twice"), (-3, "twice"), *enumerate(texts)]
    rows += [(doc_id, make_text(20, doc_id)) for doc_id in range(9, 200)]
    write_tokens(
        with_conflicting_columns(frame(spark, rows[::-1])),
        tokenizer_file,
        str(tmp_path),
        1,
        shard_tokens=500,
    )
    assert collect_sorted_tuples(
        TokenStore(spark, str(tmp_path)).documents()
    ) == sort_rows(brute_force_token_store(rows, tokenizer_file))


@pytest.mark.parametrize(
    ("change", "takes_shortcut"),
    [
        (lambda tokenizer: None, True),
        (lambda tokenizer: tokenizer.add_tokens(["ast"]), False),
        (lambda tokenizer: setattr(tokenizer, "normalizer", None), False),
    ],
)
def test_word_encoder_matches_tokenizer_across_cache_evictions(change, takes_shortcut):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    rng = random.Random(0)
    change(tokenizer)
    encoder = WordEncoder(tokenizer.to_str(), remembered_bytes=50_000)
    assert (encoder.bare is not None) == takes_shortcut
    for _ in range(20):
        texts = [
            "".join(rng.choices("aaeesstAZßéÿñÉ.,!#*'_7\u0301     \n", k=length))
            for length in range(150)
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert encoder.encode(pa.array(["", " "])).to_pylist() == [[], []]


def test_range_reads_counts_and_occurrences_across_shards(spark, tmp_path):
    rows = [
        (doc_id, f"{make_text(10, doc_id)} {'the ' * (doc_id % 3)}")
        for doc_id in range(100)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tokens(
            frame(spark, rows), WORD_TOKENIZER, str(tmp_path), 1, shard_tokens=100
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    store = TokenStore(spark, str(tmp_path))
    target_token = Tokenizer.from_file(WORD_TOKENIZER).token_to_id("the</w>")
    token_stream = [
        (doc_id, token)
        for doc_id, _, _, ids in brute_force_token_store(rows)
        for token in ids
    ]
    assert collect_sorted_tuples(store.tokens(250, 900)) == sort_rows(
        (offset, token_stream[offset][1]) for offset in range(250, 900)
    )
    assert dict(collect_sorted_tuples(store.counts([1, target_token, 49_000]))) == {
        1: 100,
        target_token: 99,
        49_000: 0,
    }
    occurrences = [
        (offset, doc_id)
        for offset, (doc_id, token) in enumerate(token_stream)
        if token == target_token
    ]
    assert collect_sorted_tuples(store.occurrences(target_token)) == sort_rows(
        occurrences
    )


def test_write_tokens_handles_empty_input(spark, tmp_path):
    write_tokens(frame(spark, []), WORD_TOKENIZER, str(tmp_path), 1)
    assert collect_sorted_tuples(TokenStore(spark, str(tmp_path)).documents()) == []


def test_store_token_ids_job_matches_brute_force(spark, sample_dir):
    reference_rows = brute_force_token_store(
        sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    )
    expected = [
        (*doc_span, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *doc_span, ids in reference_rows
    ]
    assert collect_sorted_tuples(jobs.store_token_ids(spark, sample_dir)) == sort_rows(
        expected
    )
