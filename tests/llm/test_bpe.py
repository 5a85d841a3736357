import base64
import hashlib
import random
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.llm.support import (
    frame,
    sort_rows,
    make_text,
    read_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from variantlake.llm import bpe, corpus, jobs
from variantlake.llm.word_memory import WordCache

RANKS_FILE = corpus.resolve_tokenizer_path(corpus.BYTE_RANKS_FILE)


def make_tiktoken_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(RANKS_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(bytes.split, Path(RANKS_FILE).read_bytes().splitlines())
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def test_edge_case_texts_round_trip_and_match_tiktoken(spark, vocabulary, expected_ids):
    texts = [None, "", " ", "a", "\0", "it's  they'LL\n\n  x\r\n", "naïve 東京 🙂 ١٢٣"]
    texts += ["<|endoftext|>", "a\x1c\x1f \x85\u2028b"]
    texts += [
        "a" * 20_001,
        "ab" * 9000,
        " " * 5000,
        make_text(3000, 1).replace(" ", ""),
        make_text(200_000, 2),
    ]
    rows = [*enumerate(texts), (3, "a"), (None, "no id")]
    encoded_df = bpe.encode(with_conflicting_columns(frame(spark, rows)), vocabulary)
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(bpe.decode(encoded_df, vocabulary)) == sort_rows(
        expected
    )
    assert collect_sorted_tuples(
        bpe.round_trip(with_conflicting_columns(frame(spark, rows)), vocabulary)
    ) == sort_rows(expected)


@pytest.mark.parametrize("texts", [[""], ["a"], ["", ""], ["ab"]])
def test_encodes_batches_of_empty_or_short_texts(vocabulary, expected_ids, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_unicode_character_splitting_matches_tiktoken(vocabulary, expected_ids):
    is_excluded_category = regex.compile(r"[\p{Cn}\p{Co}\p{Cs}]").match
    code_points = [
        0x378,
        0xE000,
        0xFFFF,
        *(cp for cp in range(0x110000) if not is_excluded_category(chr(cp))),
    ]
    texts = [f"{chr(cp)}'s  {chr(cp)}" for cp in code_points]
    ids = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        hex(cp)
        for cp, text, actual_ids in zip(code_points, texts, ids)
        if actual_ids != expected_ids(text)
    ] == []


def test_splitting_preserves_pre_token_boundaries(vocabulary, expected_ids):
    texts = [*map("".join, product("lsZé1'.` \n\t\xa0\x1f", repeat=4))]
    texts += [
        f"{chr(first)}{chr(second)}" * 2
        for first, second in product(range(256), range(128))
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@pytest.mark.parametrize("remembered_bytes", [0, 5000, 1 << 20])
def test_token_ids_are_independent_of_cache_state(
    vocabulary, expected_ids, remembered_bytes
):
    cache = WordCache(remembered_bytes)
    for seed in 1, 2, 1, 1, 3:
        texts = [make_text(300, seed), "", "it's  1.5\n"]
        assert vocabulary.encode(pa.array(texts), cache).to_pylist() == list(
            map(expected_ids, texts)
        )


@pytest.mark.parametrize("pattern", [r"[\s\S]+", r"[\s\S]{1,2}"])
def test_custom_pattern_fully_determines_pre_token_boundaries(pattern):
    ranked_tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"a ",
        b"a b",
        b"ab",
        b"aba",
    ]
    ranks = {token: rank for rank, token in enumerate(ranked_tokens)}
    texts = ["a b a", "aba", ""]
    assert bpe.Vocabulary(ranks, pattern).encode(pa.array(texts)).to_pylist() == [
        *map(make_tiktoken_encoder(ranks, pattern), texts)
    ]


def test_multi_megabyte_pre_token_round_trips(vocabulary):
    text = make_text(400_000, 3).replace(" ", "")
    ids = vocabulary.encode(pa.array([text]))
    assert len(ids[0]) < len(text) / 2 and vocabulary.decode(ids).to_pylist() == [
        text.encode()
    ]


@pytest.mark.parametrize("seed", range(10))
def test_merges_ranked_before_their_parts_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    ranked_tokens = [*(bytes([byte]) for byte in range(256)), *rng.sample(tokens, 40)]
    ranks = {token: rank for rank, token in enumerate(ranked_tokens)}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(200)]
    assert bpe.Vocabulary(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_rank_queue_pops_buckets_in_rank_order():
    queue = bpe.RankQueue(300_000)
    queue.push(np.array([299_999, 64, 300_000, 4096, 64, 0]), np.arange(6))
    popped = [
        (rank, sorted(positions)) for rank, positions in (queue.pop() for _ in range(4))
    ]
    assert popped == [(0, [5]), (64, [1, 4]), (4096, [3]), (299_999, [0])] and not queue


def test_decode_skips_unknown_and_null_ids(spark, vocabulary, expected_ids):
    df = frame(
        spark,
        [(None,), ([],), ([-1, *expected_ids("hi"), None, 99_999],)],
        "token_ids array<int>",
    )
    assert collect_sorted_tuples(
        bpe.decode(with_conflicting_columns(df), vocabulary).select("decoded")
    ) == [(b"",), (b"",), (b"hi",)]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        collect_sorted_tuples(
            bpe.decode(bpe.encode(frame(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_round_trip_job_matches_tiktoken(spark, sample_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        contents = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )

    expected = sort_rows(
        build_expected_row(*row)
        for row in read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_tuples(jobs.byte_pair_round_trip(spark, sample_dir)) == expected
    )
