"""Tests that chunked token counts match those from encoding the full text."""

import os
from random import Random

import pytest
from tokenizers import Tokenizer

from milepost.llm import queries
from milepost.llm.token_counts import (
    CachingEncoder,
    count_tokens_in_chunks,
    count_tokens,
    load_encoder,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    check_and_collect,
    documents,
    edge_case_texts,
    read_stored_rows,
)

# Synthetic fragments that put word breaks, accents and special tokens at every offset from a chunk boundary.
FRAGMENTS = [
    *(
        "word",
        "It's",
        "'ll",
        "1234",
        "...",
        " ",
        " ",
        " ",
        "\n\n",
        " " * 70,
        "x" * 90,
        "é",
        "İ",
        "ΟΔΟΣ",
    ),
    *("日本語", "\U0001f6a7", " ", "\v", "\x1f", "<|endoftext|>", "<|endof", "<s>"),
]


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _generate_edge_case_text(seed: int) -> str:
    return "".join(Random(seed).choices(FRAGMENTS, k=150))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_count_matches_full_text_count(name):
    encoder = load_encoder(_path(name))
    n_boundaries = 0
    for seed in range(150):
        n_tokens, n_chunks = count_tokens_in_chunks(
            encoder,
            _generate_edge_case_text(seed),
            chunk_chars=100 + seed,
            overlap=1 + seed % 90,
        )
        assert n_tokens == encoder.count(_generate_edge_case_text(seed))
        n_boundaries += n_chunks - 1
    assert n_boundaries > 300


def test_caching_and_eviction_do_not_change_counts(monkeypatch):
    monkeypatch.setattr("milepost.llm.token_counts._MAX_REMEMBERED_WORDS", 200)
    base_encoder = load_encoder(_path(queries.TOKENIZER_FILE))
    caching_encoder = CachingEncoder(base_encoder)
    for seed in range(300):
        text = _generate_edge_case_text(seed).replace("x" * 90, " x ", seed % 9)
        assert count_tokens_in_chunks(caching_encoder, text, 100 + seed, 1 + seed % 90)[
            0
        ] == base_encoder.count(text)
        assert caching_encoder.count(text) == base_encoder.count(text)


def test_overlap_without_word_break_grows_until_chunks_merge():
    encoder = load_encoder(_path(queries.TOKENIZER_FILE))
    text = "abc" * 2000
    assert count_tokens_in_chunks(encoder, text, chunk_chars=200, overlap=50) == (
        encoder.count(text),
        1,
    )


@pytest.mark.parametrize(
    ("name", "spaces_separate"),
    [("word_bpe_49k.json", True), ("piece_bpe_32k.model", False)],
)
def test_edge_case_rows_match_full_text_counts(spark, name, spaces_separate):
    rows = [
        *edge_case_texts().items(),
        *((None, _generate_edge_case_text(seed // 2)) for seed in range(40)),
    ]
    result = check_and_collect(
        count_tokens(
            documents(spark, rows), _path(name), spaces_separate=spaces_separate
        )
    )
    encoder = load_encoder(_path(name))
    expected = [
        (doc_id, len((text or "").encode()), encoder.count(text or ""))
        for doc_id, text in rows
    ]
    assert_same_rows(
        ((row.doc_id, row.n_bytes, row.n_tokens) for row in result), expected
    )


def test_token_counts_match_tokenizer_on_sample_data(spark, sample_data):
    tokenizer = Tokenizer.from_file(_path(queries.TOKENIZER_FILE))
    expected = []
    for doc_id, text in read_stored_rows(sample_data, "documents", "doc_id", "text"):
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        expected.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
    assert_same_rows(
        queries.token_counts(spark, sample_data).drop("n_chunks"), expected
    )
