from __future__ import annotations

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecourt.llm import queries
from forecourt.llm.token_counts import (
    ENCODERS,
    JsonEncoder,
    ChunkedTokenCounter,
    with_token_counts,
)
from forecourt.llm.vocabularies import resolve_tokenizer_path
from tests.comparing import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, edge_case_text_strategy

BYTE_TOKENIZER_FILE = queries.COUNTING_TOKENIZER
TOKENIZER_FILES = BYTE_TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"


@cache
def whole_text_counter(name: str):
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def encoder(name: str):
    path = resolve_tokenizer_path(name)
    return ENCODERS[path.suffix](path.read_bytes())


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(
    text=edge_case_text_strategy, chunk=st.integers(1, 120), overlap=st.integers(1, 60)
)
def test_chunked_count_matches_whole_text_count(name, text, chunk, overlap):
    assert ChunkedTokenCounter(encoder(name), chunk, overlap)(
        text
    ) == whole_text_counter(name)(text)


@settings(max_examples=500, deadline=None)
@given(edge_case_text_strategy | st.text(" \n\r\t\x1c\x85\xa0\u3000a1'.s"))
def test_cached_per_word_counts_sum_to_whole_text_count(text):
    assert encoder(BYTE_TOKENIZER_FILE).count(text) == whole_text_counter(
        BYTE_TOKENIZER_FILE
    )(text)
    assert (
        encoder(BYTE_TOKENIZER_FILE).known and encoder(TOKENIZER_FILES[1]).known is None
    )


def test_chunk_size_grows_only_for_long_words():
    chunk_lengths = []

    class SpyEncoder(JsonEncoder):
        def words(self, text: str):
            chunk_lengths.append(len(text))
            return super().words(text)

    count_tokens = ChunkedTokenCounter(
        SpyEncoder(resolve_tokenizer_path(BYTE_TOKENIZER_FILE).read_bytes()), 1_000, 100
    )
    regular_text = "so it goes on, " * 2_000
    assert (
        count_tokens(regular_text)
        == whole_text_counter(BYTE_TOKENIZER_FILE)(regular_text)
        and max(chunk_lengths) == 1_100
    )
    long_word_text = regular_text + "z" * 3_000 + regular_text
    assert count_tokens(long_word_text) == whole_text_counter(BYTE_TOKENIZER_FILE)(
        long_word_text
    )
    assert 3_000 < max(chunk_lengths) < 10_000


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, TOKENIZER_FILES[-1]])
def test_counts_tokens_in_edge_case_rows(corpus, name):
    texts = [*EDGE_CASE_TEXTS, "one"]
    count_tokens = whole_text_counter(name)
    counts_df = with_token_counts(corpus(texts), resolve_tokenizer_path(name), limit=1)
    assert collect_sorted_tuples(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == [
        (doc_id, len((text or "").encode()), n := count_tokens(text or ""), n > 1)
        for doc_id, text in enumerate(texts)
    ]
    assert (
        with_token_counts(corpus([]), resolve_tokenizer_path(name), limit=1).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_file_extension(corpus):
    with pytest.raises(ValueError, match="must end in"):
        with_token_counts(corpus([]), "vocabulary.txt", limit=1)


def test_token_counts_query_matches_reference_tokenizer(spark, data_dir, sample_texts):
    count_tokens = whole_text_counter(BYTE_TOKENIZER_FILE)
    assert collect_sorted_tuples(queries.token_counts(spark, data_dir)) == [
        (doc_id, len(text.encode()), n := count_tokens(text), n > 1024)
        for doc_id, text in sorted(sample_texts.items())
    ]
