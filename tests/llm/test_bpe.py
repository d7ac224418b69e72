from __future__ import annotations

import base64
import sys
from functools import cache

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.bpe import PrefixTable, TextEncoder, Vocabulary, token_id_count
from forecourt.llm.pieces import SPLIT_PATTERN, PreTokenizer
from forecourt.llm.vocabularies import resolve_tokenizer_path
from tests.comparing import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, sha256, edge_case_text_strategy

RANKS = queries.BPE_RANKS_FILE
short_bytes = st.text("abeht é", max_size=40).map(str.encode)


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@cache
def encoders(name: str):
    encoder = TextEncoder(resolve_tokenizer_path(name).read_bytes())
    return encoder, make_reference_encoder(encoder.vocabulary.ranks)


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_50k.tiktoken"])
@settings(max_examples=300, deadline=None)
@given(text=edge_case_text_strategy | st.text())
def test_token_ids_match_tiktoken_and_round_trip(name, text):
    encoder, ref_encode = encoders(name)
    assert encoder.round_trip(text) == (ref_encode(text), text.encode())


def test_pre_tokenization_matches_tiktoken_for_all_letters_and_digits():
    encoder, ref_encode = encoders(RANKS)
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # A contraction is a separate pre-token after a letter or digit, but not after a symbol.
    texts = ("'s".join(characters[i : i + 101]) for i in range(0, len(characters), 100))
    assert [
        hex(ord(text[0])) for text in texts if encoder.encode(text) != ref_encode(text)
    ] == []


def test_newer_unicode_characters_are_treated_as_symbols():
    assert PreTokenizer(SPLIT_PATTERN, "")("aéb 1²") == ["aéb", " 1²"]
    assert PreTokenizer(SPLIT_PATTERN, "²-³é-é")("aé!b 1²") == [
        "a",
        "é!",
        "b",
        " 1",
        "²",
    ]
    with pytest.raises(ValueError, match="capturing"):
        PreTokenizer("(a)", "")


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=30),
)
def test_supports_ranks_out_of_merge_order(merged_tokens, text):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, merged_tokens)]
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    encoder = TextEncoder(b"\n".join(lines))
    assert encoder.encode(text) == make_reference_encoder(encoder.vocabulary.ranks)(
        text
    )


@settings(deadline=None)
@given(short_bytes, short_bytes, short_bytes, short_bytes)
def test_incremental_prefix_table_updates_match_full_rebuild(prefix, old, new, suffix):
    vocabulary = encoders(RANKS)[0].vocabulary
    table = PrefixTable(vocabulary, prefix)
    table.append(old + suffix * 3)
    assert table.last == PrefixTable(vocabulary, prefix + old + suffix * 3).last
    table.replace(len(prefix), len(prefix + old), new)
    assert table.last == PrefixTable(vocabulary, prefix + new + suffix * 3).last


def test_replace_reencodes_only_nearby_bytes():
    table = PrefixTable(encoders(RANKS)[0].vocabulary, b"thequickbrownfox" * 1_000)
    assert table.replace(5_000, 5_003, b"lazy") < 100


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text("ab1's!é語 \n\x1c\u3000", max_size=12), min_size=4, max_size=4))
def test_incremental_edit_matches_full_reencoding(parts):
    (encoder, ref_encode), (prefix, old, new, suffix) = encoders(RANKS), parts
    edited = encoder.edit(
        ref_encode(prefix + old + suffix), len(prefix), len(prefix + old), new
    )
    assert edited == ref_encode(prefix + new + suffix)


def test_edit_affects_only_adjacent_words():
    text = "one two three four five"
    assert PreTokenizer(SPLIT_PATTERN, "").reach(text, 9, 11) == (7, 13)
    assert PreTokenizer(".{1,3}", "").reach(text, 9, 11) == (0, len(text))


def test_codec_edits_and_appends_to_stored_token_ids(frame):
    codec, (_, encode) = queries.load_multilingual_codec(), encoders(RANKS)
    cases = [
        ((encode("the quick fox"), 4, 9, "es"), ("the es fox", "the quick foxes")),
        ((encode("é語 b"), -5, 1, None), ("語 b", "é語 b")),
        ((encode("a b"), 99, 0, "c"), ("a bc", "a bc")),
        ((encode("a b"), 1, None, "n"), ("an", "a bn")),
        ((None, None, None, "new"), ("new", "new")),
    ]
    partial_utf8_id = encoders(RANKS)[0].vocabulary.ids[b"\xc3"]
    invalid = [(b"\1\0", 0, 0, ""), (partial_utf8_id, 0, 0, "")]
    df = frame(
        [*(row for row, _ in cases), *invalid],
        "ids binary, low int, high int, new string",
    )
    result_df = df.select(
        codec.edit("ids", "low", "high", "new"), codec.append("ids", "new")
    )
    assert (
        result_df.collect()
        == [tuple(map(encode, texts)) for _, texts in cases] + [(None, None)] * 2
    )


def test_codec_handles_edge_case_rows(corpus):
    codec, (_, ref_encode) = queries.load_multilingual_codec(), encoders(RANKS)
    texts = [*EDGE_CASE_TEXTS, "one"]
    encoded_df = corpus(texts).withColumn("ids", codec.encode("text"))
    result_df = encoded_df.select(
        "doc_id", "ids", token_id_count("ids"), codec.decode("ids")
    )
    assert collect_sorted_tuples(result_df) == [
        (doc_id, ids := ref_encode(text), len(ids) // 4, (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert corpus([]).select(codec.encode("text")).collect() == []


def test_decode_handles_null_truncated_and_unknown_ids(frame):
    ids_df = frame([(None,), (b"\1\0",), (b"\xff\xff\0\0",)], "ids binary")
    decoded = ids_df.select(queries.load_multilingual_codec().decode("ids")).collect()
    assert decoded == [(b"",), (None,), (None,)]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary(b"YQ== 0")


def test_round_trip_query_hashes_match_tiktoken(spark, data_dir, sample_texts):
    _, ref_encode = encoders(RANKS)
    assert collect_sorted_tuples(queries.byte_pair_round_trip(spark, data_dir)) == [
        (doc_id, len(ids := ref_encode(text)) // 4, sha256(ids), sha256(text))
        for doc_id, text in sorted(sample_texts.items())
    ]
