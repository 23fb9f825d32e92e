import os

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from duskline.llm import queries
from duskline.llm.bpe import Tokenizer, Vocabulary
from duskline.llm.tables import tokenizer_file
from tests.llm.brute_force import sha256
from tests.llm.corpora import make_documents_df, to_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    "a",
    "the",
    " ",
    "\n",
    "'",
    "s",
    "ll",
    "1",
    "0",
    "-",
    "=",
    "é",
    "😀",
    "\u2003",
    "<|endoftext|>",
    "<|",
    "漢",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(tokenizer_file())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 401])
        )
    ),
    st.integers(3, 700),
)
def test_chunked_encoding_matches_full_text_encoding(
    library, vocabulary, fragment_counts, chunk_size
):
    text = "".join(fragment * count for fragment, count in fragment_counts) * 3
    chunks = [
        vocabulary.encode(text[start : start + chunk_size])
        for start in range(0, len(text) or 1, chunk_size)
    ]
    assert vocabulary.concatenate(chunks).tolist() == library(text)


def test_encoding_matches_reference_on_unicode_scripts_and_long_whitespace(
    library, vocabulary
):
    characters = (
        chr(code_point)
        for code_point in range(0, 0x32000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    text = (
        "".join(f"{character}'s {character}\n\n" for character in characters)
        + "\n" * 1_100_000
        + "a"
    )
    assert vocabulary.encode(text).tolist() == library(text)


@pytest.mark.parametrize("leaf_chars", [333, 16_384])
def test_encoding_matches_reference_and_round_trips_on_edge_cases(
    spark, awkward, library, leaf_chars
):
    rows = [*awkward, (400, "a😀" * 20_000), (401, "end<|endoftext|> " * 99)]
    tokenizer = Tokenizer(spark, tokenizer_file())
    actual = tokenizer.encode(make_documents_df(spark, rows), leaf_chars).withColumn(
        "text", tokenizer.decode("ids")
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, library(text), text or "") for doc_id, text in rows
    )
    assert tokenizer.encode(make_documents_df(spark, []), leaf_chars).count() == 0


def test_encoding_matches_reference_on_sample(spark, sample, sample_dir, library):
    encoded = [
        (doc_id, np.array(library(text), "<u4"), text) for doc_id, text in sample
    ]
    expected = [
        (doc_id, len(ids), sha256(ids.tobytes()), sha256(text or ""))
        for doc_id, ids, text in encoded
    ]
    assert to_sorted_tuples(
        queries.token_round_trip(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_decode_handles_null_and_truncated_utf8(spark, library):
    token_ids_df = spark.createDataFrame(
        [(None,), (library("😀")[:1],)], "ids array<int>"
    )
    assert token_ids_df.select(
        Tokenizer(spark, tokenizer_file()).decode("ids")
    ).collect() == [(None,), ("\ufffd",)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(
            os.path.join(os.path.dirname(tokenizer_file()), "word_bpe_49k.json")
        )
