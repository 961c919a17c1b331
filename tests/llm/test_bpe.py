"""Tests for the tree-based BPE encoder: parity with tiktoken and encode/decode round trips."""

import random
from hashlib import sha256
from struct import pack

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm import corpus
from tests.support import assert_same_rows, get_physical_plan, tuples
from wardcast.llm import bpe, queries
from wardcast.llm.vocabulary import SPLIT_PATTERN, Vocabulary

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = ["aa", "the", "ing", "  ", "'ll", "00", *"as \n'0=-.é中😀\x1c\x85"]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.standard_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    ),
    st.sampled_from([1, 2, 5, 256]),
)
def test_matches_tiktoken_and_round_trips_for_any_leaf_size(
    vocabulary, library, texts, leaf_bytes
):
    ids = bpe.encode_texts(vocabulary, pa.array(texts), leaf_bytes)
    assert ids.to_pylist() == list(map(library, texts))
    assert bpe.decode_ids(vocabulary, ids).to_pylist() == list(map(str.encode, texts))


@pytest.mark.parametrize("unit", ["a", "=", "-", " ", "\n", "0", "ab", "中", "ha"])
def test_repeated_runs_across_leaf_boundaries_match_tiktoken(vocabulary, library, unit):
    text = f"x {unit * 3001}y"
    assert bpe.encode_texts(vocabulary, pa.array([text]), 256).to_pylist() == [
        library(text)
    ]


def test_encodes_megabyte_text_without_whitespace(vocabulary, library):
    random_letters = "".join(random.Random(0).choices("etaoinshr", k=300_000))
    ids = bpe.encode_texts(vocabulary, pa.array(["a" * 1_000_001, random_letters]), 256)
    assert ids[0].as_py() == library("aaaa") * 250_000 + library("a")
    assert bpe.decode_ids(vocabulary, ids)[1].as_py() == random_letters.encode()


def test_edge_case_documents_round_trip(spark, vocabulary, library):
    rows = [*corpus.make_edge_case_documents(), (99, "<|endoftext|>")]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows)).withColumn(
        "token_ids", lit(1)
    )
    encoded = bpe.encode_documents(docs, vocabulary)
    actual = encoded.select(
        "doc_id", "token_ids", bpe.decoded(col("token_ids"), vocabulary)
    )
    assert_same_rows(
        tuples(actual),
        [(doc_id, library(text or ""), (text or "").encode()) for doc_id, text in rows],
    )
    corpus.assert_conflicting_columns_preserved(encoded)


def test_token_digests_match_tiktoken(spark, small_dir, library):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in corpus.read_sample_rows(
            small_dir, "documents", "doc_id", "text"
        )
        for ids in [library(text)]
    ]
    digests = queries.token_digests(spark, small_dir)
    assert_same_rows(tuples(digests), expected)
    assert (
        get_physical_plan(digests).count("ArrowEvalPython")
        == get_physical_plan(digests).count("encode(")
        == 1
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode_documents(corpus.table(spark, []), vocabulary).collect() == []


def test_rejects_unknown_ids_and_invalid_vocabularies(vocabulary):
    with pytest.raises(IndexError):
        bpe.decode_ids(vocabulary, pa.array([[10**6]]))
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="never form"):
        Vocabulary(BYTE_RANKS | {b"abc": 256})
