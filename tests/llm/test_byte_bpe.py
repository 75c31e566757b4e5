"""Tests that byte-level BPE encoding matches tiktoken and that decoding restores the input."""

import random

import pytest
import tiktoken
from pyspark.errors import PythonException

from cardledger.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    round_trip,
)
from cardledger.llm.queries import load_default_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(result_df, vocabulary):
    reference_encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    for row in result_df.collect():
        assert row.token_ids == reference_encode(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_matches_tiktoken_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    vocabulary = load_default_vocabulary()
    characters = [
        *map(chr, [*range(0x250), *range(0x2000, 0x2070), 0x3000, 0x6771, 0x1F642])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "I'll say it's THEY'RE  \n\n  <|endoftext|> 2027",
        generate_text(1, 50_000),
    ]
    texts += ["".join(rng.choices([*characters, *" " * 99], k=500)) for _ in range(50)]
    texts += [
        "".join(rng.choices("etaoin", k=length)) for length in [*range(530), 5000]
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    result_df = decode(encode(docs_df, vocabulary), vocabulary)
    assert result_df.columns == [*docs_df.columns, "token_ids", "decoded"]
    assert_matches_tiktoken(result_df, vocabulary)


def test_merges_leftmost_on_ties_and_supports_arbitrary_rank_order(spark):
    rng = random.Random(1)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(80)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = [
        "".join(rng.choices("ab", k=length))
        for length in [*range(12)] * 20 + [300, 900]
    ]
    assert_matches_tiktoken(
        round_trip(documents(spark, enumerate(texts)), vocabulary), vocabulary
    )


def test_decode_handles_null_and_rejects_unknown_ids(spark):
    vocabulary = Vocabulary({bytes([byte]): byte for byte in range(256)})
    tokens_df = spark.createDataFrame(
        [(None,), ([104, 255],)], "token_ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in decode(tokens_df, vocabulary).collect()] == [
        b"",
        b"h\xff",
    ]
    with pytest.raises(PythonException):
        decode(spark.sql("SELECT array(256) AS token_ids"), vocabulary).collect()


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
