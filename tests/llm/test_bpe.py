"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random
from itertools import product

import pytest
import tiktoken
from pyspark.sql import functions as F

from hoplake.llm import queries
from hoplake.llm.bpe import Vocabulary, decode, encode
from hoplake.llm.inputs import load_multilingual_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_parquet_rows,
    table,
    create_texts_df,
    add_conflicting_columns,
)
from tests.test_physical_plans import get_plan_operators

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": dict(vocabulary.ranks)}
    return tiktoken.Encoding("compared", special_tokens={}, **options).encode_ordinary


def assert_matches_tiktoken(spark, vocabulary, texts, **options):
    encoded_df = encode(
        create_texts_df(spark, texts).coalesce(2), vocabulary, **options
    )
    rows_by_id = collect_by_id(
        encoded_df.withColumn("decoded", decode(F.col("token_ids"), vocabulary))
    )
    reference_encoder = make_tiktoken_encoder(vocabulary)
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id].token_ids == reference_encoder(text or "")
        assert rows_by_id[doc_id].decoded == (text or "").encode()


def test_matches_tiktoken_on_edge_cases_and_long_inputs(spark):
    unbroken_text = (
        generate_text(0, 5000).replace(" ", "").replace(".", "").replace("\n", "")
    )
    long_words = [unbroken_text[:size] for size in (255, 256, 257, 20_000)] + [
        "a" * 256,
        " " * 30_001,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *long_words,
        generate_text(1, 100_000, "fr"),
    ]
    assert_matches_tiktoken(spark, load_multilingual_vocabulary(), texts)


@pytest.mark.parametrize("seed", range(2))
def test_matches_tiktoken_with_ties_and_shuffled_ranks_across_blocks(spark, seed):
    rng = random.Random(seed)
    tokens = [
        bytes(token) for size in (2, 3, 4, 5) for token in product(b"ab", repeat=size)
    ]
    ranks = BYTE_VOCABULARY | {
        token: 256 + 2 * n for n, token in enumerate(rng.sample(tokens, 45))
    }
    sizes = [*range(1, 40), 300] * 4
    texts = ["".join(rng.choices("aab", k=size)) for size in sizes]
    assert_matches_tiktoken(spark, Vocabulary(ranks), texts, block_words=7)


def test_round_trip_query_digests_match_tiktoken(spark, sample_dir):
    rows_by_id = collect_by_id(queries.token_round_trip(spark, sample_dir))
    reference_encoder = make_tiktoken_encoder(load_multilingual_vocabulary())
    for document in read_parquet_rows(sample_dir, "documents"):
        token_ids = reference_encoder(document["text"])
        serialized_ids = ",".join(map(str, token_ids))
        digests = [
            hashlib.sha256(x.encode()).hexdigest()
            for x in (serialized_ids, document["text"])
        ]
        assert rows_by_id[document["doc_id"]][1:] == (len(token_ids), *digests)


def test_encode_handles_duplicates_column_conflicts_and_empty_input_without_shuffle(
    spark,
):
    vocabulary = Vocabulary(BYTE_VOCABULARY | {b"ab": 256})
    rows = [(None, "abc"), (None, "abc")]
    docs_df = add_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "token_ids", "kept"
    )
    encoded_df = encode(docs_df, vocabulary, keep=docs_df.columns)
    actual = [(row.token_ids, row.kept, row.notes) for row in encoded_df.collect()]
    assert actual == [([256, 99], "mine", {"k": 1})] * 2
    assert "Exchange" not in get_plan_operators(encoded_df)
    assert encode(docs_df.limit(0), vocabulary).collect() == []


def test_decode_skips_unknown_ids_and_preserves_invalid_utf8(spark):
    ids_df = table(
        spark, [([97, None, 999, -1, 255],), ([],), (None,)], "ids array<int>"
    )
    decoded = ids_df.select(decode(F.col("ids"), Vocabulary(BYTE_VOCABULARY))).collect()
    assert decoded == [(b"a\xff",), (b"",), (None,)]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_VOCABULARY | {b"ab": 7}, BYTE_VOCABULARY | {b"ab": -1}]
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        Vocabulary(ranks)
