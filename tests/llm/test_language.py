"""Tests for language identification."""

import re
from collections import Counter

import numpy as np
import pytest

from hoplake.llm import queries
from hoplake.llm.batches import extend_hashes
from hoplake.llm.language import (
    NgramHasher,
    identify_language,
    filter_by_leave_one_out_confidence,
    filter_by_language_confidence,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_parquet_rows,
    table,
    create_texts_df,
    add_conflicting_columns,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 150, lang), lang)
    for lang in ("en", "de", "fr")
    for seed in range(8)
]


def compute_reference_counts(text, hasher):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f"\0{word}\0"
        for start in range(len(padded)):
            hashes = np.ones(1, np.uint32)
            for end, character in enumerate(
                padded[start : start + hasher.longest], start + 1
            ):
                hashes = extend_hashes(hashes, np.uint32(ord(character)))
                if padded[start:end] != "\0":
                    counts[int(hashes[0]) >> (32 - hasher.bits)] += 1
    return counts


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(
            spark, [*TRAINING_ROWS, ("abc", None), (None, "xx")], LABELLED_TEXT_SCHEMA
        )
    )


@pytest.mark.parametrize("portion", [1, 7, 2**17])
def test_ngram_counts_are_independent_of_chunk_size(portion):
    hasher = NgramHasher(portion=portion)
    texts = ["", "A", "Éa, b2c!  ", generate_text(0, 40, "de"), "?"]
    actual = [Counter() for _ in texts]
    for counts in hasher.count(texts):
        for row_index, bucket, count in zip(*counts, strict=True):
            actual[row_index][bucket] += count
    assert actual == [compute_reference_counts(text, hasher) for text in texts]


def test_score_matches_naive_bayes_posterior(spark, model):
    texts, hasher = ["ou", "in ge", "e"], model.hasher
    training_counts = [
        compute_reference_counts(
            " ".join(text for text, lang in TRAINING_ROWS if lang == language), hasher
        )
        for language in model.languages
    ]
    for row in identify_language(create_texts_df(spark, texts), model).collect():
        counts = compute_reference_counts(row.text, hasher).items()
        log_likelihoods = [
            sum(
                n * np.log(lang_counts[x] / lang_counts.total() + 1e-7)
                for x, n in counts
            )
            for lang_counts in training_counts
        ]
        likelihoods = np.exp(np.array(log_likelihoods) / hasher.longest)
        assert row.lang_pred == model.languages[likelihoods.argmax()]
        assert row.score == pytest.approx(
            likelihoods.max() / likelihoods.sum(), rel=1e-4
        )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    predictions = collect_by_id(queries.predicted_languages(spark, sample_dir))
    held_out = [
        x
        for x in read_parquet_rows(sample_dir, "documents")
        if predictions[x["doc_id"]].held_out
    ]
    assert len(held_out) > len(predictions) / 4
    assert (
        np.mean([predictions[x["doc_id"]].lang_pred == x["lang"] for x in held_out])
        > 0.98
    )


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark, model):
    long_text = f"{generate_text(1, 40_000, 'de')} {generate_text(1, 100_000, 'fr')}"
    docs_df = add_conflicting_columns(
        create_texts_df(spark, [*EDGE_CASE_TEXTS, long_text]), "score", "lang_pred"
    )
    rows = identify_language(docs_df.union(docs_df), model).collect()
    assert rows[: len(rows) // 2] == rows[len(rows) // 2 :]
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {0, 1, 2, 5}
    assert all(0 <= row.score <= 1 and row.Result == "mine" for row in rows)
    assert rows[-1].lang_pred == "fr"
    assert identify_language(docs_df.limit(0), model).collect() == []


def test_filter_drops_unknown_scripts_and_non_alphabetic_texts_and_sets_labels(
    spark, model
):
    rows = [
        (generate_text(99, 30, "de"), "en"),
        (generate_text(99, 30), None),
        ("привет мир", "en"),
        ("1", "en"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows, LABELLED_TEXT_SCHEMA), "prediction", "score"
    )
    filtered_df = filter_by_language_confidence(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [(x.lang, x.prediction) for x in filtered_df.collect()] == [
        ("de", "mine"),
        ("en", "mine"),
    ]


def test_leave_one_out_score_matches_model_trained_without_text(
    spark, model, as_if_large
):
    (baseline,) = identify_language(create_texts_df(spark, ["e e e"]), model).collect()
    docs_df = table(
        spark, [*TRAINING_ROWS, ("e e e", "en"), ("e e e", "de")], LABELLED_TEXT_SCHEMA
    )
    for margin, expected in [(-1e-5, [baseline.lang_pred] * 2), (1e-5, [])]:
        filtered_df = filter_by_leave_one_out_confidence(
            docs_df, baseline.score + margin, hasher=NgramHasher(portion=4)
        )
        assert [
            row.lang for row in filtered_df.filter("text = 'e e e'").collect()
        ] == expected


def test_leave_one_out_treats_rare_ngrams_as_unknown_and_keeps_single_document_language(
    spark,
):
    # The mislabelled rows are intentional. Smoothing is scaled to suit this small corpus.
    valid_rows = [*TRAINING_ROWS, ("γεια σου κόσμε", "el")]
    rows = [*valid_rows, ("привет мир", "en"), ("мир привет", "en")]
    docs_df = add_conflicting_columns(
        table(spark, rows, LABELLED_TEXT_SCHEMA), "text_hash", "repeats"
    )
    filtered_df = filter_by_leave_one_out_confidence(docs_df, smoothing=1e-4)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row[:2] for row in filtered_df.collect()) == sorted(valid_rows)


def test_breaks_ties_by_language_order(spark):
    docs_df = table(spark, [("same", "b"), ("same", "a")], LABELLED_TEXT_SCHEMA)
    rows = identify_language(docs_df, train_language_model(docs_df)).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("a", 0.5)}
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(docs_df, max_languages=1)


def test_model_without_labels_predicts_undetermined_and_keeps_alphabetic_texts(spark):
    docs_df = table(spark, [("words", None), ("", None)], LABELLED_TEXT_SCHEMA)
    model = train_language_model(docs_df)
    assert {row.lang_pred for row in identify_language(docs_df, model).collect()} == {
        "und"
    }
    assert filter_by_language_confidence(docs_df, model).collect() == [("words", None)]
