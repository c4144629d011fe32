"""Tests for the recurrent network and toxicity scoring. The insults are made-up words."""

import random

import numpy as np
import pytest

from hoplake.llm import queries, recurrent, toxicity
from hoplake.llm.toxicity import (
    NetworkConfig,
    TrainingConfig,
    score_toxicity,
    train_toxicity_model,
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

INSULTS = ["grobnak", "grobnaks", "vuzzle", "mudwump"]
LABEL_SCHEMA = "doc_id long, toxic int"


def insert_insult(text, insult, position):
    words = text.split(" ")
    return " ".join([*words[:position], insult, *words[position:]])


def collect_toxicity_scores(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(create_texts_df(spark, texts), model).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_text(seed, rng.choice([5, 60, 200])) for seed in range(400)]
    texts[::4] = [
        insert_insult(text, rng.choice(INSULTS), rng.randrange(60))
        for text in texts[::4]
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(401)]
    labels += [(0, 1), (1, None), (None, 1), (999, 1)]
    docs_df = add_conflicting_columns(
        create_texts_df(spark, [*texts, None]), "label", "draw", "toxic"
    )
    return train_toxicity_model(docs_df, table(spark, labels, LABEL_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 5]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = recurrent.logits_with_backward(weights, inputs, mask)[1](
        d_logits
    )
    for values, gradient in [
        *((weights[x], gradients[x]) for x in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(recurrent.logits(weights, inputs, mask) @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_insults_at_any_position_and_with_unseen_spelling(spark, model):
    clean_text = generate_text("unseen", 100)
    texts = [insert_insult(clean_text, "vuzzle", position) for position in range(101)]
    assert (
        min(
            collect_toxicity_scores(
                spark, model, [*texts, insert_insult(clean_text, "GROBNAKISH!!", 50)]
            )
        )
        > 0.5
    )
    assert (
        max(
            collect_toxicity_scores(
                spark, model, [generate_text(f"unseen {n}", 100) for n in range(50)]
            )
        )
        < 0.5
    )


def test_detects_insult_at_end_of_multi_chunk_text(spark, model):
    clean_text = " ".join([generate_text(1, 60)] * 4000)
    clean_score, toxic_score = collect_toxicity_scores(
        spark, model, [clean_text, f"{clean_text} mudwump"]
    )
    assert clean_score < 0.5 < toxic_score


def test_handles_edge_case_texts_duplicates_conflicting_columns_and_empty_input(
    spark, model
):
    docs_df = add_conflicting_columns(
        create_texts_df(spark, EDGE_CASE_TEXTS * 2), "score"
    )
    scores = [row.score for row in score_toxicity(docs_df.coalesce(1), model).collect()]
    assert scores[:3] == [0, 0, 0]
    assert all(0 <= score < 0.5 for score in scores)
    assert scores == pytest.approx(
        collect_toxicity_scores(spark, model, EDGE_CASE_TEXTS) * 2, abs=1e-5
    )
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_prediction_is_constant_with_single_class_or_no_labels(spark, labels, verdict):
    model = train_toxicity_model(
        create_texts_df(spark, ["a"]), table(spark, labels, LABEL_SCHEMA)
    )
    assert [
        score > 0.5 for score in collect_toxicity_scores(spark, model, ["a", "b c"])
    ] == [verdict] * 2


def test_training_sample_has_distinct_untruncated_texts_within_limits(
    spark, monkeypatch
):
    samples = []
    monkeypatch.setattr(toxicity, "fit", lambda *args: samples.extend(args[:2]))
    texts = [f"{doc_id:010}" for doc_id in range(200)] + ["copy"] * 30 + ["x" * 500]
    labels_df = table(
        spark, [(doc_id, int(doc_id >= 200)) for doc_id in range(231)], LABEL_SCHEMA
    )
    training_config = TrainingConfig(sample_docs=40, sample_bytes=305)
    train_toxicity_model(
        create_texts_df(spark, texts), labels_df, NetworkConfig(), training_config
    )
    assert [len(text) for text in samples[0]] == [10] * 30
    assert samples[1] == [b"copy"]


def test_meets_per_class_recall_on_held_out_documents(spark, large_sample_dir):
    predictions = collect_by_id(queries.toxicity_scores(spark, large_sample_dir))
    labelled_rows = [
        (x["toxic"], predictions[x["doc_id"]])
        for x in read_parquet_rows(large_sample_dir, "labels")
    ]
    for label, min_recall in ((0, 0.98), (1, 0.9)):
        held_out = [
            row for toxic, row in labelled_rows if row.held_out and toxic == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > min_recall
