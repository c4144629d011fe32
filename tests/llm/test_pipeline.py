"""Per-stage and end-to-end tests for the corpus pipeline. The password is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hoplake.llm.bpe import decode
from hoplake.llm.inputs import load_multilingual_vocabulary
from hoplake.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)


def document(doc_id, text, lang="en", source="b"):
    return doc_id, text, lang, source, len(text or "")


def test_each_stage_applies_its_transform_and_preserves_clean_documents(spark):
    doc_specs = enumerate([("en", "a"), ("de", "b"), ("fr", "c")] * 20)
    clean_rows = [
        document(n, generate_text(n, 80, lang), lang, source)
        for n, (lang, source) in doc_specs
    ]
    long_text = generate_text("long", 50_000)
    rows = [
        *clean_rows,
        clean_rows[0],
        document(100, long_text),
        document(101, f"{long_text} the"),
    ]
    rows += [
        document(
            102,
            f"{generate_text('leak', 40)} password=madeUp123 {generate_text('on', 9)}",
            source="c",
        )
    ]
    rows += [
        document(103, generate_text("unlabelled", 40, "de"), None, None),
        document(104, clean_rows[3][1]),
    ]
    rows += [document(200 + n, EDGE_CASE_TEXTS[n]) for n in (0, 1, 2, 5)]
    conflicting_columns = (
        "score",
        "secrets",
        "size",
        "copies",
        "document",
        "token_ids",
        "identity",
    )
    docs_df = add_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), *conflicting_columns
    )

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.collect())
    identified, deduplicated, redacted, mixed, encoded = stage_outputs

    expected_ids = [*range(60), 100, 102, 103]
    assert sorted(row.doc_id for row in identified) == sorted(
        [*expected_ids, 0, 101, 104]
    )
    assert sorted(row.doc_id for row in deduplicated) == expected_ids
    redacted_by_id = {row.doc_id: row for row in redacted}
    assert [redacted_by_id[n][:5] for n in range(60)] == clean_rows
    assert redacted_by_id[103].lang == "de"
    assert "password=[REDACTED] " in redacted_by_id[102].text
    assert redacted_by_id[102].n_chars == len(redacted_by_id[102].text)
    copy_counts = Counter(row.doc_id for row in mixed)
    assert 1 < max(copy_counts.values()) <= 3
    assert all(
        row == redacted_by_id[row.doc_id] and row[name] == "mine"
        for row in mixed
        for name in conflicting_columns
    )
    assert all(
        row.is_lossless and row.n_tokens == len(row.token_ids) for row in encoded
    )
    decoded_df = docs_df.select(
        decode(F.col("token_ids"), load_multilingual_vocabulary()).cast("string")
    )
    assert Counter(text for (text,) in decoded_df.collect()) == Counter(
        row.text for row in mixed
    )


def test_drops_mislabelled_texts_regardless_of_length_or_duplicates(spark):
    clean_rows = [
        document(n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["en", "de"] * 10)
    ]
    # The gibberish and the incorrect language labels are synthetic.
    mislabelled_texts = [
        "привет мир",
        "qzxj vkqw jjxz",
        "שלום עולם " * 30_000,
        *["γεια σου κόσμε"] * 3,
    ]
    rows = [
        *clean_rows,
        *(document(100 + n, text) for n, text in enumerate(mislabelled_texts)),
    ]
    rows += [
        document(200, mislabelled_texts[-1], None),
        document(201, mislabelled_texts[-1], "de"),
    ]
    result_df = corpus_pipeline.identify_languages(
        spark, table(spark, rows, DOCUMENT_SCHEMA), "unused"
    )
    assert sorted(result_df.collect()) == clean_rows


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_run_handles_empty_input_and_edge_case_texts_with_null_metadata(
    spark, tmp_path, texts
):
    rows = [(None, text, None, None, None) for text in texts]
    table(spark, rows, DOCUMENT_SCHEMA).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts_with_letters = [text for text in texts if any(map(str.isalpha, text or ""))]
    assert [row.is_lossless for row in encoded] == [True] * len(texts_with_letters)
