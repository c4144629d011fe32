"""Tests for quality counts against SQL and the false rejection bound of calibrated cutoffs."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hoplake.llm import expected_sql, queries
from hoplake.llm.inputs import DOCUMENTS, LABELS
from hoplake.llm.quality import (
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    measure_quality,
)
from hoplake.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    generate_text,
    table,
    create_texts_df,
    add_conflicting_columns,
)
from tests.rows import collect_multiset, write_parquet
from tests.test_physical_plans import get_physical_plan

SINGLE_NOISE_RULE = {"noise": ("noise", "whole", 1.0)}
SIGNAL_SCHEMA = "stratum string, noise double, is_good boolean"


def create_signals_df(spark, rows):
    return table(spark, rows, SIGNAL_SCHEMA).withColumns(
        {"whole": F.lit(1), "base_failed": F.lit(False)}
    )


def calibrate(holdout_df, **options):
    return calibrate_cutoffs(
        holdout_df,
        F.col("is_good"),
        F.col("stratum"),
        rules=SINGLE_NOISE_RULE,
        **options,
    )


def test_counts_match_sql_for_edge_case_repetitive_and_long_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a", "a", "b", "1", "11", "a\x01", "é#", " ", " ", " ", "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(0, 100_000),
        "the same line\n" * 30_000,
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_parquet(tmp_path / "documents.parquet", rows)
    result_df = measure_quality(DOCUMENTS.read(spark, str(tmp_path)))
    assert_columns_match_sql(result_df.collect(), expected_sql.QUALITY_COUNTS, tmp_path)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_quality_verdicts_query_matches_sql_and_rejects_base_failures(
    spark, sample_dir
):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert_columns_match_sql(rows, expected_sql.QUALITY_COUNTS, sample_dir)
    verdicts = {(row.base_failed, row.kept) for row in rows}
    assert verdicts == {(True, False), (False, False), (False, True)}


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 10), (10, 10), (40, 1000), (700, 20_000)]
    cdf = binomial_cdf(F.col("k"), F.col("n"), 0.05)
    for k, n, actual in (
        table(spark, cases, "k long, n long").withColumn("p", cdf).collect()
    ):
        expected = Fraction(
            sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-8)


def test_false_rejection_bound_holds_across_many_strata(spark, as_if_large):
    """The classes overlap, so minimizing errors alone would reject half of the good documents."""
    rng = random.Random(1)
    rows = [(f"s{n}", rng.random(), True) for n in range(100) for _ in range(300)]
    rows += [
        (f"s{n}", rng.uniform(0.5, 1), False) for n in range(100) for _ in range(600)
    ]
    factors = [percent / 100 for percent in range(50, 101)]
    cutoffs = calibrate(
        create_signals_df(spark, rows), max_false_rejection=0.2, factors=factors
    ).collect()
    assert len(cutoffs) == 100
    assert all(
        0.8 <= row.factor < 0.97 and row.p_value <= 0.05 / 100 for row in cutoffs
    )


def test_calibrates_per_stratum_and_skips_small_strata(spark):
    rows = [
        ("low", 1.0, True),
        ("low", 3.0, False),
        (None, 3.0, True),
        (None, 5.0, False),
    ] * 100
    rows += [("few", 1.0, True), ("few", 9.0, False)] * 10 + [("low", 2.0, None)]
    docs_df = add_conflicting_columns(
        create_signals_df(spark, rows), "factor", "kept", "exceeded"
    )
    cutoffs_df = materialize(calibrate(docs_df, factors=[2, 4, 6]))
    assert set(collect_multiset(cutoffs_df, "stratum", "factor", "good")) == {
        ("low", 2, 100),
        (None, 4, 100),
    }
    verdicts_df = apply_cutoffs(
        docs_df, cutoffs_df, F.col("stratum"), SINGLE_NOISE_RULE
    )
    assert collect_multiset(
        verdicts_df.filter("NOT kept"), "stratum", "noise", "reason", "factor"
    ) == {
        ("low", 3, "noise", "mine"): 100,
        (None, 5, "noise", "mine"): 100,
    }


def test_cutoffs_generalize_to_unseen_documents(spark, large_sample_dir):
    docs_df, labels_df = (
        source.read(spark, large_sample_dir) for source in (DOCUMENTS, LABELS)
    )
    labelled_df = materialize(
        measure_quality(docs_df.join(labels_df, "doc_id").repartition(8)).drop("text")
    )
    holdout_df = labelled_df.filter("doc_id % 2 = 0")
    cutoffs_df = calibrate_cutoffs(holdout_df, F.col("quality") == 1, F.col("lang"))
    unseen_df = labelled_df.filter("doc_id % 2 = 1 AND NOT base_failed")
    counts = collect_multiset(
        apply_cutoffs(unseen_df, cutoffs_df, F.col("lang")), "quality", "kept"
    )
    assert counts[1, False] < 0.01 * counts[1, True]
    assert counts[0, True] < 0.1 * counts[0, False]


def test_handles_empty_input_and_empty_calibration_set(spark):
    docs_df = measure_quality(
        add_conflicting_columns(
            create_texts_df(spark, [generate_text(0, 60), None] * 2), "n_words"
        )
    )
    cutoffs_df = calibrate_cutoffs(docs_df.limit(0), F.lit(True), F.lit("all"))
    verdicts_df = apply_cutoffs(docs_df, cutoffs_df, F.lit("all"))
    assert collect_multiset(verdicts_df, "n_words", "kept") == {
        (60, True): 2,
        (0, False): 2,
    }
    assert apply_cutoffs(docs_df.limit(0), cutoffs_df, F.lit("all")).collect() == []


def test_duplicate_rows_do_not_inflate_calibration_sample(spark, tmp_path):
    rows = [(1, generate_text(1, 80), "en")] * 300 + [
        (2, f"{generate_text(2, 80)} {'#' * 60}", "en")
    ]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(1, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    verdicts = queries.quality_verdicts(spark, str(tmp_path)).collect()
    assert [row.kept for row in verdicts] == [True] * len(rows)
