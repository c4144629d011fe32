"""Tests for mixing sources to target weights."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from hoplake.llm import expected_sql, queries
from hoplake.llm.mixing import (
    cyclic_weights,
    explode_copies,
    named_weights,
    plan_mix,
    compute_source_targets,
)
from tests.llm.corpus import (
    assert_columns_match_sql,
    read_parquet_rows,
    table,
    add_conflicting_columns,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def compute_reference_allocation(sizes, weights, budget, max_copies=3):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        over_cap = {
            name
            for name, weight in uncapped.items()
            if weight * scale > max_copies * sizes[name]
        }
        if not over_cap:
            return capped | {name: weight * scale for name, weight in uncapped.items()}
        capped |= {name: max_copies * sizes[name] for name in over_cap}


def assert_mixed_by_cycle(rows, sources):
    rows_by_source = defaultdict(list)
    for row, source in zip(rows, sources, strict=True):
        rows_by_source[source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    targets = compute_reference_allocation(sizes, weights, sum(sizes.values()))
    for name, source_rows in rows_by_source.items():
        rate = targets[name] / (sizes[name] or 1)
        assert all(row.target == pytest.approx(targets[name]) for row in source_rows)
        assert {row.source_size for row in source_rows} == {sizes[name]}
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - targets[name]) <= max(row.size for row in source_rows)


@pytest.mark.parametrize("share", [0.3, 2.5, 9])
def test_source_targets_match_reference_allocation(spark, as_if_large, share):
    rng = random.Random(1)
    rows = [
        (f"s{n}", rng.choice([0, 5, 5, 80, 4000]), rng.randrange(4) / 2)
        for n in range(60)
    ]
    sizes, weights = ({row[0]: row[i] for row in rows} for i in (1, 2))
    budget = share * sum(sizes.values())
    sources_df = table(spark, rows, "source string, source_size long, weight double")
    actual = {
        row.source: row.target
        for row in compute_source_targets(sources_df, budget, 3).collect()
    }
    assert actual == pytest.approx(compute_reference_allocation(sizes, weights, budget))


def test_mix_of_skewed_and_edge_case_sources_is_independent_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(2)
    sources = ["hot"] * 9 + ["", "Z", "\uffee", "😀", None]
    rows = [
        (n, rng.choice(sources), "w " * rng.choice([0, 3, 3, 40])) for n in range(3000)
    ]
    rows += [
        (-1, "tiny", "two words"),
        (-2, "mute", None),
        (None, "Z", "w\n" * 200_000),
    ]
    input_dfs = table(spark, rows, SOURCE_DOCUMENT_SCHEMA), table(
        spark, rows[::-1], SOURCE_DOCUMENT_SCHEMA
    ).repartition(5)
    plans = [
        plan_mix(docs_df, cyclic_weights([1, 2, 3])).collect() for docs_df in input_dfs
    ]
    assert Counter(plans[0]) == Counter(plans[1])
    assert_mixed_by_cycle(plans[0], [row.source for row in plans[0]])


def test_source_with_heavily_duplicated_document_meets_target(spark, as_if_large):
    rows = [(n, "ab"[n % 2], "w " * (1 + n % 7), 0) for n in range(4000)]
    rows += [(None, "a", "over and over", n % 3) for n in range(2000)] + rows[:50]
    schema = f"{SOURCE_DOCUMENT_SCHEMA}, place long"
    input_dfs = table(spark, rows, schema), table(
        spark, rows[::-1], schema
    ).repartition(5)
    plans = [
        plan_mix(docs_df, cyclic_weights([1, 2, 3])).collect() for docs_df in input_dfs
    ]
    assert Counter(plans[0]) == Counter(plans[1])
    assert Counter(row[:4] for row in plans[0]) == Counter(rows)
    assert_mixed_by_cycle(plans[0], [row.source for row in plans[0]])


def test_sampling_offset_makes_copy_counts_unbiased(spark):
    rows = [(n, f"source {n}", "word") for n in range(2000)]
    plan_df = plan_mix(
        table(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        named_weights({}, default=1),
        share=1.25,
    )
    copy_counts = Counter(row.copies for row in plan_df.collect())
    assert set(copy_counts) == {1, 2}
    assert copy_counts[2] == pytest.approx(500, abs=70)


def test_source_mix_query_meets_targets(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert_columns_match_sql(rows, expected_sql.SOURCE_SIZES, sample_dir)
    source_by_id = {
        row["doc_id"]: row["source"]
        for row in read_parquet_rows(sample_dir, "documents")
    }
    assert_mixed_by_cycle(rows, [source_by_id[row.doc_id] for row in rows])
    assert all(row.taken == row.copies * row.size for row in rows)


def test_counts_duplicate_rows_and_preserves_conflicting_columns(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (2, "b", "x y z w"), (3, None, "x y z w")]
    docs_df = add_conflicting_columns(
        table(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        "identity",
        "plan",
        "size",
        "weight",
        "block",
    )
    mixed = explode_copies(
        plan_mix(docs_df, named_weights({"a": 2, None: 1}))
    ).collect()
    assert sorted((x.doc_id, x.copy_no) for x in mixed) == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        (3, 1),
    ]
    assert {(row.identity, row.plan, row.weight, row.block) for row in mixed} == {
        ("mine",) * 4
    }


def test_handles_empty_input(spark):
    assert (
        plan_mix(
            table(spark, [], SOURCE_DOCUMENT_SCHEMA), cyclic_weights([1])
        ).collect()
        == []
    )
