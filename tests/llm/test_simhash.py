"""Test SimHash fingerprints, the covering code and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hoplake.llm import queries
from hoplake.llm.covering import BLOCK_CODES, Anchors
from hoplake.llm.inputs import DOCUMENTS
from hoplake.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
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
from tests.test_physical_plans import get_physical_plan


def plain_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(x).encode(), 42) for x in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def test_simhash_matches_reference_for_edge_cases_ties_and_multi_chunk_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "four words two shingles",
        generate_text(0, 400_000),
        "a" + " " * 2**21 + "b",
    ]
    actual = create_texts_df(spark, texts).select(simhash(F.col("text"))).collect()
    assert [value for (value,) in actual] == list(
        to_signed_int64(list(map(plain_simhash, texts)))
    )


def test_block_codes_are_perfect_and_total_64_bits():
    assert sum(code.length for code in BLOCK_CODES) == 64
    for code in BLOCK_CODES:
        bits = [1 << i for i in range(code.length)]
        errors = [
            sum(subset)
            for weight in range(code.radius + 1)
            for subset in combinations(bits, weight)
        ]
        assert sorted(code.syndromes(np.array(errors))) == list(
            range(2**code.check_bits)
        )


def test_probed_anchors_equal_primary_anchors_of_hamming_neighbours():
    anchors = Anchors(2)
    bits = [1 << i for i in range(64)]
    flip_masks = to_signed_int64(
        [sum(subset) for weight in range(3) for subset in combinations(bits, weight)]
    )
    rng = random.Random(0)
    fingerprints = to_signed_int64(
        [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(50))]
    )
    indices, probed_anchors = anchors.around(fingerprints)
    for i, fingerprint in enumerate(fingerprints):
        assert sorted(probed_anchors[indices == i]) == sorted(
            set(anchors.homes(fingerprint ^ flip_masks))
        )


@pytest.mark.parametrize(
    ("distance", "crowd"), [(0, 1024), (2, 1024), (2, 5), (3, 1024)]
)
def test_finds_each_pair_within_hamming_distance_once(
    spark, as_if_large, distance, crowd
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(500)
    }
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints_df = table(
        spark,
        [(int(value),) for value in to_signed_int64(list(fingerprints))],
        "fingerprint long",
    )
    actual = find_similar_fingerprints(fingerprints_df, distance, crowd).collect()
    assert sorted(map(sorted, actual)) == sorted(
        sorted(to_signed_int64(pair)) for pair in expected
    )


def test_simhash_components_query_matches_brute_force(spark, sample_dir):
    documents = sorted(
        read_parquet_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    fingerprints = np.array(
        [plain_simhash(row["text"]) for row in documents], np.uint64
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    labels = np.array([row["doc_id"] for row in documents])
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, labels.max()).min(1),
            labels,
        )
    ids = [row["doc_id"] for row in documents]
    hex_fingerprints = [f"{value:016x}" for value in fingerprints]
    expected = list(zip(ids, hex_fingerprints, labels, strict=True))
    assert sorted(queries.simhash_components(spark, sample_dir).collect()) == expected


def test_removes_exact_and_near_duplicates_including_null_ids(spark, as_if_large):
    long_text = generate_text(1, 20_000)
    rows = [(n, "A text with many copies") for n in range(100, 30_000)]
    rows += [(9, long_text), (5, f"{long_text} more"), (None, long_text.upper())]
    rows += [(1, "twice the same row")] * 2 + [
        (1, "that id again"),
        (None, "x"),
        (None, "x"),
    ]
    rows += [(3, None), (2, " "), (4, "")]
    docs_df = add_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "identity", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row.text[:18], row.doc_id, row.identity) for row in deduplicated_df.collect()
    ) == sorted(
        (text[:18], doc_id, "mine")
        for doc_id, text in [
            rows[0],
            (5, long_text),
            rows[-7],
            rows[-6],
            (None, "x"),
            (2, " "),
        ]
    )


def test_shuffles_document_text_only_once(spark, sample_dir, as_if_large):
    plan = get_physical_plan(drop_near_duplicates(DOCUMENTS.read(spark, sample_dir)))
    shuffle_column_counts = re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    assert sum(int(column_count) > 4 for column_count in shuffle_column_counts) == 1


def test_handles_empty_input(spark):
    assert collect_by_id(find_near_duplicate_groups(create_texts_df(spark, []))) == {}
