"""Check operators that avoid data skew and cross joins against brute-force implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from hoplake.frames import create_local_df
from hoplake.functions.keys import fingerprint
from hoplake.operators.components import connected_components
from hoplake.operators.joins import (
    with_round_robin_salt,
    find_hot_key_hashes,
    join_null_safe,
    join_summary,
)
from hoplake.operators.listings import daily_listings
from hoplake.operators.nearest import find_nearest_neighbours
from hoplake.operators.ranking import lower_medians, with_running_totals
from hoplake.operators.similar_texts import find_similar_texts
from hoplake.reports.duplicates import near_duplicates
from hoplake.reports.maps import hotspot_regions
from hoplake.schema import (
    DATED_RECORD_SCHEMA,
    FINGERPRINT_SCHEMA,
    RECORD_SCHEMA,
    columns,
    text_columns,
)
from hoplake.scratch import materialize
from hoplake.sources.inputs import SNAPSHOTS
from hoplake.sql_parts import DAILY_LISTINGS_CTE
from tests.comparison import assert_matches_sql
from tests.rows import collect_multiset, create_df, make_point_record

KEY_VALUE_SCHEMA = columns(key=StringType(), value=LongType())
EDGE_SCHEMA = columns(node=LongType(), neighbour=LongType())
POINT_SCHEMA = columns(id=StringType(), latitude=DoubleType(), longitude=DoubleType())
TEXT_SCHEMA = columns(key=LongType(), text=StringType())


def distance_km(point_1, point_2):
    (lat_1, lon_1), (lat_2, lon_2) = point_1, point_2
    lat_term, lon_term = (
        math.sin(math.radians(delta) / 2) ** 2
        for delta in (lat_2 - lat_1, lon_2 - lon_1)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(lat_1)) * math.cos(math.radians(lat_2)) * lon_term
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def jitter_coordinates(rng, latitude, longitude, max_offset):
    wrapped_longitude = (
        longitude + rng.uniform(-max_offset, max_offset) + 180
    ) % 360 - 180
    return (
        min(latitude + rng.uniform(-max_offset, max_offset), 89.9999),
        wrapped_longitude,
    )


def misspell(rng, text, alphabet="ab😀"):
    for _ in range(rng.randint(0, 3)):
        index = rng.randint(0, len(text))
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randint(0, 1) :]
        )
    return text


def generate_skewed_groups(seed):
    rng = random.Random(seed)
    keys = ["hot"] * 10 + [None, None, "a", "b", "z"]
    return [(rng.choice(keys), value) for value in rng.sample(range(-500, 500), 400)]


def test_running_totals_carry_across_blocks(spark, as_if_large):
    rows = generate_skewed_groups(1)
    value = F.col("value")
    totals_df = with_running_totals(
        create_local_df(spark, rows, KEY_VALUE_SCHEMA),
        ["key"],
        [value.desc()],
        {"so_far": value},
        {"all": value},
    )
    expected = set()
    for key in {key for key, _ in rows}:
        values = sorted(
            (value for row_key, value in rows if row_key == key), reverse=True
        )
        expected |= {
            (key, *step, sum(values)) for step in zip(values, accumulate(values))
        }
    assert collect_multiset(totals_df, *totals_df.columns) == dict.fromkeys(expected, 1)


def test_lower_medians_with_duplicate_values(spark, as_if_large):
    rows = [(key, value // 20) for key, value in generate_skewed_groups(2)] + [
        ("two", 1),
        ("two", 9),
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    actual = lower_medians(
        create_local_df(spark, rows, KEY_VALUE_SCHEMA), ["key"], "value"
    ).collect()
    assert len(actual) == len(groups)
    assert set(actual) == {
        (key, statistics.median_low(x), len(x)) for key, x in groups.items()
    }


def test_fingerprints_distinguish_rows_with_identical_concatenation(spark):
    values = [None, "", "a", "aa", "\0"]
    df = create_local_df(spark, product(values, repeat=3), text_columns("x", "y", "z"))
    for hash_field in FINGERPRINT_SCHEMA.names:
        assert (
            df.select(fingerprint(df.columns)[hash_field]).distinct().count()
            == len(values) ** 3
        )


def test_detects_only_hot_keys(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000).alias("key")
    df = spark.range(60_000).select(key)
    hot_df = df.filter(F.xxhash64("key").isin(find_hot_key_hashes(df, ["key"], 2000)))
    assert hot_df.distinct().collect() == [(-1,)]
    assert find_hot_key_hashes(df.filter("key != -1"), ["key"], 2000) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_spreads_duplicate_rows_across_tasks(spark, as_if_large, how):
    id_col = F.col("id")
    key = (
        F.when(id_col % 3 == 0, 0)
        .when(id_col % 3 == 1, id_col % 500)
        .cast("int")
        .alias("key")
    )
    df = spark.range(0, 150_000, 1, 1).select(key)
    summary_df = spark.range(0, 500, 2).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )

    joined_df = join_summary(df, summary_df, ["key"], how)
    baseline_df = join_null_safe(df, summary_df, ["key"], how)
    actual, expected = (
        result.groupBy(*result.columns).count().collect()
        for result in (joined_df, baseline_df)
    )
    assert set(actual) == set(expected)
    task_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert max(row["count"] for row in task_counts_df.collect()) <= 25_000


def test_join_spreads_single_file_duplicates_with_low_broadcast_threshold(
    spark, as_if_large, set_option
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "1k")
    df = materialize(spark.range(0, 300_000, 1, 1).select(F.lit(7).alias("key")))
    joined_df = join_summary(df, spark.range(5000).toDF("key"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 120_000


def test_round_robin_salt_is_independent_of_row_order(spark):
    rows = [(key, value) for key in (None, "a", "b") for value in (None, 1, 2)] * 20
    salted_counts = [
        Counter(
            with_round_robin_salt(
                create_local_df(spark, ordering, KEY_VALUE_SCHEMA).coalesce(1),
                "share",
                F.lit(5),
            ).collect()
        )
        for ordering in (rows, random.Random(1).sample(rows, len(rows)))
    ]
    assert salted_counts[0] == salted_counts[1]


def test_hot_key_detection_does_not_cap_key_count(spark, set_option):
    set_option("spark.sql.shuffle.partitions", "1000")
    df = spark.range(0, 24_000, 1, 1).select((F.col("id") % 1200).alias("key"))
    assert len(find_hot_key_hashes(df, ["key"], crowd=20)) == 1200


@pytest.mark.parametrize("crowd", [6, 10**6])
def test_daily_listings_deduplicates_regardless_of_hot_key_threshold(
    spark, as_if_large, awkward_dir, crowd
):
    listings_df = daily_listings(SNAPSHOTS.read(spark, awkward_dir), crowd).select(
        *DATED_RECORD_SCHEMA.names
    )
    assert_matches_sql(
        listings_df, f"WITH {DAILY_LISTINGS_CTE} FROM daily_listings", awkward_dir
    )


@pytest.mark.parametrize("edges_per_chunk", [25, 10**6])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, as_if_large, edges_per_chunk
):
    rng = random.Random(3)
    edges = [
        *pairwise(range(1500)),
        *((2000 + leaf, 2999) for leaf in range(800)),
        (9000, 9000),
    ]
    edges += [
        (rng.randrange(4000, 4900), rng.randrange(4000, 4900)) for _ in range(500)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA), edges_per_chunk
    ).collect()
    labels = dict(actual)
    assert all(label in components[node] for node, label in actual)
    assert sorted(actual) == sorted(
        (node, labels[min(component)]) for node, component in components.items()
    )


@pytest.mark.parametrize("crowd", [2, 64])
def test_nearest_neighbours_at_varying_densities(spark, as_if_large, crowd):
    rng = random.Random(4)
    regions = [
        (48, 11, 1e-7),
        (48, 11, 0.002),
        (48, 11, 2),
        (-17, 180, 0.3),
        (89.8, 0, 0.3),
    ]
    points = [
        (f"{n}-{x}", *jitter_coordinates(rng, *x)) for x in regions for n in range(60)
    ]
    points += [
        ("hot", *jitter_coordinates(rng, *x))
        for x in [(48.1, 11, 0.01), (5, 5, 0.1)] * 100
    ]
    points += [(name, 30.0, 30.0) for name in "cbaa"] + [
        ("a", 30.01, 30.0),
        ("lone", -60.0, 0.0),
    ]
    points += [("west", 0.0, -0.25), ("middle", 0.0, 0.0), ("east", 0.0, 0.25)]
    points += [("over the pole", 89.99, 170.0)]

    actual = find_nearest_neighbours(
        create_local_df(spark, points, POINT_SCHEMA), 50, crowd
    ).collect()
    assert sorted(row[:3] for row in actual) == sorted(set(points))
    for point_id, *coords, nearest_id, km in actual:
        nearest = min(
            (distance_km(coords, other[1:]), other[0])
            for other in points
            if other[0] != point_id
        )
        expected = (
            (pytest.approx(nearest[0], abs=1e-12), nearest[1])
            if nearest[0] <= 50
            else (None, None)
        )
        assert (km, nearest_id) == expected


@pytest.mark.parametrize(("max_edits", "crowd"), [(2, 3), (1, 1), (2, 1000)])
def test_find_similar_texts_with_common_prefixes_and_suffixes(spark, max_edits, crowd):
    rng = random.Random(5)
    base_texts = [
        "",
        "ab",
        "kettle brewing",
        "ladle brewing",
        "the old mill",
        "aaaaaaaa",
    ]
    left, right = (
        [(rng.randrange(2), misspell(rng, rng.choice(base_texts))) for _ in range(250)]
        for _ in "lr"
    )
    input_dfs = (create_local_df(spark, rows, TEXT_SCHEMA) for rows in (left, right))
    actual = find_similar_texts(*input_dfs, "key", max_edits, crowd).collect()
    assert sorted(actual) == sorted(
        (left_key, left_text, right_text, edits)
        for (left_key, left_text), (right_key, right_text) in product(
            set(left), set(right)
        )
        if left_key == right_key
        and (edits := edit_distance(left_text, right_text)) <= max_edits
    )


@pytest.mark.parametrize("crowd", [4, 1000])
def test_near_duplicates_in_dense_and_sparse_regions(spark, crowd):
    rng = random.Random(6)
    regions = [(48, 11, 0), (48, 11, 0.004), (-17, 180, 0.002), (20, 20, 0.02)]
    listings = [
        (
            rng.choice(["hot", f"id-{i}", f"id-{i}"]),
            misspell(rng, rng.choice(["kettle brewing", "ladle brewing", "mill"])),
            jitter_coordinates(rng, *rng.choice(regions)),
        )
        for i in range(300)
    ]
    expected = {}
    for (left_id, left_name, left_coords), (
        right_id,
        right_name,
        right_coords,
    ) in combinations(sorted(listings), 2):
        if left_id != right_id and distance_km(left_coords, right_coords) <= 0.2:
            if (edits := edit_distance(left_name, right_name)) <= 2:
                expected[left_id, right_id] = min(
                    edits, expected.get((left_id, right_id), 2)
                )

    rows = [
        make_point_record(key, *coords, name=f" {name.upper()}")
        for key, name, coords in listings
    ]
    actual = near_duplicates(
        create_df(spark, rows, RECORD_SCHEMA), crowd=crowd
    ).collect()
    assert sorted(actual) == sorted((*pair, edits) for pair, edits in expected.items())


@pytest.mark.parametrize(
    ("degrees_apart", "is_close"), [(0, True), (0.00179, True), (0.00181, False)]
)
def test_near_duplicates_with_50_000_positions_per_id(spark, degrees_apart, is_close):
    """Two IDs lie along parallel lines that overlap or are just under or just over 200 m apart."""
    id_col = F.col("id")
    df = spark.range(100_000).select(
        (id_col % 2).cast("string").alias("id"),
        F.lit("Kettle").alias("name"),
        (48 + id_col % 2 * degrees_apart).cast("string").alias("latitude"),
        (11 + id_col * 4e-8).cast("string").alias("longitude"),
    )
    assert near_duplicates(df).collect() == [("0", "1", 0)] * is_close


def test_hotspot_region_wraps_across_antimeridian(spark, as_if_large):
    grid_columns = [x for x in range(-1440, 1440) if x != 0]
    rows = [
        make_point_record("a", (x % 2 + 0.5) / 8, (x + 0.5) / 8) for x in grid_columns
    ] * 2
    regions_df = hotspot_regions(create_df(spark, rows, RECORD_SCHEMA))
    summary = collect_multiset(
        regions_df, "region_x", "region_y", "region_cells", "region_points"
    )
    assert summary == {(-1440, 0, 2879, 5758): 2879}
