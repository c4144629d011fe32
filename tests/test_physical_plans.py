"""Regression tests for physical plan properties that affect performance on large tables."""

import logging
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from hoplake.operators import counts, listings, records
from hoplake.operators.joins import join_summary
from hoplake.operators.pages import deduplicate_pages
from hoplake.operators.queries import sort_by_count
from hoplake.plans.bronze import store_responses
from hoplake.plans.history import listing_versions
from hoplake.plans.silver import load_snapshot
from hoplake.reports import distribution, trends
from hoplake.schema import GOLD_KEYS, RECORD_SCHEMA, RESPONSE_SCHEMA
from hoplake.scratch import materialize
from hoplake.sources.inputs import API_PAGES, BRONZE_LINES, SILVER_STORE, SNAPSHOTS
from hoplake.sources.lake import Lake
from hoplake.sources.paged import ResponseLog
from hoplake.sources.queries import repartition_by_key
from hoplake.sources.snapshots import SnapshotStore
from hoplake.sources.tables import PartitionedTable
from tests.rows import DAY_1, collect_multiset, create_df, record, make_response


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    """Return the physical plan's operator names bottom-up, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.fixture
def tiny_tasks(set_option):
    """Lower the AQE target partition size and skew threshold so small partitions get split."""
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")


@pytest.fixture
def mostly_one_country(spark):
    row_id = F.col("id")
    country = F.when(row_id % 100 == 0, (row_id % 7).cast("string")).otherwise("Hot")
    return (
        spark.range(0, 20_000, 1, 8)
        .select(F.md5(F.hex(row_id)), country)
        .toDF("id", "country")
    )


def test_gold_prunes_columns_and_aggregates_before_shuffle(spark, sample_dir):
    gold_df = counts.gold_counts(SILVER_STORE.read(spark, sample_dir))
    assert set(re.findall(r"(\w+):string", get_physical_plan(gold_df))) == set(
        GOLD_KEYS
    )
    assert get_plan_operators(gold_df)[:3] == ["Scan", "HashAggregate", "Exchange"]
    assert "TakeOrderedAndProject" in get_plan_operators(counts.top_groups(gold_df))


def test_run_date_filter_is_pushed_down(lake, sample_dir):
    responses_df = ResponseLog(API_PAGES.read(lake.spark, sample_dir)).responses(
        lake, DAY_1
    )
    assert f"EqualTo(run_date,{DAY_1})" in get_physical_plan(responses_df)


@pytest.mark.parametrize("repeats", [0, 2])
def test_bronze_write_shuffles_only_duplicate_pages(lake, monkeypatch, repeats):
    written_dfs = []
    monkeypatch.setattr(
        SnapshotStore, "write", lambda _, lines, **__: written_dfs.append(lines)
    )
    pages = [
        make_response(page, [record()]) for page in [*range(1, 50), *[7] * repeats]
    ]
    store_responses(materialize(create_df(lake.spark, pages, RESPONSE_SCHEMA)), lake)
    operators = [
        op
        for op in get_plan_operators(written_dfs[0])
        if op in ("Exchange", "BroadcastHashJoin")
    ]
    join_types = re.findall(r"Join type: (\w+)", get_physical_plan(written_dfs[0]))
    assert operators == ["BroadcastHashJoin", "BroadcastHashJoin", "Exchange"] * bool(
        repeats
    )
    assert join_types == ["LeftAnti", "LeftSemi"] * bool(repeats)
    assert collect_multiset(written_dfs[0], "page") == dict.fromkeys(range(1, 50), 1)


def test_duplicate_pages_above_threshold_are_not_broadcast(spark):
    pages_df = create_df(
        spark, [make_response(page, []) for page in (1, 1, 2, 2, 3)], RESPONSE_SCHEMA
    )
    deduplicated_df = deduplicate_pages(pages_df, broadcast_pages=1)
    assert "BroadcastExchange" not in get_plan_operators(deduplicated_df)
    assert collect_multiset(deduplicated_df, "page") == {1: 1, 2: 1, 3: 1}


def test_sort_by_count_orders_descending(spark, sample_dir):
    brewery_counts = [
        row.brewery_count for row in sort_by_count(spark, sample_dir).collect()
    ]
    assert brewery_counts == sorted(brewery_counts, reverse=True)


def test_repartition_assigns_each_country_to_one_of_several_partitions(
    spark, sample_dir, as_if_large
):
    assignments = collect_multiset(
        repartition_by_key(spark, sample_dir), "country", F.spark_partition_id()
    )
    countries, partition_ids = zip(*assignments, strict=True)
    assert len(countries) == len(set(countries))
    assert len(set(partition_ids)) > 1


def test_silver_parses_during_scan_and_deduplicates_before_shuffle(lake, awkward_dir):
    lake.bronze.write(BRONZE_LINES.read(lake.spark, awkward_dir))
    silver_df = records.silver_rows(lake.bronze.records().select(*RECORD_SCHEMA.names))
    operators = [
        op for op in get_plan_operators(silver_df) if op not in ("Project", "Filter")
    ]
    assert operators == [
        "Scan",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "AdaptiveSparkPlan",
    ]
    assert "from_json" not in get_physical_plan(silver_df)


def test_load_logs_replaced_countries_without_reading_silver(lake, monkeypatch, caplog):
    page_records = [
        record(country="Y"),
        record(country="X"),
        record(country="Z", name=None),
    ]
    store_responses(
        create_df(lake.spark, [make_response(1, page_records)], RESPONSE_SCHEMA), lake
    )
    monkeypatch.setattr(
        PartitionedTable, "read", lambda *_: pytest.fail("silver was read")
    )
    with caplog.at_level(logging.INFO, "hoplake.plans.silver"):
        load_snapshot(Lake(lake.spark.newSession(), lake.root.uri), DAY_1)
    assert f"{DAY_1} replaced ['X', 'Y']" in caplog.messages


def test_filters_do_not_reparse_json(spark, sample_dir):
    lines_df = BRONZE_LINES.read(spark, sample_dir)
    filtered_df = records.filter_complete_records(records.parse_valid_records(lines_df))
    parsed_df = records.parse_lines(lines_df)
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        parsed_df
    ).count("from_json")


@pytest.mark.parametrize("history", [trends.snapshot_diff, listing_versions])
def test_listing_history_uses_single_shuffle(spark, sample_dir, history):
    assert (
        get_plan_operators(history(SNAPSHOTS.read(spark, sample_dir))).count("Exchange")
        == 1
    )


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    snapshots_df = SNAPSHOTS.read(spark, sample_dir)
    silver_df = SILVER_STORE.read(spark, sample_dir)
    for df in (
        listings.get_latest_listings(snapshots_df),
        listings.daily_listings(snapshots_df, crowd=1),
        distribution.top_cities(silver_df),
    ):
        assert "WindowGroupLimit Exchange" in " ".join(get_plan_operators(df))


def test_join_to_large_summary_splits_skewed_partition(
    mostly_one_country, as_if_large, tiny_tasks
):
    skewed_df = mostly_one_country
    joined_df = join_summary(
        skewed_df, skewed_df.groupBy("country").count(), ["country"]
    )
    rows_per_partition = collect_multiset(joined_df, F.spark_partition_id())
    assert rows_per_partition.total() == 20_000
    assert max(rows_per_partition.values()) < 8_000


def test_write_splits_skewed_country_across_tasks(lake, mostly_one_country, tiny_tasks):
    table = lake.split_table("silver", "skewed", mostly_one_country.schema, "country")
    table.replace(mostly_one_country)
    assert len(table.read(["Hot"]).inputFiles()) == 8
    assert (
        min(len(table.read([str(country)]).inputFiles()) for country in range(7)) == 1
    )
