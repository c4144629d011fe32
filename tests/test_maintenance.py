"""Tests that table maintenance jobs preserve unaffected data and are safe to rerun."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from hoplake.operators.counts import gold_counts
from hoplake.plans import gold, history, quarantine
from hoplake.plans.bronze import export_snapshots
from hoplake.plans.compaction import compact_silver, get_file_stats
from hoplake.plans.merges import apply_changes, migrate_legacy
from hoplake.plans.silver import (
    backfill_guarded,
    backfill_silver,
    import_silver,
    run_silver,
    with_origin,
)
from hoplake.schema import (
    CHANGE_SCHEMA,
    DATED_RECORD_SCHEMA,
    GOLD_SCHEMA,
    RAW_LINE_SCHEMA,
    RECORD_SCHEMA,
    SILVER_SCHEMA,
    text_columns,
)
from hoplake.sources.inputs import SILVER_STORE, SNAPSHOTS
from hoplake.sources.lake import Lake
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    collect_multiset,
    change,
    dated,
    create_df,
    line,
    record,
)


def snapshots(lake, *rows):
    return create_df(lake.spark, list(rows), DATED_RECORD_SCHEMA)


def seed_silver(lake, *rows):
    import_silver(lake, create_df(lake.spark, list(rows), RECORD_SCHEMA))


def test_backfill_matches_daily_loads_and_is_idempotent(lake, awkward_dir, tmp_path):
    snapshots_df = SNAPSHOTS.read(lake.spark, awkward_dir)
    daily_lake = Lake(lake.spark, str(tmp_path / "daily"))
    export_snapshots(snapshots_df, daily_lake)
    for day in daily_lake.bronze.dates():
        run_silver(daily_lake, day)
    for _ in range(2):
        backfill_silver(lake, snapshots_df)
        assert collect_multiset(
            lake.silver.read(), *SILVER_SCHEMA.names
        ) == collect_multiset(daily_lake.silver.read(), *SILVER_SCHEMA.names)


def test_backfill_respects_date_range(lake):
    snapshots_df = snapshots(
        lake, dated(DAY_1, "a", country="Y"), dated(DAY_2, "b"), dated(DAY_3, "c")
    )
    backfill_silver(lake, snapshots_df, DAY_2, DAY_2)
    assert collect_multiset(lake.silver.read(), "id", "source_date") == {
        ("b", DAY_2): 1
    }


def test_guarded_backfill_rejects_large_row_count_drops_and_is_idempotent(lake):
    def make_rows(day, country, row_count):
        return [dated(day, str(i), country=country) for i in range(row_count)]

    seed_silver(lake, *[record(country=country) for country in "XY" * 10])
    backlog = [
        *make_rows(DAY_1, "X", 8),
        *make_rows(DAY_2, "X", 7),
        *make_rows(DAY_3, "X", 5),
    ]
    backlog += [*make_rows(DAY_1, "Y", 7), *make_rows(DAY_2, "Z", 1)]
    for _ in range(2):
        backfill_guarded(lake, snapshots(lake, *backlog))
        actual = collect_multiset(lake.silver.read(), "country", "source_date")
        assert actual == {("X", DAY_2): 7, ("Y", None): 10, ("Z", DAY_2): 1}


def test_apply_changes_upserts_and_deletes_only_in_affected_partitions(lake):
    seed_silver(
        lake,
        record("moves"),
        record("stays"),
        record("goes", country="Y"),
        record("goes", country="Y"),
        record(None, country="Z"),
    )
    unaffected_files = lake.silver.read(["Z"]).inputFiles()
    change_feed = [
        change(1, "moves", hour=2, country="W"),
        change(9, "moves", hour=1, country="V"),
        change(2, "goes", is_delete=True),
        change(3, "new", phone="(1)"),
    ]
    actions_df = apply_changes(lake, create_df(lake.spark, change_feed, CHANGE_SCHEMA))
    assert dict(actions_df.collect()) == {"moves": "updated", "new": "inserted"}

    expected = {("moves", "W"): 1, ("stays", "X"): 1, ("new", "X"): 1, (None, "Z"): 1}
    assert collect_multiset(lake.silver.read(), "id", "country") == expected
    assert len(lake.silver.folder.children()) == 3
    apply_changes(lake, create_df(lake.spark, change_feed, CHANGE_SCHEMA))
    assert collect_multiset(lake.silver.read(), "id", "country") == expected
    assert lake.silver.read(["Z"]).inputFiles() == unaffected_files


def test_legacy_migration_is_idempotent(lake):
    seed_silver(lake, record("known"))
    legacy_schema = text_columns(
        "country", "county", "brewery_type", "phone", "name", "id"
    )
    legacy_df = create_df(
        lake.spark,
        [record("known"), record("old", phone="5-5"), record("")],
        legacy_schema,
    )
    for _ in range(2):
        migrate_legacy(lake, legacy_df)
        actual = collect_multiset(lake.silver.read(), "id", "phone", "origin")
        assert actual == {("known", None, "store"): 1, ("old", "55", "legacy"): 1}


def test_compaction_merges_small_files_and_splits_large_files(lake, as_if_large):
    seed_silver(lake, *[record(country="Hot")] * 950, record(country="Tidy"))
    for i in range(4):
        small_df = create_df(lake.spark, [record(str(i), country="")], RECORD_SCHEMA)
        lake.silver.append(with_origin(small_df, "legacy"))
    rows_before = collect_multiset(lake.silver.read(), *SILVER_SCHEMA.names)

    assert sorted(compact_silver(lake, rows_per_file=100)) == ["", "Hot"]
    assert collect_multiset(lake.silver.read(), *SILVER_SCHEMA.names) == rows_before
    file_stats = {row.country: row for row in get_file_stats(lake).collect()}
    assert file_stats[""].file_count == 1
    assert (
        10 <= file_stats["Hot"].file_count <= 20
        and file_stats["Hot"].largest_file_rows <= 100
    )
    assert compact_silver(lake, rows_per_file=100) == []


def test_quarantine_rerun_overwrites_accepted_and_rejected_date_partitions(lake):
    def load_and_collect(*lines):
        quarantine.load_with_quarantine(
            lake, create_df(lake.spark, list(lines), RAW_LINE_SCHEMA)
        )
        accepted = collect_multiset(
            quarantine.accepted_table(lake).read(), "id", "phone"
        )
        return accepted, dict(
            quarantine.rejected_table(lake).read()["line_id", "reason"].collect()
        )

    valid_record = record("a", phone="1-2")
    null_name_record = record("b", name=None)
    # The first line is intentionally malformed.
    payloads = ["{", valid_record, valid_record, null_name_record, null_name_record]
    initial_lines = [
        line(line_id, DAY_1, payload) for line_id, payload in enumerate(payloads)
    ]
    assert load_and_collect(
        *initial_lines, line(9, DAY_2, record("c", country=None))
    ) == (
        {("a", "12"): 1},
        {0: "malformed", 2: "duplicate", 3: "no_name", 4: "duplicate", 9: "no_country"},
    )
    assert load_and_collect(line(0, DAY_1, record("d"))) == (
        {("d", None): 1},
        {9: "no_country"},
    )


def test_incremental_count_refresh_matches_full_recompute(lake, awkward_dir):
    silver_df, snapshots_df = (
        table.read(lake.spark, awkward_dir) for table in (SILVER_STORE, SNAPSHOTS)
    )
    import_silver(lake, silver_df)
    backfill_silver(lake, snapshots_df)
    expected = collect_multiset(gold_counts(lake.silver.read()), *GOLD_SCHEMA.names)

    gold.initialize_country_counts(lake, silver_df)
    for _ in range(2):
        gold.refresh_country_counts(lake, snapshots_df)
        assert (
            collect_multiset(gold.country_counts_table(lake).read(), *GOLD_SCHEMA.names)
            == expected
        )


def test_daily_counts_overwrite_date_partition_even_when_result_is_empty(lake):
    gold.write_daily_counts(
        lake, snapshots(lake, dated(DAY_1), dated(DAY_2), dated(DAY_3))
    )
    rerun_df = snapshots(
        lake, dated(DAY_1, "a"), dated(DAY_1, "b"), dated(DAY_2, name=None)
    )
    gold.write_daily_counts(lake, rerun_df)
    actual = collect_multiset(
        gold.daily_counts_table(lake).read(), "snapshot_date", "brewery_count"
    )
    assert actual == {(DAY_1, 2): 1, (DAY_3, 1): 1}


@pytest.mark.parametrize("order", list(permutations([DAY_1, DAY_2, DAY_3]))[::2])
def test_snapshot_merge_is_order_independent_and_idempotent(lake, order):
    snapshots_df = snapshots(
        lake,
        dated(DAY_1, "a", city="Old"),
        dated(DAY_3, "a", city=None),
        dated(DAY_3, "a", city="New"),
        dated(DAY_2, "b"),
    )
    for day in [*order, DAY_1]:
        history.merge_snapshots(
            lake, snapshots_df.filter(F.col("snapshot_date") == day)
        )
    columns = ["id", "city", "first_seen", "last_seen", "dates_seen", "is_listed"]
    assert collect_multiset(history.listings_table(lake).read(), *columns) == {
        ("a", "New", DAY_1, DAY_3, 2, True): 1,
        ("b", None, DAY_2, DAY_2, 1, False): 1,
    }


def test_version_is_closed_when_listing_changes_or_is_missing(lake):
    versions_df = history.listing_versions(
        snapshots(
            lake,
            dated(DAY_1, "returns"),
            dated(DAY_3, "returns"),
            dated(DAY_1, "changes", phone="1-2"),
            dated(DAY_2, "changes", phone="12"),
            dated(DAY_3, "changes", phone="13"),
        )
    )
    assert set(
        collect_multiset(versions_df, "id", "version_no", "valid_from", "valid_to")
    ) == {
        ("returns", 1, DAY_1, DAY_2),
        ("returns", 2, DAY_3, None),
        ("changes", 1, DAY_1, DAY_3),
        ("changes", 2, DAY_3, None),
    }
    assert collect_multiset(
        history.listings_as_of(versions_df, DAY_2), "id", "phone"
    ) == {("changes", "12"): 1}
