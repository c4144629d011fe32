"""Tests for the load log, star schema and snapshot retention, including failures and reruns."""

import json

import pytest

from hoplake.errors import MissingSnapshotError
from hoplake.plans import star
from hoplake.plans.bronze import export_snapshots, read_snapshots
from hoplake.plans.load_log import load_log_table, load_with_log
from hoplake.plans.retention import expire_snapshots
from hoplake.plans.silver import backfill_guarded, backfill_silver, import_silver
from hoplake.schema import DATED_RECORD_SCHEMA, RAW_LINE_SCHEMA, RECORD_SCHEMA
from hoplake.sources.tables import PartitionedTable
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    collect_multiset,
    list_data_files,
    dated,
    create_df,
    line,
    record,
)


def snapshots(lake, *rows):
    return create_df(lake.spark, list(rows), DATED_RECORD_SCHEMA)


def refuse(*_):
    raise OSError("the storage is full")


def test_failed_load_writes_no_log_entries(lake, monkeypatch):
    assert load_with_log(lake, snapshots(lake, dated(DAY_1))) == {DAY_1: ["X"]}
    original_write = PartitionedTable.overwrite_splits

    def fail_on_silver_write(table, rows):
        (refuse if table.folder == lake.silver.folder else original_write)(table, rows)

    monkeypatch.setattr(PartitionedTable, "overwrite_splits", fail_on_silver_write)
    with pytest.raises(OSError):
        load_with_log(lake, snapshots(lake, dated(DAY_2)))
    assert load_log_table(lake).read().collect() == [(DAY_1, "X", "created", 0, 1, 0)]


def test_multi_date_load_reads_silver_once(lake, monkeypatch):
    import_silver(lake, create_df(lake.spark, [record()], RECORD_SCHEMA))
    original_read = PartitionedTable.read
    read_paths = []

    def spy_on_read(table, values=None):
        read_paths.append(table.folder)
        return original_read(table, values)

    monkeypatch.setattr(PartitionedTable, "read", spy_on_read)
    load_with_log(lake, snapshots(lake, dated(DAY_1), dated(DAY_2), dated(DAY_3)))
    assert read_paths == [lake.silver.folder]


@pytest.mark.parametrize("runs", [[(DAY_1, DAY_2, DAY_3)], [(DAY_1,), (DAY_2, DAY_3)]])
def test_load_log_compares_against_previous_load_per_country(lake, runs):
    existing_rows = [*[record(phone="12")] * 3, record(country=""), record(country="Z")]
    import_silver(lake, create_df(lake.spark, existing_rows, RECORD_SCHEMA))
    rows = [
        *(dated(DAY_1, phone=phone) for phone in ("12", "12", "1-2")),
        dated(DAY_1, None),
        dated(DAY_1, country="Y"),
        dated(DAY_2, phone="(12)"),
        dated(DAY_2, country=""),
        dated(DAY_3, None),
        dated(DAY_3, country="Y"),
    ]
    for days in runs:
        load_with_log(
            lake,
            snapshots(lake, *(row for row in rows if row["snapshot_date"] in days)),
        )
    assert sorted(load_log_table(lake).read().collect()) == [
        (DAY_1, "", "kept", 1, 1, 1),
        (DAY_1, "X", "replaced", 3, 3, 2),
        (DAY_1, "Y", "created", 0, 1, 0),
        (DAY_1, "Z", "kept", 1, 1, 1),
        (DAY_2, "", "replaced", 1, 1, 1),
        (DAY_2, "X", "replaced", 3, 1, 1),
        (DAY_2, "Y", "kept", 1, 1, 1),
        (DAY_2, "Z", "kept", 1, 1, 1),
        (DAY_3, "", "kept", 1, 1, 1),
        (DAY_3, "X", "replaced", 1, 1, 0),
        (DAY_3, "Y", "replaced", 1, 1, 1),
        (DAY_3, "Z", "kept", 1, 1, 1),
    ]
    source_dates = collect_multiset(lake.silver.read(), "country", "source_date")
    assert source_dates == {
        ("", DAY_2): 1,
        ("X", DAY_3): 1,
        ("Y", DAY_3): 1,
        ("Z", None): 1,
    }


def test_date_without_valid_rows_preserves_existing_partitions(lake):
    import_silver(
        lake, create_df(lake.spark, [record(), record(country=None)], RECORD_SCHEMA)
    )
    assert load_with_log(lake, snapshots(lake)) == {}
    assert not load_log_table(lake).exists()

    invalid_rows = [dated(DAY_1, name=None), dated(DAY_1, country=None)]
    assert load_with_log(lake, snapshots(lake, *invalid_rows)) == {DAY_1: []}
    written_partitions = load_with_log(
        lake, snapshots(lake, *invalid_rows, dated(DAY_2))
    )
    assert written_partitions == {DAY_1: [], DAY_2: ["X"]}
    log_df = load_log_table(lake).read()
    assert collect_multiset(log_df, *log_df.columns) == {
        (DAY_1, None, "kept", 1, 1, 1): 1,
        (DAY_1, "X", "kept", 1, 1, 1): 1,
        (DAY_2, "X", "replaced", 1, 1, 1): 1,
    }


def test_guarded_backfill_reports_replaced_and_skipped_partitions(lake):
    rows = [
        dated(DAY_1, "a"),
        dated(DAY_1, "b"),
        dated(DAY_2),
        dated(DAY_2, country="Y"),
    ]
    outcome = backfill_guarded(lake, snapshots(lake, *rows, dated(DAY_3)))
    assert outcome == ({"X": DAY_1, "Y": DAY_2}, {"X": [DAY_2, DAY_3]})


def test_surrogate_keys_are_stable_across_new_dates_failures_and_reruns(
    lake, monkeypatch
):
    star.load_star(
        lake, snapshots(lake, dated(DAY_1, city="Port"), dated(DAY_1, city=None))
    )
    initial_files = list_data_files(star.facts_table(lake))
    day_2_df = snapshots(lake, dated(DAY_2, city="Dale"), dated(DAY_2, city=None))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace_splits", refuse)
        star.load_star(lake, day_2_df)
    assert star.read_star(lake).count() == star.facts_table(lake).read().count() == 2

    for _ in range(2):
        star.load_star(lake, day_2_df)
    assert initial_files < list_data_files(star.facts_table(lake))
    keys = collect_multiset(star.read_star(lake), "city", "location_key")
    assert keys == {("Port", 1): 1, (None, 2): 2, ("Dale", 3): 1}


def test_expired_snapshot_is_deleted_and_silver_can_be_rebuilt(lake):
    rows = [
        dated(DAY_1, "old", country="Y"),
        dated(DAY_2, "outdated"),
        dated(DAY_3, "new"),
    ]
    export_snapshots(snapshots(lake, *rows), lake)
    assert set(
        collect_multiset(
            expire_snapshots(lake), "snapshot_date", "verdict", "rows_after"
        )
    ) == {
        (DAY_1, "needed", 1),
        (DAY_2, "expired", 0),
        (DAY_3, "recent", 1),
    }
    with pytest.raises(MissingSnapshotError):
        lake.bronze.read([DAY_2])
    assert "expired" not in collect_multiset(expire_snapshots(lake), "verdict")
    backfill_silver(lake, read_snapshots(lake))
    assert collect_multiset(lake.silver.read(), "id") == {"old": 1, "new": 1}


def test_corrupt_snapshot_does_not_supersede_previous_valid_snapshot(lake):
    # The last line is intentionally truncated.
    lines = [
        line(1, DAY_1, record()),
        line(2, DAY_3, record()),
        line(3, DAY_3, '{"id":'),
    ]
    lake.bronze.write(create_df(lake.spark, lines, RAW_LINE_SCHEMA))
    verdicts = collect_multiset(expire_snapshots(lake), "snapshot_date", "verdict")
    assert set(verdicts) == {(DAY_1, "needed"), (DAY_3, "recent")}


def test_retention_scans_bronze_once(lake, monkeypatch):
    snapshots_df = snapshots(lake, dated(DAY_1), dated(DAY_3))
    export_snapshots(snapshots_df, lake)
    original_collect = type(snapshots_df).collect
    plans = []

    def collect_and_capture_plan(df):
        rows = original_collect(df)
        plan = df._jdf.queryExecution().executedPlan().toString()
        plans.append(plan.rpartition("== Initial Plan ==")[0])
        return rows

    monkeypatch.setattr(type(snapshots_df), "collect", collect_and_capture_plan)
    expire_snapshots(lake)
    assert sum(plan.count("FileScan") for plan in plans) == 1
    assert lake.bronze.dates() == [DAY_3]


def test_retention_counts_duplicates_invalid_rows_and_empty_snapshots(lake):
    assert expire_snapshots(lake).isEmpty()
    rows = [
        *[dated(DAY_1, None)] * 2,
        dated(DAY_1, name="", brewery_type="", country=""),
        *(
            dated(DAY_3, **{field: None})
            for field in ("name", "brewery_type", "country")
        ),
        {"snapshot_date": DAY_3},
    ]
    export_snapshots(snapshots(lake, *rows), lake)
    lake.bronze.write(create_df(lake.spark, [], RAW_LINE_SCHEMA), empty_days=[DAY_2])
    assert sorted(expire_snapshots(lake).collect()) == [
        (DAY_1, 27, 2, "needed", 3, 3),
        (DAY_2, 26, 0, "expired", 0, 0),
        (DAY_3, 0, 0, "recent", 4, 4),
    ]


@pytest.mark.parametrize("exported", [False, True])
def test_retention_counts_every_kind_of_malformed_line(lake, exported):
    # These lines are synthetic and intentionally malformed.
    malformed_lines = [
        "",
        " ",
        "null",
        "[{}]",
        "{} x",
        '{"id":"a"}}',
        "{'id':'a'}",
        '{"id":',
    ]
    valid_line = json.dumps(record())
    corrupt_snapshots = {
        DAY_3.replace(day=i): [valid_line, text]
        for i, text in enumerate(malformed_lines, 1)
    }
    lines_by_date = {
        DAY_1: [valid_line],
        DAY_2: [valid_line, "{}"],
        **corrupt_snapshots,
    }
    if exported:
        for day, lines in lines_by_date.items():
            (lake.bronze.day_folder(day) / "export.json").write_text(
                "\n".join(lines) + "\n"
            )
    else:
        lines = [
            line(1, day, text) for day in lines_by_date for text in lines_by_date[day]
        ]
        lake.bronze.write(create_df(lake.spark, lines, RAW_LINE_SCHEMA))
    assert {row.snapshot_date: row[2:] for row in expire_snapshots(lake).collect()} == {
        DAY_1: (0, "expired", 1, 0),
        DAY_2: (1, "needed", 2, 2),
        **dict.fromkeys(corrupt_snapshots, (0, "recent", 2, 2)),
    }
