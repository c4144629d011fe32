"""Tests for individual bronze, silver and gold job runs. Malformed lines are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hoplake.errors import (
    FetchError,
    PartitionLayoutError,
    MalformedSnapshotError,
    MissingSnapshotError,
)
from hoplake.plans.bronze import export_snapshots, read_snapshots, run_bronze
from hoplake.plans.dashboard import read_dashboard, refresh_dashboard
from hoplake.plans.gold import run_gold
from hoplake.plans.silver import import_silver, run_silver
from hoplake.schema import (
    DATED_RECORD_SCHEMA,
    GOLD_SCHEMA,
    RAW_LINE_SCHEMA,
    RECORD_SCHEMA,
    RESPONSE_SCHEMA,
)
from hoplake.sources.paged import ResponseLog
from tests.rows import (
    DAY_1,
    DAY_2,
    collect_multiset,
    list_data_files,
    dated,
    create_df,
    line,
    make_point_record,
    record,
    make_response,
    write_parquet,
)


def fetch(lake, day, *bodies, status=200):
    responses = [
        make_response(page, body, status, day=day)
        for page, body in enumerate(bodies, start=1)
    ]
    run_bronze(
        ResponseLog(create_df(lake.spark, responses, RESPONSE_SCHEMA)), lake, day
    )


def export(lake, *rows):
    export_snapshots(create_df(lake.spark, list(rows), DATED_RECORD_SCHEMA), lake)


def write_raw_file(lake, day, text, filename="export.json"):
    partition_dir = Path(lake.bronze.day_folder(day).uri)
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / filename).write_text(text)


class TestBronze:
    def test_writes_json_lines_and_preserves_unknown_keys(self, lake):
        fetch(lake, DAY_1, '[{"id":"a","rating":4.50,"gone":null}, {}]', [])
        partition_dir = Path(f"{lake.root}/bronze/breweries/year=2024/month=01/day=05")
        assert collect_multiset(
            lake.spark.read.json(str(partition_dir)), "record.id"
        ) == {"a": 1, None: 1}
        assert collect_multiset(lake.bronze.read(), "page", "pos", "record_json") == {
            (1, 0, '{"id":"a","rating":4.50,"gone":null}'): 1,
            (1, 1, "{}"): 1,
        }

    def test_rerun_overwrites_only_its_date_partition(self, lake):
        fetch(lake, DAY_1, [record("a")])
        fetch(lake, DAY_2, [record("b")])
        fetch(lake, DAY_1, [record("c"), record("c")])
        actual = collect_multiset(read_snapshots(lake), "snapshot_date", "id")
        assert actual == {(DAY_1, "c"): 2, (DAY_2, "b"): 1}

    def test_failed_fetch_writes_no_snapshot(self, lake):
        with pytest.raises(FetchError, match="page 2: bad_body"):
            fetch(lake, DAY_1, [record()], "<html>", [])
        with pytest.raises(FetchError, match="no pages"):
            fetch(lake, DAY_1)
        assert lake.bronze.dates() == []

    def test_empty_snapshot_overwrites_partition_and_is_not_treated_as_missing(
        self, lake
    ):
        fetch(lake, DAY_1, [record()])
        fetch(lake, DAY_1, [], [record()])
        assert lake.bronze.dates() == [DAY_1]
        assert lake.bronze.read([DAY_1]).count() == 0
        with pytest.raises(MissingSnapshotError):
            lake.bronze.read([DAY_2])

    def test_malformed_lines_are_preserved_and_raise_in_failfast_mode(self, lake):
        texts = [
            '{"id":"a"}',
            "",
            '{"id":"b"} and more',
            '[{"id":"c"}]',
            "malformed {} x",
        ]
        lines = [line(line_id, DAY_1, text) for line_id, text in enumerate(texts)]
        lake.bronze.write(create_df(lake.spark, lines, RAW_LINE_SCHEMA))
        assert set(
            collect_multiset(lake.bronze.read(), "line_id", "record_json")
        ) == set(enumerate(texts))
        assert collect_multiset(lake.bronze.records(), "line_id", "id") == {(0, "a"): 1}
        reader = lake.spark.read.schema(RECORD_SCHEMA).option("mode", "FAILFAST")
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            reader.json(lake.bronze.day_folder(DAY_1).uri).collect()

    def test_non_string_values_are_read_as_json_text(self, lake):
        text = '{"id":"a","id":1.50,"name":-0,"city":1E+400,"state":true,"street":2,'
        text += ' "phone" : [ 1.10 ]}'
        lake.bronze.write(
            create_df(lake.spark, [line(1, DAY_1, text)], RAW_LINE_SCHEMA)
        )
        actual = collect_multiset(
            lake.bronze.records(), "id", "name", "city", "state", "phone", "street"
        )
        assert actual == {("1.50", "-0", "1E+400", "true", "[1.10]", "2"): 1}

    def test_reads_exported_date_directories_unless_native_partition_exists(self, lake):
        for day in (DAY_1, DAY_2):
            export_dir = Path(f"{lake.bronze.folder}/{day:%Y/%m/%d}")
            export_dir.mkdir(parents=True)
            (export_dir / "listing.json").write_text(json.dumps([record("exported")]))
            (export_dir / "notes.txt").write_text("not a snapshot")
        fetch(lake, DAY_2, [record("fetched")])
        actual = collect_multiset(read_snapshots(lake), "snapshot_date", "id")
        assert actual == {(DAY_1, "exported"): 1, (DAY_2, "fetched"): 1}

    def test_detects_format_of_each_exported_file_from_full_content(self, lake):
        json_lines = "\n".join([json.dumps(record())] * 100)
        json_array = json.dumps([record()] * 100)
        texts = [
            f"[]\n{json_lines}",
            f"[]\n{json_lines}\r\n[]\n",
            f"[\n{json_lines}",
            " " * 5000 + json_array,
            json_array,
        ]
        for i, text in enumerate([*texts, "[]", json_lines]):
            write_raw_file(
                lake, DAY_1, text.replace('"a"', f'"{i}"'), f"[{i}] 100%.json"
            )
        assert collect_multiset(lake.bronze.records(), "id") == dict.fromkeys(
            "012346", 100
        )

    def test_rejects_partition_with_both_exported_and_native_files(self, lake):
        fetch(lake, DAY_1, [record()])
        write_raw_file(lake, DAY_1, "[]")
        with pytest.raises(PartitionLayoutError):
            lake.bronze.read()

    def test_stored_lines_can_be_reingested_as_raw_lines(self, lake):
        fetch(lake, DAY_1, [record()])
        (stored_line,) = collect_multiset(
            lake.spark.read.text(lake.bronze.day_folder(DAY_1).uri), "value"
        )
        lake.bronze.write(
            create_df(lake.spark, [line(7, DAY_1, stored_line)], RAW_LINE_SCHEMA)
        )
        assert collect_multiset(
            lake.bronze.read(), "page", "line_id", "record_json"
        ) == {(None, 7, stored_line): 1}


class TestSilver:
    def test_cleaning_rules_handle_edge_cases(self, lake):
        raw_fields = {"phone": "+1 (555) 010-0490", "postal_code": " 02351 "}
        export(
            lake,
            dated(DAY_1, "1", **raw_fields),
            dated(DAY_1, "1", **raw_fields),
            dated(DAY_1, "1", phone="15550100490", postal_code="02351"),
            dated(DAY_1, "2", name=None),
            dated(DAY_1, "3", brewery_type=None),
            dated(
                DAY_1,
                "4",
                name="",
                brewery_type="",
                phone="n/a",
                website_url="www.a.example",
            ),
            dated(
                DAY_1,
                "5",
                phone="555-1 x2",
                postal_code="\t123 ",
                website_url="HTTP://a",
            ),
            dated(
                DAY_1, "6", phone="١٢3", postal_code="\xa0R9 X3", website_url="https://"
            ),
            dated(DAY_1, "7", country=None),
            dated(DAY_1, "8", country="", website_url=" http://a.example"),
        )
        run_silver(lake, DAY_1)
        assert collect_multiset(
            lake.silver.read(), "id", "country", "phone", "postal_code", "website_url"
        ) == {
            ("1", "X", "15550100490", "02351", None): 2,
            ("4", "X", "", None, None): 1,
            ("5", "X", "55512", "\t123", None): 1,
            ("6", "X", "3", "\xa0R9 X3", "https://"): 1,
            ("8", "", None, None, None): 1,
        }

    @pytest.mark.parametrize(
        ("full_refresh", "ids"), [(False, {"b", "c"}), (True, {"c"})]
    )
    def test_preserves_absent_countries_unless_full_refresh(
        self, lake, full_refresh, ids
    ):
        export(
            lake, dated(DAY_1, "a"), dated(DAY_1, "b", country="Y"), dated(DAY_2, "c")
        )
        assert run_silver(lake, DAY_1) == ["X", "Y"]
        for _ in range(2):
            assert run_silver(lake, DAY_2, full_refresh=full_refresh) == ["X"]
            assert collect_multiset(lake.silver.read(), "id") == dict.fromkeys(ids, 1)

    def test_partitioning_by_state_requires_state_but_not_country(self, lake):
        export(
            lake,
            dated(DAY_1, "a", state="", country=None),
            dated(DAY_1, "b", state=None),
        )
        run_silver(lake, DAY_1, "state")
        assert collect_multiset(lake.silver_by("state").read(), "id", "state") == {
            ("a", ""): 1
        }

    @pytest.mark.parametrize(
        "text",
        [
            json.dumps([record("a"), record("b")]),
            "\N{BYTE ORDER MARK}\n" + json.dumps([record("a"), record("b")], indent=2),
            f"{json.dumps(record('a'))}\r\n{json.dumps(record('b'))}\n",
        ],
        ids=["one array", "indented array", "lines"],
    )
    def test_accepts_json_array_or_json_lines(self, lake, text):
        write_raw_file(lake, DAY_1, text)
        run_silver(lake, DAY_1)
        assert collect_multiset(lake.silver.read(), "id") == {"a": 1, "b": 1}

    @pytest.mark.parametrize(
        "damage", ['{"id":"cut', "", "[]", '{"name":"line\nbreak"}', "{,}"]
    )
    def test_malformed_line_raises_and_leaves_silver_unchanged(self, lake, damage):
        import_silver(lake, create_df(lake.spark, [record("old")], RECORD_SCHEMA))
        lines = [line(1, DAY_1, record()), line(2, DAY_1, damage)]
        lake.bronze.write(create_df(lake.spark, lines, RAW_LINE_SCHEMA))
        with pytest.raises(MalformedSnapshotError):
            run_silver(lake, DAY_1)
        assert collect_multiset(lake.silver.read(), "id") == {"old": 1}

    def test_truncated_array_or_missing_snapshot_raises(self, lake):
        write_raw_file(lake, DAY_1, json.dumps([record("a"), record("b")])[:-9])
        with pytest.raises(MalformedSnapshotError):
            run_silver(lake, DAY_1)
        with pytest.raises(MissingSnapshotError):
            run_silver(lake, DAY_2)

    def test_logs_dropped_record_count_even_when_output_is_empty(self, lake, caplog):
        export(lake, dated(DAY_1, country=None))
        fetch(lake, DAY_2, [])
        with caplog.at_level("INFO", "hoplake"):
            run_silver(lake, DAY_1)
            run_silver(lake, DAY_2)
        assert "1 of 1 records lacked" in caplog.text
        assert "0 of 0 records lacked" in caplog.text


class TestGold:
    @pytest.fixture
    def filled(self, lake):
        rows = [
            record(city=f"city {size}") for size in range(1, 21) for _ in range(size)
        ]
        import_silver(lake, create_df(lake.spark, rows, RECORD_SCHEMA))
        return lake

    @pytest.mark.parametrize("single_file", [False, True])
    def test_output_is_sorted_by_count_descending(
        self, filled, as_if_large, single_file
    ):
        top_groups = run_gold(filled, single_file)
        files = sorted(list_data_files(filled.gold))
        stored_counts = [
            n
            for file in files
            for n in pq.read_table(file)["brewery_count"].to_pylist()
        ]
        assert stored_counts == list(range(20, 0, -1))
        assert (len(files) == 1) == single_file
        assert [group.brewery_count for group in top_groups] == [20, 19, 18, 17, 16]

    def test_missing_silver_writes_empty_table_with_gold_schema(self, lake):
        assert run_gold(lake) == []
        assert lake.spark.read.parquet(lake.gold.folder.uri).schema == GOLD_SCHEMA

    def test_reads_all_silver_parquet_files_and_ignores_other_files(self, filled):
        write_parquet(
            f"{filled.silver.folder}/Y.parquet", [record(country="Y")], RECORD_SCHEMA
        )
        Path(f"{filled.silver.folder}/readme.txt").write_text("not a table")
        run_gold(filled)
        assert collect_multiset(filled.gold.read(), "country") == {"X": 20, "Y": 1}

    @pytest.mark.parametrize("folders", [["country"], ["state", "country"]])
    def test_preserves_countries_from_externally_partitioned_silver(
        self, lake, folders
    ):
        rows = [
            record(country=country, state="North") for country in ("007", "a/b", "a/b")
        ]
        create_df(lake.spark, rows, RECORD_SCHEMA).write.partitionBy(folders).parquet(
            lake.silver.folder.uri
        )
        run_gold(lake)
        counts = collect_multiset(lake.gold.read(), "country", "state", "brewery_count")
        assert set(counts) == {("007", "North", 1), ("a/b", "North", 2)}
        assert lake.silver.read(["007"]).count() == 1
        write_parquet(
            f"{lake.silver.folder}/Y.parquet", [record(country="Y")], RECORD_SCHEMA
        )
        with pytest.raises(PartitionLayoutError):
            run_gold(lake)

    def test_failed_run_preserves_existing_gold(self, filled):
        run_gold(filled)
        Path(f"{filled.silver.folder}/torn.parquet").write_text("made-up damage")
        with pytest.raises(Exception, match="torn.parquet"):
            run_gold(filled)
        assert filled.gold.read().count() == 20


def test_dashboard_refresh_is_atomic(lake, monkeypatch):
    import_silver(
        lake,
        create_df(
            lake.spark, [make_point_record("a", 1, 2), record("b")], RECORD_SCHEMA
        ),
    )
    refresh_dashboard(lake)

    import_silver(
        lake, create_df(lake.spark, [make_point_record("c", 3, 4)], RECORD_SCHEMA)
    )
    monkeypatch.setattr(
        "hoplake.plans.dashboard.map_points", lambda df: df.select("unknown")
    )
    with pytest.raises(Exception, match="unknown"):
        refresh_dashboard(lake)

    counts_df, points_df = read_dashboard(lake)
    assert collect_multiset(
        counts_df.filter("view_name = 'total'"), "brewery_count", "point_count"
    ) == {(2, 1): 1}
    assert collect_multiset(points_df, "id", "latitude") == {("a", 1.0): 1}
