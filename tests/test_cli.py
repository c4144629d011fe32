"""End-to-end tests for the CLI commands, invoked as a scheduler would call them."""

import logging
from functools import partial

import pytest

from hoplake import cli
from hoplake.catalog import REPORTS
from hoplake.errors import FetchError
from hoplake.plans import gold, history, quarantine, star
from hoplake.plans.dashboard import read_dashboard
from hoplake.schema import (
    CHANGE_SCHEMA,
    GOLD_SCHEMA,
    RAW_LINE_SCHEMA,
    RECORD_SCHEMA,
    RESPONSE_SCHEMA,
)
from hoplake.sources.inputs import (
    API_PAGES,
    BRONZE_LINES,
    CHANGES,
    MATCH_LABELS,
    SILVER_STORE,
)
from hoplake.sources.lake import Lake
from hoplake.sources.page_client import PageClient
from hoplake.streaming.changes import current_records_table
from tests.fake_endpoint import URL, RequestValidatingServer
from tests.rows import (
    DAY_1,
    DAY_2,
    collect_multiset,
    change,
    create_df,
    line,
    record,
    make_response,
    write_parquet,
)


@pytest.fixture
def hoplake(lake):
    def run(*args):
        return cli.main(["--lake", lake.root.uri, *map(str, args)])

    yield run
    logging.getLogger("hoplake").setLevel(logging.NOTSET)


@pytest.fixture
def parquet(tmp_path):
    def write(name, rows, schema):
        write_parquet(tmp_path / name / "rows.parquet", rows, schema)
        return tmp_path / name

    return write


def write_bronze(lake, *dated_contents):
    lines = [line(line_id, *content) for line_id, content in enumerate(dated_contents)]
    lake.bronze.write(create_df(lake.spark, lines, RAW_LINE_SCHEMA))


def test_run_reports_failed_dates_and_publishes_successful_ones(
    lake, hoplake, parquet, capsys
):
    pages = [
        make_response(1, [], status=503, day=DAY_1),
        make_response(1, [record()], day=DAY_2),
    ]
    responses_path = parquet("log", pages, RESPONSE_SCHEMA)
    assert (
        hoplake(
            "run", "--responses", responses_path, "--date", DAY_1, DAY_2, "--retries", 0
        )
        == 1
    )
    assert collect_multiset(lake.gold.read(), "country", "brewery_count") == {
        ("X", 1): 1
    }

    assert hoplake("status") == 0
    assert capsys.readouterr().out.splitlines() == [
        f"{DAY_1} bronze=failed silver=pending gold=pending",
        f"{DAY_2} bronze=finished silver=finished gold=finished",
    ]


def test_layers_run_individually_with_custom_gold_path(
    lake, hoplake, parquet, tmp_path, caplog
):
    responses_path = parquet(
        "log", [make_response(1, [record("a"), record("b")])], RESPONSE_SCHEMA
    )
    assert hoplake("silver", "--date", DAY_1) == 1
    assert hoplake("bronze", "--date", DAY_1) == 1
    assert hoplake("bronze", "--date", DAY_1, "--responses", responses_path) == 0
    assert hoplake("silver", "--date", DAY_1) == 0
    assert hoplake("--place", f"gold={tmp_path}/out", "gold", "--single-file") == 0
    assert hoplake("dashboard") == 0

    published_df = lake.spark.read.parquet(f"{tmp_path}/out/brewery_counts")
    assert collect_multiset(published_df, "brewery_count") == {2: 1}
    assert "'brewery_count': 2" in caplog.text
    assert set(collect_multiset(read_dashboard(lake)[0], "brewery_count")) == {2}


@pytest.mark.parametrize("command", ["backfill", "guarded-backfill", "logged-backfill"])
def test_backfill_loads_valid_snapshots_then_fails_on_corrupt_snapshot(
    lake, hoplake, command
):
    # The last line is intentionally truncated.
    write_bronze(lake, (DAY_1, record("a")), (DAY_2, record("b")), (DAY_2, '{"id":'))
    assert hoplake(command) == 1
    assert collect_multiset(lake.silver.read(), "id") == {"a": 1}
    assert hoplake(command, "--to", DAY_1) == 0


def test_live_fetch_uses_cli_options_and_records_outcomes(lake, monkeypatch):
    def fetch(*options):
        args = parser.parse_args(
            ["--lake", "unused", "bronze", "--endpoint", URL, *options]
        )
        args.handler(lake, args)

    parser = cli.build_parser()
    monkeypatch.setattr(
        cli, "PageClient", partial(PageClient, handlers=[RequestValidatingServer([2])])
    )
    with pytest.raises(FetchError):
        fetch("--page-retries", "0")
    fetch("--header", "X-team: maps", "--timeout", "5")
    outcomes = collect_multiset(
        REPORTS["fetch_outcomes"].run(lake), "attempt", "outcome", "record_count"
    )
    assert set(outcomes) == {(1, "failed", 0), (2, "ok", 2)}


def test_history_skips_corrupt_snapshot_until_repaired(lake, hoplake):
    def read_listings():
        return set(
            collect_multiset(
                history.listings_table(lake).read(), "id", "dates_seen", "is_listed"
            )
        )

    # The last line is intentionally truncated.
    write_bronze(
        lake,
        (DAY_1, record("a")),
        (DAY_1, record("b")),
        (DAY_2, record("a")),
        (DAY_2, '{"id":'),
    )
    assert (hoplake("history"), hoplake("versions")) == (1, 1)
    assert read_listings() == {("a", 1, True), ("b", 1, True)}
    assert collect_multiset(history.versions_table(lake).read(), "valid_to") == {
        None: 2
    }

    write_bronze(lake, (DAY_2, record("a")), (DAY_2, record("b")))
    assert hoplake("history") == 0
    assert read_listings() == {("a", 2, True), ("b", 2, True)}

    write_bronze(lake, (DAY_2, record("a")))
    assert hoplake("history", "--start-over") == 0
    assert read_listings() == {("a", 2, True), ("b", 1, False)}


def test_loads_star_schema_and_expires_old_snapshots(lake, hoplake):
    write_bronze(lake, (DAY_1, record("a")), (DAY_2, record("b")))
    assert hoplake("star") == 0
    assert collect_multiset(star.read_star(lake), "id", "location_key") == {
        ("a", 1): 1,
        ("b", 1): 1,
    }
    assert hoplake("expire", "--keep-days", 0) == 0
    assert lake.bronze.dates() == [DAY_2]


def test_builds_derived_tables(lake, hoplake, parquet):
    write_bronze(
        lake,
        (DAY_1, record(city="Old")),
        (DAY_2, record(city="New")),
        (DAY_2, record(name=None)),
    )
    assert (
        hoplake("import-silver", parquet("store", [record(country="Y")], RECORD_SCHEMA))
        == 0
    )
    for command in ("quarantine", "history", "versions", "refresh-counts"):
        assert hoplake(command) == 0

    assert collect_multiset(
        quarantine.rejected_table(lake).read(), "line_id", "reason"
    ) == {(2, "no_name"): 1}
    assert collect_multiset(
        history.listings_table(lake).read(), "city", "dates_seen"
    ) == {("New", 2): 1}
    assert hoplake("as-of", DAY_1, "--store") == 0
    assert collect_multiset(
        lake.load("gold", "listings_2024_01_05", RECORD_SCHEMA), "city"
    ) == {"Old": 1}
    assert set(
        collect_multiset(gold.country_counts_table(lake).read(), *GOLD_SCHEMA.names)
    ) == {
        ("X", None, "New", "micro", 1),
        ("Y", None, None, "micro", 1),
    }


def test_imports_merges_migrates_and_compacts_silver(lake, hoplake, parquet):
    assert (
        hoplake(
            "import-silver", parquet("store", [record("a"), record("b")], RECORD_SCHEMA)
        )
        == 0
    )
    assert (
        hoplake(
            "merge-changes",
            parquet("feed", [change(1, "b", is_delete=True)], CHANGE_SCHEMA),
        )
        == 0
    )
    for name in ("c", "d"):
        assert hoplake("migrate", parquet(name, [record(name)], RECORD_SCHEMA)) == 0
    assert hoplake("compact") == 0
    assert set(collect_multiset(lake.silver.read(), "id")) == {"a", "c", "d"}
    assert len(lake.silver.read().inputFiles()) == 1


def test_stream_processes_available_data_and_stops(lake, hoplake, parquet):
    assert (
        hoplake(
            "stream",
            "current_records",
            parquet("feed", [change(1, "a")], CHANGE_SCHEMA),
        )
        == 0
    )
    assert collect_multiset(current_records_table(lake).read(), "id") == {"a": 1}


def test_report_prints_or_stores_results(lake, hoplake, parquet, capsys):
    hoplake("import-silver", parquet("store", [record()], RECORD_SCHEMA))
    assert hoplake("report", "distribution_by_type") == 0
    assert "micro" in capsys.readouterr().out
    assert hoplake("report", "distribution_by_type", "--store") == 0
    assert lake.spark.read.parquet(capsys.readouterr().out.strip()).collect() == [
        ("micro", 1)
    ]
    assert hoplake("report", "change_feed_lag") == 1


def test_unknown_layer_raises_usage_error(hoplake):
    with pytest.raises(SystemExit):
        hoplake("--place", "platinum=/elsewhere", "gold")


@pytest.fixture(scope="module")
def filled_lake(spark, awkward_dir, tmp_path_factory):
    path_overrides = {"silver/breweries": SILVER_STORE.path(awkward_dir)}
    lake = Lake(spark, str(tmp_path_factory.mktemp("filled")), path_overrides)
    lake.bronze.write(BRONZE_LINES.read(spark, awkward_dir))
    gold.run_gold(lake)
    return lake


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_resolves_columns_against_lake(filled_lake, awkward_dir, name):
    external_inputs = {
        "responses": API_PAGES,
        "changes": CHANGES,
        "pairs": MATCH_LABELS,
    }
    paths = [
        external_inputs[kind].path(awkward_dir)
        for kind in REPORTS[name].inputs
        if kind in external_inputs
    ]
    assert REPORTS[name].run(filled_lake, *paths).columns
