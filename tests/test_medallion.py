"""Tests for medallion pipeline orchestration: failures, retries and restarts."""

from pathlib import Path

import pytest

from hoplake.plans import medallion
from hoplake.plans.bronze import export_snapshots
from hoplake.plans.medallion import Medallion, RunLedger, Status
from hoplake.schema import DATED_RECORD_SCHEMA, RECORD_SCHEMA, RESPONSE_SCHEMA
from hoplake.sources.paged import ResponseLog
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    collect_multiset,
    dated,
    create_df,
    record,
    make_response,
    write_parquet,
)


def summarize_outcomes(outcomes):
    return [(step.run_date, step.layer, step.status.value) for step in outcomes]


@pytest.fixture
def job(lake):
    rows = [
        dated(DAY_1, "a"),
        dated(DAY_1, "b", country="Y"),
        dated(DAY_2, "c"),
        dated(DAY_2, "d"),
    ]
    export_snapshots(create_df(lake.spark, rows, DATED_RECORD_SCHEMA), lake)
    return Medallion(lake, retry_pause_seconds=0)


def test_failure_blocks_downstream_layers_but_not_later_dates(lake):
    responses = [
        make_response(1, [], status=500, day=DAY_1),
        make_response(1, [record()], day=DAY_2),
        make_response(1, [], day=DAY_3),
    ]
    job = Medallion(
        lake, ResponseLog(create_df(lake.spark, responses, RESPONSE_SCHEMA)), retries=0
    )
    layers = ("bronze", "silver", "gold")
    assert summarize_outcomes(job.run([DAY_3, DAY_1, DAY_2])) == [
        (DAY_1, "bronze", "failed"),
        *((day, layer, "finished") for day in (DAY_2, DAY_3) for layer in layers),
    ]
    assert collect_multiset(lake.gold.read(), "country", "brewery_count") == {
        ("X", 1): 1
    }
    assert RunLedger(lake).status(DAY_1, "bronze") is Status.FAILED


def test_restart_skips_finished_layers_and_ignores_uncommitted_files(lake, job):
    assert summarize_outcomes([next(job.steps([DAY_1, DAY_2]))]) == [
        (DAY_1, "silver", "finished")
    ]
    for staging_dir in (".spark-staging-1", "_temporary"):
        write_parquet(
            f"{lake.silver.folder}/{staging_dir}/part-0.parquet",
            [record()],
            RECORD_SCHEMA,
        )

    assert summarize_outcomes(Medallion(lake).run([DAY_1, DAY_2])) == [
        (DAY_1, "silver", "skipped"),
        (DAY_1, "gold", "finished"),
        (DAY_2, "silver", "finished"),
        (DAY_2, "gold", "finished"),
    ]
    assert collect_multiset(lake.gold.read(), "country", "brewery_count") == {
        ("X", 2): 1,
        ("Y", 1): 1,
    }


@pytest.mark.parametrize(
    ("failures", "status"), [(3, Status.FINISHED), (4, Status.FAILED)]
)
def test_retries_failed_layer_three_times(job, monkeypatch, failures, status):
    errors = [OSError("storage is away")] * failures

    def flaky_gold(*_):
        if errors:
            raise errors.pop()

    monkeypatch.setattr(medallion, "run_gold", flaky_gold)
    outcome = job.run([DAY_1])[-1]
    assert (outcome.layer, outcome.status, outcome.tries) == ("gold", status, 4)


def test_backfilled_date_does_not_overwrite_newer_rows(lake, job):
    job.run([DAY_2])
    job.run([DAY_1, DAY_2])
    assert set(collect_multiset(lake.silver.read(), "id")) == {"b", "c", "d"}
    assert collect_multiset(lake.gold.read(), "country", "brewery_count") == {
        ("X", 2): 1,
        ("Y", 1): 1,
    }


def test_finished_layers_rerun_when_forced_or_ledger_entry_is_truncated(lake, job):
    job.run([DAY_1])
    assert [step.status for step in job.run([DAY_1], again=True)] == [
        "finished",
        "finished",
    ]

    entry_path = Path(f"{lake.root}/_runs/{DAY_2}/silver.json")
    entry_path.parent.mkdir()
    entry_path.write_text('{"status": "fin')
    assert RunLedger(lake).status(DAY_2, "silver") is Status.PENDING


def test_run_status_is_tracked_per_partition_layout(lake):
    export_snapshots(
        create_df(lake.spark, [dated(DAY_1, state="North")], DATED_RECORD_SCHEMA), lake
    )
    for partition_column in ("country", "state"):
        Medallion(lake, split_by=partition_column).run([DAY_1])
        assert lake.silver_by(partition_column).read().count() == 1
