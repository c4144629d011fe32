"""Orchestrates the bronze, silver and gold jobs, resuming where an earlier run stopped."""

import json
import logging
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from enum import StrEnum
from functools import partial

from hoplake.location import Location
from hoplake.plans.bronze import run_bronze
from hoplake.plans.gold import run_gold
from hoplake.plans.silver import load_snapshot
from hoplake.sources.lake import Lake
from hoplake.sources.paged import PageSource

log = logging.getLogger(__name__)


class Status(StrEnum):
    PENDING = "pending"
    FINISHED = "finished"
    SKIPPED = "skipped"
    FAILED = "failed"


@dataclass(frozen=True)
class LayerOutcome:
    """The result of running one layer for one run date."""

    run_date: date
    layer: str
    status: Status
    tries: int = 0
    error: Exception | None = None


class RunLedger:
    """Persistent run state for a lake, stored as one small file per run date and layer.

    Silver and gold are tracked per silver partition layout, since layouts load independently.
    """

    def __init__(self, lake: Lake, split_by: str = "country"):
        self._folder = lake.root / "_runs"
        self._layout = "" if split_by == "country" else f"_by_{split_by}"

    def record(self, outcome: LayerOutcome) -> None:
        entry = {**vars(outcome), "recorded_at": datetime.now(UTC)}
        self._file(outcome.run_date, outcome.layer).write_text(
            json.dumps(entry, default=str)
        )

    def status(self, run_date: date, layer: str) -> Status:
        """Return a layer's status, or ``PENDING`` if its entry is missing or crash-truncated."""
        file = self._file(run_date, layer)
        if not file.exists():
            return Status.PENDING
        try:
            return Status(json.loads(file.read_bytes())["status"])
        except ValueError:
            return Status.PENDING

    def dates(self) -> list[date]:
        return [date.fromisoformat(folder.name) for folder in self._folder.children()]

    def finished_after(self, run_date: date, layer: str) -> bool:
        later_dates = (day for day in self.dates() if day > run_date)
        return any(self.status(day, layer) is Status.FINISHED for day in later_dates)

    def _file(self, run_date: date, layer: str) -> Location:
        name = layer if layer == "bronze" else layer + self._layout
        return self._folder / f"{run_date.isoformat()}/{name}.json"


@dataclass(frozen=True)
class Medallion:
    """A pipeline that runs the bronze, silver and gold layers.

    Without a ``source``, the run starts at silver using existing bronze data. A failing layer is
    retried up to ``retries`` times. If it still fails, that date's downstream layers do not run,
    but later dates still do.
    """

    lake: Lake
    source: PageSource | None = None
    split_by: str = "country"
    single_gold_file: bool = False
    retries: int = 3
    retry_pause_seconds: float = 120.0

    def run(self, run_dates: Iterable[date], again: bool = False) -> list[LayerOutcome]:
        """Run the unfinished layers of each date, oldest first. ``again`` reruns all layers."""
        return list(self.steps(run_dates, again))

    def steps(
        self, run_dates: Iterable[date], again: bool = False
    ) -> Iterator[LayerOutcome]:
        """Like ``run``, but yield after each layer so the caller can stop and resume later."""
        ledger = RunLedger(self.lake, self.split_by)
        for run_date in sorted(set(run_dates)):
            jobs = self._jobs(
                run_date, is_late=ledger.finished_after(run_date, "silver")
            )
            if again:
                for layer in reversed(jobs):
                    ledger.record(LayerOutcome(run_date, layer, Status.PENDING))
            for layer, job in jobs.items():
                if ledger.status(run_date, layer) is Status.FINISHED:
                    yield LayerOutcome(run_date, layer, Status.SKIPPED)
                    continue
                outcome = self._attempt(run_date, layer, job)
                ledger.record(outcome)
                yield outcome
                if outcome.status is Status.FAILED:
                    break

    def _jobs(self, run_date: date, is_late: bool) -> dict[str, Callable[[], object]]:
        """Build each layer's job. A late (backfilled) date must not overwrite newer data."""
        lake = self.lake
        jobs = {
            "silver": partial(
                load_snapshot, lake, run_date, self.split_by, keep_newer=is_late
            ),
            "gold": partial(run_gold, lake, self.single_gold_file, self.split_by),
        }
        if self.source is None:
            return jobs
        return {"bronze": partial(run_bronze, self.source, lake, run_date), **jobs}

    def _attempt(
        self, run_date: date, layer: str, job: Callable[[], object]
    ) -> LayerOutcome:
        attempts = 0
        while True:
            attempts += 1
            try:
                job()
                return LayerOutcome(run_date, layer, Status.FINISHED, attempts)
            except Exception as error:
                if attempts > self.retries:
                    log.error("%s of %s failed for good: %s", layer, run_date, error)
                    return LayerOutcome(run_date, layer, Status.FAILED, attempts, error)
                log.warning(
                    "%s of %s failed and will be retried: %s", layer, run_date, error
                )
                time.sleep(self.retry_pause_seconds)
