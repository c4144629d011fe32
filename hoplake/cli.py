"""Command-line interface with one subcommand per job, for a scheduler or ``spark-submit``."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from hoplake.catalog import REPORTS, STREAMS
from hoplake.errors import LakeError
from hoplake.plans import (
    bronze,
    compaction,
    dashboard,
    gold,
    history,
    merges,
    quarantine,
    silver,
)
from hoplake.plans.load_log import load_with_log
from hoplake.plans.medallion import Medallion, RunLedger, Status
from hoplake.plans.retention import RETENTION_DAYS, expire_snapshots
from hoplake.plans.sketches import write_id_sketches
from hoplake.plans.star import load_star
from hoplake.schema import CHANGE_SCHEMA, RECORD_SCHEMA, RESPONSE_SCHEMA
from hoplake.scratch import materialize
from hoplake.session import build_session
from hoplake.sources.lake import LAYERS, Lake
from hoplake.sources.page_client import PageClient
from hoplake.sources.paged import Endpoint, Paginator, PageSource, ResponseLog
from hoplake.streaming.runner import read_parquet_stream

log = logging.getLogger(__name__)

# Each partition is a directory, so only low-cardinality columns are allowed.
PARTITION_FIELDS = ("country", "state", "state_province", "brewery_type")

Handler = Callable[[Lake, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if its job failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hoplake").setLevel(logging.INFO)
    try:
        args.handler(Lake(build_session(), args.lake, dict(args.place)), args)
    except LakeError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hoplake", description="Jobs of the brewery data lake."
    )
    parser.add_argument(
        "--lake", required=True, metavar="URI", help="the lake's root folder"
    )
    parser.add_argument(
        "--place",
        type=_parse_location_override,
        action="append",
        default=[],
        metavar="LAYER[/TABLE]=URI",
        help="keep a layer or a single table outside the root folder",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Handler, *options: Callable[[ArgumentParser], None]
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_option in options:
            add_option(subparser)
        return subparser

    run_parser = add_command(
        "run", _run, _add_source_options, _add_partition_option, _add_single_file_option
    )
    run_parser.add_argument(
        "--date", type=date.fromisoformat, nargs="+", default=[date.today()]
    )
    run_parser.add_argument(
        "--again", action="store_true", help="also rerun the finished layers"
    )
    run_parser.add_argument("--retries", type=int, default=Medallion.retries)
    run_parser.add_argument(
        "--retry-pause", type=float, default=Medallion.retry_pause_seconds
    )

    add_command("bronze", _bronze, _add_source_options, _add_date_option)
    silver_parser = add_command(
        "silver", _silver, _add_date_option, _add_partition_option
    )
    silver_parser.add_argument(
        "--full-refresh", action="store_true", help="drop countries the day lacks"
    )
    add_command("gold", _gold, _add_partition_option, _add_single_file_option)
    add_command("dashboard", _dashboard)
    add_command("status", _status, _add_partition_option)

    add_command("backfill", _backfill, _add_date_range_options, _add_partition_option)
    guarded_parser = add_command(
        "guarded-backfill", _guarded_backfill, _add_date_range_options
    )
    guarded_parser.add_argument(
        "--min-percent", type=int, default=silver.MIN_ROW_COUNT_PERCENT
    )
    add_command("refresh-counts", _refresh_counts, _add_date_range_options)
    add_command("quarantine", _quarantine, _add_date_range_options)
    add_command("logged-backfill", _logged_backfill, _add_date_range_options)
    add_command("star", _star, _add_date_range_options)
    history_parser = add_command("history", _history, _add_date_range_options)
    history_parser.add_argument(
        "--start-over", action="store_true", help="forget the days merged so far"
    )
    add_command("versions", _versions).set_defaults(first=date.min, last=date.max)
    expire_parser = add_command("expire", _expire, _add_store_option)
    expire_parser.add_argument("--keep-days", type=int, default=RETENTION_DAYS)
    add_command("import-silver", _import_silver, _add_path_argument)
    add_command("migrate", _migrate, _add_path_argument)
    add_command("merge-changes", _merge_changes, _add_path_argument)
    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument(
        "--rows-per-file", type=int, default=compaction.ROWS_PER_FILE
    )

    as_of_parser = add_command("as-of", _as_of, _add_store_option)
    as_of_parser.add_argument("date", type=date.fromisoformat)

    report_parser = add_command("report", _report, _add_store_option)
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="%(choices)s"
    )
    report_parser.add_argument(
        "--input", metavar="PATH", help="responses, changes or labelled pairs"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=sorted(STREAMS))
    _add_path_argument(stream_parser)
    stream_parser.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def _add_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument("--endpoint", metavar="URL", help="a live paged endpoint")
    source_group.add_argument(
        "--responses", metavar="PATH", help="a Parquet log of its responses"
    )
    parser.add_argument("--connections", type=int, default=Paginator.connections)
    parser.add_argument(
        "--header",
        type=_parse_header,
        action="append",
        default=[],
        metavar="NAME:VALUE",
    )
    parser.add_argument(
        "--timeout", type=float, default=PageClient.timeout_seconds, help="seconds"
    )
    parser.add_argument("--page-retries", type=int, default=PageClient.retries)


def _add_date_option(parser: ArgumentParser) -> None:
    parser.add_argument("--date", type=date.fromisoformat, default=date.today())


def _add_date_range_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--from", dest="first", type=date.fromisoformat, default=date.min
    )
    parser.add_argument("--to", dest="last", type=date.fromisoformat, default=date.max)


def _add_partition_option(parser: ArgumentParser) -> None:
    parser.add_argument("--split-by", choices=PARTITION_FIELDS, default="country")


def _add_single_file_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--single-file", action="store_true", help="write gold as one file"
    )


def _add_store_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", action="store_true", help="write all rows to a table in gold"
    )


def _add_path_argument(parser: ArgumentParser) -> None:
    parser.add_argument("path", help="a Parquet file or folder")


def _parse_location_override(text: str) -> tuple[str, str]:
    target, _, uri = text.partition("=")
    if not uri or target.partition("/")[0] not in LAYERS:
        raise ArgumentTypeError(
            f"expected one of {', '.join(LAYERS)}, then [/TABLE]=URI"
        )
    return target, uri


def _parse_header(text: str) -> tuple[str, str]:
    name, colon, value = text.partition(":")
    if not colon or not name.strip():
        raise ArgumentTypeError("expected NAME:VALUE")
    return name.strip(), value.strip()


def _build_page_source(lake: Lake, args: Namespace) -> PageSource | None:
    if args.endpoint:
        client = PageClient(
            timeout_seconds=args.timeout,
            retries=args.page_retries,
            headers=dict(args.header),
        )
        return Endpoint(args.endpoint, Paginator(client, args.connections))
    if args.responses:
        return ResponseLog(
            lake.spark.read.schema(RESPONSE_SCHEMA).parquet(args.responses)
        )
    return None


def _get_snapshot_dates(lake: Lake, args: Namespace) -> list[date]:
    return [day for day in lake.bronze.dates() if args.first <= day <= args.last]


@contextmanager
def _iter_valid_snapshots(lake: Lake, args: Namespace) -> Iterator[DataFrame]:
    """Yield the snapshots in range that a daily load would accept, then raise for any others."""
    dates = _get_snapshot_dates(lake, args)
    malformed_dates = bronze.find_malformed_dates(lake.bronze.read(dates))
    yield bronze.read_snapshots(
        lake, [day for day in dates if day not in malformed_dates]
    )
    if malformed_dates:
        raise LakeError(
            f"left out the malformed snapshots of {', '.join(map(str, malformed_dates))}"
        )


def _show_or_store(lake: Lake, args: Namespace, name: str, df: DataFrame) -> None:
    if args.store:
        print(lake.store("gold", name, df))
    else:
        df.show(truncate=40)


def _run(lake: Lake, args: Namespace) -> None:
    """Run the unfinished layers for each date, using existing bronze data if no source is given."""
    job = Medallion(
        lake,
        _build_page_source(lake, args),
        args.split_by,
        args.single_file,
        args.retries,
        args.retry_pause,
    )
    failures = [
        step for step in job.run(args.date, args.again) if step.status is Status.FAILED
    ]
    if failures:
        raise LakeError(
            ", ".join(f"{step.layer} of {step.run_date} failed" for step in failures)
        )


def _bronze(lake: Lake, args: Namespace) -> None:
    """Ingest all pages into the bronze snapshot for a date."""
    source = _build_page_source(lake, args)
    if source is None:
        raise LakeError("bronze needs --endpoint or --responses")
    bronze.run_bronze(source, lake, args.date)


def _silver(lake: Lake, args: Namespace) -> None:
    """Clean the snapshot for a date and overwrite its countries in silver."""
    silver.load_snapshot(lake, args.date, args.split_by, full_refresh=args.full_refresh)


def _gold(lake: Lake, args: Namespace) -> None:
    """Aggregate silver into gold counts and show the five largest groups."""
    gold.run_gold(lake, args.single_file, args.split_by)


def _dashboard(lake: Lake, args: Namespace) -> None:
    """Publish the dashboard's counts and map points."""
    dashboard.refresh_dashboard(lake)


def _status(lake: Lake, args: Namespace) -> None:
    """Show the status of each layer by run date."""
    ledger = RunLedger(lake, args.split_by)
    for run_date in ledger.dates():
        print(
            run_date, *(f"{layer}={ledger.status(run_date, layer)}" for layer in LAYERS)
        )


def _backfill(lake: Lake, args: Namespace) -> None:
    """Backfill silver from a range of bronze snapshots, skipping malformed ones."""
    with _iter_valid_snapshots(lake, args) as snapshots_df:
        silver.backfill_silver(lake, snapshots_df, split_by=args.split_by)


def _guarded_backfill(lake: Lake, args: Namespace) -> None:
    """Backfill silver, skipping loads that would drop a country's row count below the threshold."""
    with _iter_valid_snapshots(lake, args) as snapshots_df:
        silver.backfill_guarded(lake, snapshots_df, args.min_percent)


def _refresh_counts(lake: Lake, args: Namespace) -> None:
    """Refresh counts only for the countries loaded from a range of bronze snapshots."""
    if not gold.country_counts_table(lake).exists():
        gold.initialize_country_counts(lake, lake.silver.read())
    with _iter_valid_snapshots(lake, args) as snapshots_df:
        gold.refresh_country_counts(lake, snapshots_df)


def _quarantine(lake: Lake, args: Namespace) -> None:
    """Split bronze snapshots into accepted records and rejected lines."""
    quarantine.quarantine_bronze(lake, _get_snapshot_dates(lake, args))


def _logged_backfill(lake: Lake, args: Namespace) -> None:
    """Backfill silver one day at a time, logging each load's changes per country."""
    with _iter_valid_snapshots(lake, args) as snapshots_df:
        for day, countries in load_with_log(lake, snapshots_df).items():
            log.info("%s replaced %s", day, countries)


def _star(lake: Lake, args: Namespace) -> None:
    """Load bronze snapshots into the dashboard's dimension and fact tables."""
    with _iter_valid_snapshots(lake, args) as snapshots_df:
        load_star(lake, snapshots_df)


def _history(lake: Lake, args: Namespace) -> None:
    """Load valid bronze snapshots into the listing, daily count and id sketch tables."""
    with _iter_valid_snapshots(lake, args) as snapshots_df:
        snapshots_df = materialize(snapshots_df)
        history.merge_snapshots(lake, snapshots_df, args.start_over)
        gold.write_daily_counts(lake, snapshots_df)
        write_id_sketches(lake, snapshots_df)


def _versions(lake: Lake, args: Namespace) -> None:
    """Rebuild the version history of every listing from all valid bronze snapshots."""
    with _iter_valid_snapshots(lake, args) as snapshots_df:
        history.build_versions(lake, snapshots_df)


def _expire(lake: Lake, args: Namespace) -> None:
    """Expire old bronze snapshots that are not needed to rebuild silver."""
    _show_or_store(
        lake, args, "report_bronze_retention", expire_snapshots(lake, args.keep_days)
    )


def _import_silver(lake: Lake, args: Namespace) -> None:
    """Overwrite silver with externally cleaned records."""
    silver.import_silver(lake, lake.spark.read.schema(RECORD_SCHEMA).parquet(args.path))


def _migrate(lake: Lake, args: Namespace) -> None:
    """Insert listings from legacy-schema files that are missing from silver."""
    merges.migrate_legacy(lake, lake.spark.read.parquet(args.path, mergeSchema=True))


def _merge_changes(lake: Lake, args: Namespace) -> None:
    """Merge a change feed of inserts, updates and deletes into silver."""
    merges.apply_changes(lake, lake.spark.read.schema(CHANGE_SCHEMA).parquet(args.path))


def _compact(lake: Lake, args: Namespace) -> None:
    """Compact silver country partitions that have too many files or oversized files."""
    log.info(
        "rewrote %d countries", len(compaction.compact_silver(lake, args.rows_per_file))
    )


def _as_of(lake: Lake, args: Namespace) -> None:
    """Show or store the listings as of a past date, using the version history."""
    listings_df = history.listings_as_of(
        history.versions_table(lake).read_or_warn(), args.date
    )
    _show_or_store(lake, args, f"listings_{args.date:%Y_%m_%d}", listings_df)


def _report(lake: Lake, args: Namespace) -> None:
    """Show the first rows of a report, or store all of them."""
    _show_or_store(
        lake, args, f"report_{args.name}", REPORTS[args.name].run(lake, args.input)
    )


def _stream(lake: Lake, args: Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    job = STREAMS[args.name]
    stream_df = read_parquet_stream(
        lake.spark, args.path, job.schema, args.files_per_batch
    )
    job.start(stream_df, lake, args.interval).awaitTermination()
