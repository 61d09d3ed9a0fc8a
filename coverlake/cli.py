"""Load, build, maintain and query a warehouse, or run any job on a folder of input tables."""

import argparse
import inspect
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from coverlake.jobs import discover_jobs
from coverlake.operators.allocation import CAP_EUR
from coverlake.plans.book import Book
from coverlake.plans.bronze import BRONZE_SCHEMAS, load_bronze
from coverlake.plans.compaction import DailyBronze
from coverlake.plans.file_checks import check_headers
from coverlake.plans.gold import build_gold
from coverlake.plans.maintenance import (
    CurrentFlags,
    CurrentPositions,
    DailySilver,
    restate_silver,
)
from coverlake.plans.silver import (
    BUSINESS_VIEW,
    BuildReport,
    create_business_view,
    publish_strict_silver,
    refresh_all,
    refresh_silver,
)
from coverlake.session import build_session
from coverlake.sources.export import export_csv
from coverlake.sources.layouts import LINE_TABLES
from coverlake.sources.lines import read_lines
from coverlake.sources.tables import read_delivery
from coverlake.sources.warehouse import Warehouse
from coverlake.streaming.exposure import GroupExposure, track_group_exposure
from coverlake.streaming.feeds import CHANGE_FEED, DAILY_FEED, read_feed_stream
from coverlake.streaming.grants import grant_caps
from coverlake.streaming.ingest import drop_resent_rows, enrich_arrivals, ingest_files
from coverlake.streaming.matches import match_flag_changes
from coverlake.streaming.monitors import track_quality, track_snapshot_totals
from coverlake.streaming.sinks import drain

_CSV_FEEDS = {layout.table: layout for layout in LINE_TABLES.values()}

_TABLE_NAME = re.compile(r"\b(?:bronze|silver|gold|live|quality)\.\w+")
_VIEWS = {
    BUSINESS_VIEW: create_business_view,
    **{table.TABLE: table for table in (CurrentPositions, CurrentFlags, GroupExposure)},
}

_DAILY_STREAMS = {
    "drop-resent": drop_resent_rows,
    "snapshot-totals": track_snapshot_totals,
    "quality": track_quality,
}
_DAILY_STREAMS_WITH_LOOKUPS = {
    "enrich": enrich_arrivals,
    "group-exposure": track_group_exposure,
    "grant-caps": grant_caps,
}


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.prefix)


def _feed_paths(args: argparse.Namespace) -> dict[str, str]:
    return {feed: getattr(args, feed) for feed in BRONZE_SCHEMAS}


def _read_input_feed(args: argparse.Namespace, layout: str) -> DataFrame:
    return read_delivery(build_session(), args.path, layout)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _run_streaming_query(writer: DataStreamWriter, args: argparse.Namespace) -> None:
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        drain(writer)


def _print_report(report: BuildReport) -> None:
    for stage, row_count in report.rows.items():
        print(f"{stage}: {row_count} rows")
    for source, malformed_count in report.malformed_dates.items():
        print(f"{source}: {malformed_count} malformed onboarding dates")


def _load_bronze(args: argparse.Namespace) -> None:
    """Overwrite the four bronze tables from source files."""
    for feed, df in load_bronze(_warehouse(args), _feed_paths(args)).items():
        print(f"bronze.{feed}: {df.count()} rows")


def _build_silver(args: argparse.Namespace) -> None:
    """Rebuild the silver table and its export from bronze."""
    if args.strict:
        export_csv(publish_strict_silver(_warehouse(args), args.cap), args.export)
    else:
        _print_report(refresh_silver(_warehouse(args), args.export, args.cap))


def _refresh(args: argparse.Namespace) -> None:
    """Load bronze and build silver in one run."""
    _print_report(
        refresh_all(_warehouse(args), _feed_paths(args), args.export, args.cap)
    )


def _restate(args: argparse.Namespace) -> None:
    """Apply rate corrections to bronze, the affected groups in silver, and the export."""
    restated_df = restate_silver(
        _warehouse(args), _read_input_feed(args, "rate_corrections"), args.cap
    )
    export_csv(restated_df, args.export)


def _build_gold(args: argparse.Namespace) -> None:
    """Rebuild the client and group dimensions and the facts from silver."""
    build_gold(_warehouse(args))


def _append_daily(args: argparse.Namespace) -> None:
    """Append raw daily rows to bronze.source1_daily."""
    DailyBronze(_warehouse(args)).append(_read_input_feed(args, DAILY_FEED))


def _compact_daily(args: argparse.Namespace) -> None:
    """Compact bronze.source1_daily into few files per date, arranged by client."""
    DailyBronze(_warehouse(args)).compact()


def _merge_positions(args: argparse.Namespace) -> None:
    """Merge daily rows into silver.current_positions, or start it from an extract."""
    table = CurrentPositions(_warehouse(args))
    if args.start:
        table.start_from(_read_input_feed(args, "source1"))
    else:
        table.merge(_read_input_feed(args, DAILY_FEED))


def _merge_flags(args: argparse.Namespace) -> None:
    """Merge changes into silver.secured_flags, or start it from a full listing."""
    table = CurrentFlags(_warehouse(args))
    if args.start:
        table.start_from(_read_input_feed(args, "secured_flags"))
    else:
        table.merge(_read_input_feed(args, CHANGE_FEED))


def _sync_daily_positions(args: argparse.Namespace) -> None:
    """Bring silver.daily_positions up to date with the daily feed."""
    warehouse = _warehouse(args)
    table = DailySilver(warehouse, Book.from_bronze(warehouse), args.cap)
    table.catch_up(_read_input_feed(args, DAILY_FEED))


def _ingest(args: argparse.Namespace) -> None:
    """Append the first system's CSV files to bronze.source1_landed as they land."""
    _run_streaming_query(ingest_files(_warehouse(args), args.path), args)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the landing folder of the daily feed."""
    warehouse = _warehouse(args)
    feed_df = read_feed_stream(warehouse.spark, args.path, DAILY_FEED, args.batch_bytes)
    if args.job in _DAILY_STREAMS:
        writer = _DAILY_STREAMS[args.job](warehouse, feed_df)
    else:
        writer = _DAILY_STREAMS_WITH_LOOKUPS[args.job](
            warehouse, feed_df, Book.from_bronze(warehouse)
        )
    _run_streaming_query(writer, args)


def _match_changes(args: argparse.Namespace) -> None:
    """Match the daily feed stream against the flag change stream."""
    warehouse = _warehouse(args)
    feed_df = read_feed_stream(warehouse.spark, args.path, DAILY_FEED, args.batch_bytes)
    changes_df = read_feed_stream(
        warehouse.spark, args.changes, CHANGE_FEED, args.batch_bytes
    )
    _run_streaming_query(match_flag_changes(warehouse, feed_df, changes_df), args)


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse tables."""
    warehouse = _warehouse(args)
    for table in set(
        _TABLE_NAME.findall(args.statement.lower().replace(args.prefix, ""))
    ):
        if table in _VIEWS:
            _VIEWS[table](warehouse)
        warehouse.read(table)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _check_headers(args: argparse.Namespace) -> None:
    """Validate the headers of source CSV files against their feed's layout."""
    _write_or_show(
        check_headers(read_lines(build_session(), args.path), _CSV_FEEDS[args.feed]),
        args,
    )


def _run(args: argparse.Namespace) -> None:
    """Run a job on a folder of input tables."""
    _write_or_show(discover_jobs()[args.job](build_session(), args.data_dir), args)


def _list_jobs(args: argparse.Namespace) -> None:
    """List the jobs available to the "run" command."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    make_parent_parser = partial(argparse.ArgumentParser, add_help=False)
    warehouse_opts = make_parent_parser()
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    warehouse_opts.add_argument(
        "--prefix", default="", help="put before the layers in the catalog"
    )
    feed_opts = make_parent_parser()
    for feed in BRONZE_SCHEMAS:
        feed_opts.add_argument(
            f"--{feed.replace('_', '-')}", required=True, help="file or folder"
        )
    path_opts = make_parent_parser()
    path_opts.add_argument("path", help="file or folder to read")
    cap_opts = make_parent_parser()
    cap_opts.add_argument(
        "--cap", type=float, default=CAP_EUR, help="euros secured per group"
    )
    silver_opts = make_parent_parser(parents=[cap_opts])
    silver_opts.add_argument("--export", required=True, help="folder of the CSV export")
    start_opts = make_parent_parser()
    start_opts.add_argument(
        "--start", action="store_true", help="replace the table by a full listing"
    )
    trigger_opts = make_parent_parser()
    trigger_opts.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    stream_opts = make_parent_parser(parents=[trigger_opts])
    stream_opts.add_argument(
        "--batch-bytes", type=int, default=64 * 1024**3, help="input per batch"
    )
    output_opts = make_parent_parser()
    output_opts.add_argument(
        "--output", help="new folder for the whole result as Parquet"
    )
    output_opts.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="coverlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, action, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    add_command("load-bronze", _load_bronze, warehouse_opts, feed_opts)
    add_command(
        "build-silver", _build_silver, warehouse_opts, silver_opts
    ).add_argument(
        "--strict",
        action="store_true",
        help="one row per source row, no unconverted amounts",
    )
    add_command("refresh", _refresh, warehouse_opts, feed_opts, silver_opts)
    add_command("restate", _restate, warehouse_opts, path_opts, silver_opts)
    add_command("build-gold", _build_gold, warehouse_opts)
    add_command("append-daily", _append_daily, warehouse_opts, path_opts)
    add_command("compact-daily", _compact_daily, warehouse_opts)
    add_command(
        "merge-positions", _merge_positions, warehouse_opts, path_opts, start_opts
    )
    add_command("merge-flags", _merge_flags, warehouse_opts, path_opts, start_opts)
    add_command("catch-up", _sync_daily_positions, warehouse_opts, path_opts, cap_opts)
    add_command("ingest", _ingest, warehouse_opts, path_opts, trigger_opts)
    add_command("stream", _stream, warehouse_opts, path_opts, stream_opts).add_argument(
        "--job", required=True, choices=[*_DAILY_STREAMS, *_DAILY_STREAMS_WITH_LOOKUPS]
    )
    add_command(
        "match-changes", _match_changes, warehouse_opts, path_opts, stream_opts
    ).add_argument("changes", help="landing folder of the flag changes")
    add_command("sql", _sql, warehouse_opts, output_opts).add_argument("statement")
    add_command("check-headers", _check_headers, path_opts, output_opts).add_argument(
        "--feed", required=True, choices=_CSV_FEEDS
    )
    run_parser = add_command("run", _run, output_opts)
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run_parser.add_argument("data_dir")
    add_command("jobs", _list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.action(args)
