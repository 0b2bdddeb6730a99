"""Run the jobs and named queries from a shell or a scheduler."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.sql import as_utc
from stationlake.jobs import (
    cataloguing,
    consolidation,
    formatting,
    importing,
    repairing,
)
from stationlake.jobs.archive import Archive
from stationlake.jobs.refresh import refresh_from_folder
from stationlake.jobs.run import logger
from stationlake.jobs.updating import update_archive
from stationlake.operators.catalog import count_files, select_files
from stationlake.operators.quarantine import select_entries
from stationlake.plans.index import named_queries
from stationlake.schemas import SERIES_TYPES
from stationlake.session import build_session
from stationlake.sinks.exports import EXPORT_FORMATS, export_table
from stationlake.sources import registries
from stationlake.sources.logger_files import read_logger_lines
from stationlake.sources.tables import read_tables
from stationlake.sources.text_files import read_month_folder
from stationlake.storage import Location


def _open_existing_archive(spark: SparkSession, args: Namespace) -> Archive:
    """A mistyped folder would otherwise pass for an archive with nothing in it."""
    if not Location(spark, args.archive).exists():
        raise FileNotFoundError(f"There is no archive at {args.archive}")
    return Archive(spark, args.archive)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query or job over a folder of tables."""
    query = named_queries()[args.name]
    accepted = inspect.signature(query).parameters
    if "output" in accepted and not args.output:
        raise ValueError(f"{args.name} writes files; say where with --output")
    if args.station and "stations" not in accepted:
        raise ValueError(f"{args.name} takes no --station")
    options = {"now": args.now, "output": args.output, "stations": args.station}
    tables = args.tables
    if args.archive:
        tables = importing.tables_with_archive(
            tables, _open_existing_archive(spark, args), args.station
        )
    return query(spark, tables, **{k: v for k, v in options.items() if k in accepted})


def _import(spark: SparkSession, args: Namespace) -> None:
    """Gather logger files, registries and an archive into a new folder of tables."""
    inputs = {
        "logger_lines": (read_logger_lines, args.logger_folder),
        "station_manifest": (registries.read_manifest, args.manifest),
        "header_registry": (registries.read_header_registry, args.registry),
        "column_aliases": (registries.read_column_aliases, args.aliases),
        "station_sites": (registries.read_station_list, args.station_list),
    }
    given = {name: read(spark, path) for name, (read, path) in inputs.items() if path}
    tables = importing.fill_missing_tables(spark, given)
    if args.archive:
        tables = importing.tables_with_archive(
            tables, _open_existing_archive(spark, args)
        )
    importing.write_tables(spark, tables, args.tables)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Discover headers and write snapshots straight from a logger folder, and show them."""
    manifest, registry = read_tables(
        spark, args.tables, "station_manifest", "header_registry"
    )
    return refresh_from_folder(
        manifest, registry, args.logger_folder, args.archive, args.now, args.station
    ).rows


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Format new months, repair the given entries, quarantine new failures and consolidate."""
    registry, aliases = read_tables(
        spark, args.tables, "header_registry", "column_aliases"
    )
    if args.logger_folder:
        lines = read_logger_lines(spark, args.logger_folder)
    else:
        (lines,) = read_tables(spark, args.tables, "logger_lines")
    archive = Archive(spark, args.archive)
    return update_archive(archive, lines, registry, aliases, args.now, args.qid).rows


def _catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Catalogue the logger files of a folder tree, and count them."""
    catalog = cataloguing.build_catalog(
        spark, args.logger_folder, args.archive, args.now.year
    )
    return count_files(catalog).orderBy("dimension", "report_rank")


def _files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the catalogued files that pass the filters."""
    return select_files(
        cataloguing.load_catalog(spark, args.archive),
        args.logger_folder or "",
        args.station,
        args.historical,
        args.type,
        args.year,
        args.id,
    )


def _format(spark: SparkSession, args: Namespace) -> DataFrame:
    """Format logger files into month files, and quarantine the days that fail."""
    registry, aliases = read_tables(
        spark, args.tables, "header_registry", "column_aliases"
    )
    if args.logger_folder:
        lines = read_logger_lines(spark, args.logger_folder, _files(spark, args))
    elif (args.historical, args.year, args.id) == (None, None, None):
        (lines,) = read_tables(spark, args.tables, "logger_lines")
    else:
        raise ValueError(
            "--historical, --year and --id select from a catalogued --logger-folder"
        )
    types = [args.type] if args.type else []
    archive = Archive(spark, args.archive)
    return formatting.format_files(
        archive, lines, registry, aliases, args.now, args.station, types, args.overwrite
    ).rows


def _ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the quarantine ledger's entries that pass the filters."""
    ledger = _open_existing_archive(spark, args).ledger()
    return select_entries(ledger, args.station, args.type, args.treated, args.qid)


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge mended days from the quarantine back into their month files."""
    archive = _open_existing_archive(spark, args)
    repaired = repairing.repair_blocks(
        archive, args.now, args.station, args.type, args.qid, args.merge_failing
    )
    return repaired.ledger.filter("closed_now")


def _consolidate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the month files of one type into its base."""
    if args.month_folder:
        archive = Archive(
            spark, args.archive, read_month_folder(spark, args.month_folder)
        )
    else:
        archive = _open_existing_archive(spark, args)
    if args.rebuild:
        return consolidation.rebuild(archive, args.type, args.now).rows
    return consolidation.consolidate(archive, args.type, args.now, args.overwrite).rows


def _common_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--master", help="Spark master, unless spark-submit gives one")
    options.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    options.add_argument(
        "--now",
        type=lambda text: as_utc(datetime.fromisoformat(text)),
        default=datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0),
        help="run time in UTC; give the same again to resume a stopped run",
    )
    options.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    options.add_argument(
        "--export", metavar="FOLDER", help="write the whole result there instead"
    )
    options.add_argument("--export-format", choices=EXPORT_FORMATS, default="parquet")
    options.add_argument("--compression")
    options.add_argument("--encoding", default="UTF-8")
    return options


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stationlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")
    common = _common_options()

    def command(action: Callable, *required_folders: str) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__[1:], help=action.__doc__, parents=[common]
        )
        added.set_defaults(action=action)
        for folder in required_folders:
            added.add_argument(folder, required=True, metavar="FOLDER")
        return added

    run = command(_run, "--tables")
    run.add_argument("name", choices=named_queries(), metavar="NAME")
    run.add_argument(
        "--archive", metavar="FOLDER", help="read what jobs wrote from there"
    )
    run.add_argument("--output", metavar="FOLDER", help="where a job writes")

    gather = command(_import, "--tables")
    for source in (
        "logger-folder",
        "manifest",
        "registry",
        "aliases",
        "station-list",
        "archive",
    ):
        gather.add_argument(f"--{source}", metavar="PATH")

    live = command(_refresh, "--tables", "--logger-folder", "--archive")
    for added in (run, live):
        added.add_argument(
            "--station", nargs="+", default=[], help="show only these stations"
        )

    update = command(_update, "--tables", "--archive")
    update.add_argument(
        "--logger-folder", metavar="FOLDER", help="read the raw files from there"
    )
    update.add_argument(
        "--qid", type=int, nargs="*", help="entries to repair; by default all"
    )

    command(_catalog, "--logger-folder", "--archive")

    files = command(_files, "--archive")
    formatter = command(_format, "--tables", "--archive")
    for added in (files, formatter):
        added.add_argument(
            "--logger-folder", metavar="FOLDER", help="the catalogued tree"
        )
        added.add_argument("--historical", action=BooleanOptionalAction)
        added.add_argument("--year", type=int)
        added.add_argument("--id", type=int, help="catalogue id")
    formatter.add_argument(
        "--overwrite", action="store_true", help="replace existing months"
    )

    ledger = command(_ledger, "--archive")
    repair = command(_repair, "--archive")
    for added in (ledger, repair):
        added.add_argument("--qid", type=int, nargs="+", default=[])
    ledger.add_argument("--treated", action="store_true")
    repair.add_argument("--merge-failing", action=BooleanOptionalAction, default=True)

    for added in (files, formatter, ledger, repair):
        added.add_argument("--station", nargs="+", default=[])
        added.add_argument("--type")

    consolidate = command(_consolidate, "--archive")
    consolidate.add_argument("--type", required=True, choices=SERIES_TYPES)
    consolidate.add_argument(
        "--month-folder", metavar="FOLDER", help="further month files"
    )
    mode = consolidate.add_mutually_exclusive_group()
    mode.add_argument(
        "--overwrite", action="store_true", help="let files replace their ranges"
    )
    mode.add_argument("--rebuild", action="store_true", help="start from an empty base")
    return parser


def _output_result(rows: DataFrame | None, args: Namespace) -> None:
    if rows is None:
        return
    if args.export:
        export_table(
            rows, args.export, args.export_format, args.compression, args.encoding
        )
    else:
        rows.show(args.show, truncate=False)


def main(arguments: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(arguments)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    logger.info("%s as of %s", args.command, args.now.isoformat())
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        _output_result(args.action(spark, args), args)
    except (AnalysisException, FileNotFoundError, ValueError) as problem:
        raise SystemExit(f"stationlake: {problem}") from problem
