"""The command line: run the jobs on a lake, and ask questions of it."""

import argparse
import inspect
import time
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studylake.datasets import Tables
from studylake.jobs import incremental, inventory, refresh, reprocessing
from studylake.plans import dashboard
from studylake.plans.history import RUN_COLUMN, get_last_two_runs
from studylake.queries import all_queries
from studylake.queries.inputs import load_bronze
from studylake.session import build_session
from studylake.settings import Settings, load_packaged_profiles, parse_profiles
from studylake.sources.csv_exports import sink_new_csv
from studylake.sources.files import Location
from studylake.sources.lake import Lake
from studylake.sources.raw_folder import RawFolder
from studylake.sources.scratch import make_parquet_materializer, workspace
from studylake.sources.tables import sink_parquet
from studylake.streaming.landing import ingest_new_files
from studylake.streaming.runner import drain

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the Bronze tables with the CSV files of a drop folder."""
    refresh.land(RawFolder(spark, args.raw), _open_lake(spark, args))


def run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the Silver tables and the quarantine."""
    refresh.validate(
        _bronze(spark, args), _open_lake(spark, args), _settings(spark, args)
    )


def run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the Gold tables and their CSV exports."""
    refresh.report(
        _bronze(spark, args), _open_lake(spark, args), _settings(spark, args)
    )


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land, validate and report, in order."""
    raw = RawFolder(spark, args.raw)
    refresh.refresh(
        raw,
        _open_lake(spark, args),
        _settings(spark, args),
        args.stage or refresh.STAGES,
    )


def run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the CSV files that are new since the last call to the Bronze tables."""
    while True:
        drain(ingest_new_files(RawFolder(spark, args.raw), _open_lake(spark, args)))
        if args.every is None:
            return
        time.sleep(args.every)


def run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the runs that `watch` appended to the Silver tables and the quarantine, without a rebuild."""
    lake = _open_lake(spark, args)
    if not args.bronze and lake.was_written_whole("bronze_visits"):
        raise SystemExit(
            f"{args.lake} was landed in full, which calls for a full validation"
        )
    wanted = (
        col(RUN_COLUMN).between(args.run, args.through)
        if args.through
        else col(RUN_COLUMN) >= args.run
    )
    arrivals = {
        name: table.filter(wanted) for name, table in _bronze(spark, args).items()
    }
    _, newest = get_last_two_runs(*arrivals.values())
    if newest is None:
        raise SystemExit(f"Nothing was landed at or after {args.run}")
    incremental.apply_incremental_run(
        lake,
        arrivals,
        f"{args.run} through {newest}",
        refresh.load_stored_settings(lake),
    )


def run_reprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair misspelt site and subject references, log the repairs, and validate again."""
    lake = _open_lake(spark, args)
    if not refresh.is_current(lake, "validate"):
        raise refresh.StaleLayerError(
            f"Run 'validate' on {lake.root} before 'reprocess'"
        )
    with workspace(spark, "reprocessing") as staging:
        reprocessing.reprocess(
            _bronze(spark, args),
            lake,
            make_parquet_materializer(staging),
            refresh.load_stored_settings(lake),
        )


def run_view(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a table or chart of the dashboard from the stored reports."""
    return dashboard.view(
        args.name, refresh.load_stored_reports(_open_lake(spark, args)), args.study
    )


def run_kpis(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the headline figures from the stored reports."""
    figures = dashboard.kpis(
        refresh.load_stored_reports(_open_lake(spark, args)), args.study
    )
    return dashboard.format_kpi_cards(figures) if args.cards else figures


def run_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the stored tables with their sizes."""
    return inventory.table_inventory(_open_lake(spark, args)).orderBy("table_name")


def run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL on the stored tables."""
    return _open_lake(spark, args).sql(args.text)


def run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query; `query --help` lists them."""
    query = all_queries()[args.name]
    options = {"study_name": args.study, "as_of": args.as_of, "cutoff": args.cutoff}
    given = {name: value for name, value in options.items() if value is not None}
    if unknown := given.keys() - inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    return query(spark, args.data, **given)


def build_parser() -> argparse.ArgumentParser:
    """The arguments of every command."""
    lake, raw, bronze, tuned, study, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    lake.add_argument("--lake", required=True, help="folder of the stored tables")
    lake.add_argument("--database", help="catalog database to register the tables in")
    raw.add_argument(
        "--raw", required=True, help="drop folder with one subfolder per dataset"
    )
    bronze.add_argument(
        "--bronze", help="read the landed tables from here instead of from the lake"
    )
    tuned.add_argument(
        "--config", help="JSON file of profiles; default: the packaged one"
    )
    tuned.add_argument(
        "--profile", help="name of the profile to use; default: the lake's own settings"
    )
    study.add_argument(
        "--study", help="only the studies with this name, or 'All studies'"
    )
    result.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing it",
    )
    result.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="format of --output",
    )
    result.add_argument("--rows", type=int, default=50, help="how many rows to show")

    parser = argparse.ArgumentParser(prog="studylake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *shared: argparse.ArgumentParser, **options: object
    ) -> argparse.ArgumentParser:
        name = command.__name__.removeprefix("run_")
        added = commands.add_parser(
            name, help=command.__doc__, parents=shared, **options
        )
        added.set_defaults(command=command)
        return added

    add(run_refresh, raw, lake, tuned).add_argument(
        "--stage", action="append", choices=refresh.STAGES
    )
    add(run_land, raw, lake)
    add(run_validate, lake, bronze, tuned)
    add(run_report, lake, bronze, tuned)
    add(run_watch, raw, lake).add_argument(
        "--every", type=float, help="keep running, with pauses of so many seconds"
    )
    update = add(run_update, lake, bronze)
    update.add_argument(
        "--run",
        required=True,
        help="ingested_at_utc of the first new run, or any time before it",
    )
    update.add_argument(
        "--through", help="the last run to apply, when repeating an update that stopped"
    )
    add(run_reprocess, lake, bronze)
    add(run_view, lake, study, result).add_argument(
        "name", choices=dashboard.STORED_VIEWS
    )
    kpis = add(run_kpis, lake, study, result)
    kpis.add_argument(
        "--cards", action="store_true", help="show display text instead of numbers"
    )
    add(run_tables, lake, result)
    add(run_sql, lake, result).add_argument("text")

    queries = all_queries()
    listing = "\n".join(f"{name}: {queries[name].__doc__}" for name in sorted(queries))
    query = add(
        run_query,
        study,
        result,
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument(
        "--data", required=True, help="a lake, or a folder of <dataset>.parquet tables"
    )
    query.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day on which a worklist decides what is due",
    )
    query.add_argument(
        "--cutoff", type=date.fromisoformat, help="the first day that a model predicts"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure raises, so the process ends with a non-zero status."""
    args = build_parser().parse_args(argv)
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.output:
        (sink_parquet if args.format == "parquet" else sink_new_csv)(
            result, args.output
        )
    else:
        result.show(args.rows, truncate=60)


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    has_input = getattr(args, "raw", None) or getattr(args, "bronze", None)
    if not has_input and not Lake.exists(spark, args.lake):
        raise SystemExit(f"There is no lake at {args.lake}")
    return Lake(spark, args.lake, args.database)


def _bronze(spark: SparkSession, args: argparse.Namespace) -> Tables:
    return (
        load_bronze(spark, args.bronze, undeclared=True)
        if args.bronze
        else _open_lake(spark, args).layer("bronze")
    )


def _settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    if not args.config and not args.profile:
        return refresh.load_stored_settings(_open_lake(spark, args))
    name = args.profile or "default"
    profiles = (
        parse_profiles(Location(spark, args.config).read_text())
        if args.config
        else load_packaged_profiles()
    )
    if name not in profiles:
        raise SystemExit(f"No profile {name!r}; choose from {', '.join(profiles)}")
    return profiles[name]
