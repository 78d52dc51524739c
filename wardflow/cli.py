"""Load hospital discharges into a lakehouse, check it and report on it."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.clock import utc_now
from wardflow.operators.reshape import get_existing_columns
from wardflow.plans import control_log, file_checks, maintenance, profiling, validation
from wardflow.plans.daily import publish_tables, run_daily
from wardflow.plans.lakehouse import GOLD, Lakehouse
from wardflow.reports import executive, marts, star
from wardflow.reports.catalog import VISUALS
from wardflow.reports.filters import FILTERS, apply_filters
from wardflow.session import get_cluster_session, get_local_session
from wardflow.settings import Settings
from wardflow.sources.csv_files import read_uniform_csv
from wardflow.sources.landing import LandingFolder
from wardflow.sources.scratch import pin
from wardflow.streaming.cohorts import refresh_cohorts
from wardflow.streaming.feed import BronzeFeed
from wardflow.streaming.ingest import ingest_new_files
from wardflow.streaming.monitor import monitor_quality
from wardflow.streaming.silver import upsert_silver

_FEED_JOBS = {
    "silver": upsert_silver,
    "cohorts": refresh_cohorts,
    "quality": monitor_quality,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardflow").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    config = (
        tomllib.loads(options.settings.read_text())
        if options.settings
        else {"root": options.root}
    )
    spark = spark or (
        get_local_session(options.local) if options.local else get_cluster_session()
    )
    return options.run(Lakehouse(spark, Settings.from_mapping(config)), options) or 0


def _daily(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Load landed files into Bronze, Silver and Gold, refresh the summaries and marts, and publish the tables."""
    landing_folders = [
        LandingFolder(lake.spark, path) if path else None
        for path in (options.discharges, options.facilities)
    ]
    run_daily(lake, *landing_folders, rebuild_gold=options.rebuild_gold)


def _stream(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Process new data from a folder of CSV files (bronze job) or from a Bronze table or folder (other jobs)."""
    if options.job == "bronze":
        ingest_new_files(lake, LandingFolder(lake.spark, options.source))
    else:
        _FEED_JOBS[options.job](lake, BronzeFeed(options.source))


def _marts(lake: Lakehouse, _: argparse.Namespace) -> None:
    """Rebuild the data marts and the star schema from Silver."""
    silver_df = lake.silver.read()
    for name in marts.MARTS:
        marts.refresh_mart(lake, name, silver_df)
    star.refresh_star_schema(lake, silver_df, utc_now().year)


def _status(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Show each table's last run, runs with timestamp or row count regressions, and Gold summary metrics."""
    history_df = lake.control.history()
    _show_rows(control_log.summarize_last_runs(history_df), options)
    _show_rows(control_log.find_regressions(history_df), options)
    if lake.gold.exists():
        _show_rows(executive.count_rows_by_batch(lake.gold.read()), options)
        _show_rows(
            executive.summarize_run(lake.gold.read(), lake.facilities()), options
        )


def _validate(lake: Lakehouse, options: argparse.Namespace) -> int:
    """Validate Bronze, Silver and Gold. The exit status is 1 if any check fails."""
    settings = lake.settings
    bronze_checks_df = validation.validate_bronze(lake.bronze.read())
    silver_checks_df = validation.validate_silver(lake.silver.read(), settings)
    gold_checks_df = validation.validate_gold(
        lake.gold, utc_now().year, settings.cohort_key
    )
    report_df = pin(bronze_checks_df.union(silver_checks_df).union(gold_checks_df))
    _show_rows(report_df, options)
    return 0 if report_df.filter("NOT passed").isEmpty() else 1


def _compact(lake: Lakehouse, _: argparse.Namespace) -> None:
    """Compact small files in Silver and Gold, and refresh the SQL catalog entries."""
    for table in (lake.silver, lake.gold):
        maintenance.compact(table)
    if lake.settings.catalog_schema:
        publish_tables(lake)


def _audit(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Check landed discharge files without loading them."""
    _show_rows(
        file_checks.audit_files(lake, LandingFolder(lake.spark, options.source)),
        options,
    )


def _profile(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Profile the columns of CSV files that share a header, such as a sample from a new data provider."""
    df = read_uniform_csv(lake.spark, options.source)
    _show_rows(profiling.profile_columns(df, df.columns), options)


def _report(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Show the data for a dashboard visual, with optional dashboard filters."""
    filtered_df = apply_filters(
        lake.gold.read(), **{name: getattr(options, name) for name in FILTERS}
    )
    _show_rows(VISUALS[options.visual](filtered_df), options)


def _show(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Show the first rows of a table, such as 'control' or 'gold_runs'."""
    df = lake.read(options.table)
    _show_rows(
        df.select(*get_existing_columns(df, options.columns or df.columns)), options
    )


def _sql(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement against lakehouse tables."""
    for name in options.tables:
        lake.read(name).createOrReplaceTempView(name)
    _show_rows(lake.spark.sql(options.statement), options)


def _show_rows(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardflow", description=__doc__)
    config_group = parser.add_mutually_exclusive_group(required=True)
    config_group.add_argument(
        "--root",
        help="folder of the lakehouse, with all other settings at their defaults",
    )
    config_group.add_argument(
        "--settings",
        type=Path,
        help="TOML file with the fields of wardflow.settings.Settings",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of via spark-submit",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    daily_parser = add_command("daily", _daily)
    daily_parser.add_argument("--discharges", help="landing folder of discharge files")
    daily_parser.add_argument("--facilities", help="landing folder of facility exports")
    daily_parser.add_argument(
        "--rebuild-gold", action="store_true", help="recompute every cohort"
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=["bronze", *_FEED_JOBS])
    stream_parser.add_argument("source")
    add_command("marts", _marts)
    add_command("status", _status)
    add_command("validate", _validate)
    add_command("compact", _compact)
    add_command("audit", _audit).add_argument("source")
    add_command("profile", _profile).add_argument("source")
    report_parser = add_command("report", _report)
    report_parser.add_argument("visual", choices=VISUALS)
    for name in FILTERS:
        report_parser.add_argument(
            f"--{name.replace('_', '-')}",
            nargs="+",
            type=int if name == "discharge_years" else str,
        )
    show_parser = add_command("show", _show)
    show_parser.add_argument("table")
    show_parser.add_argument(
        "--columns",
        nargs="+",
        help="columns to show; those that the table lacks are passed over",
    )
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--tables", nargs="+", default=[GOLD], help="tables that the statement reads"
    )
    return parser
