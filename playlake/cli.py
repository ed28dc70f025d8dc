"""Build, maintain and query a data lake of song plays."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.instants import MONTH_COLUMNS
from playlake.functions.keys import integer_id
from playlake.model.specs import SONGPLAYS, STAR_TABLES, USERS
from playlake.plans.build import build_lake
from playlake.plans.compaction import compact
from playlake.plans.daily import load_raw_day
from playlake.plans.erasure import erase_users
from playlake.plans.lake import Lake
from playlake.plans.repair import RECOVERED_PLAYS, replay_quarantine
from playlake.plans.user_changes import compact_user_changes
from playlake.quality.comparison import compare_lakes
from playlake.quality.gate import QualityGateError
from playlake.quality.profile import profile_columns
from playlake.registry import LAKE_REPORTS, QUERIES, STREAMS
from playlake.reports.charts import top_titles
from playlake.session import create_session, configure_shuffle_partitions
from playlake.sources.files import with_s3a_scheme
from playlake.sources.raw_zone import RawZone
from playlake.sources.sql_catalog import Database
from playlake.sources.tables import TableError
from playlake.streaming.ingest import EVENTS
from playlake.streaming.runner import await_all

log = logging.getLogger(__name__)

Options = argparse.Namespace

# Help text for the options that take a path or URI.
_PATH_ARG_HELP = {
    "raw": "the raw zone, with song_data/ and log_data/",
    "lake": "the root of the curated tables",
    "other": "the root of the lake to compare with",
    "archive": "the folder of archived deliveries in Parquet",
    "accounts": "text files with one user id per line",
    "save_to": "a new folder for the whole result as Parquet; without it, the first rows are shown",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 on a failed quality check or an invalid path, table or SQL statement."""
    options = _build_parser().parse_args(argv)
    if options.s3a:
        for name in _PATH_ARG_HELP:
            if path := getattr(options, name, None):
                setattr(options, name, with_s3a_scheme(path))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playlake").setLevel(logging.INFO)
    try:
        options.run(create_session(options.master, dict(options.conf)), options)
    except (QualityGateError, TableError, AnalysisException) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _build(spark: SparkSession, options: Options) -> None:
    """Build the five tables from the whole raw zone."""
    configure_shuffle_partitions(spark, options.raw)
    build_lake(
        spark,
        options.raw,
        options.lake,
        traced=options.traced,
        database=options.database,
    )


def _load_day(spark: SparkSession, options: Options) -> None:
    """Add one day of log files to a lake built with --traced."""
    monthly_stats = load_raw_day(
        spark, options.raw, options.lake, options.day, options.database
    )
    log.info(
        "added %d plays to %d months",
        sum(month.added_plays for month in monthly_stats),
        len(monthly_stats),
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a table current as log files arrive."""
    job = STREAMS[options.name]
    lake = Lake(spark, options.lake)
    await_all(
        job(RawZone(spark, options.raw).event_stream(), lake, every=options.every)
    )
    if options.name == USERS.name:
        compact_user_changes(lake)


def _compact(spark: SparkSession, options: Options) -> None:
    """Merge the small files of the five tables and of the streamed events."""
    lake = Lake(spark, options.lake)
    compact_user_changes(lake)
    for table in (*map(lake.existing, STAR_TABLES), lake.table(EVENTS)):
        compact(table)


def _compare(spark: SparkSession, options: Options) -> None:
    """List the keys on which the five tables of two lakes differ."""
    for root in (options.lake, options.other):
        Lake(spark, root).existing(SONGPLAYS)
    configure_shuffle_partitions(spark, options.lake)
    _write_or_show(compare_lakes(spark, options.lake, options.other), options)


def _profile(spark: SparkSession, options: Options) -> None:
    """Profile every column of a stored table."""
    configure_shuffle_partitions(spark, options.lake)
    (spec,) = (spec for spec in STAR_TABLES if spec.name == options.table)
    _write_or_show(
        profile_columns(spec.name, Lake(spark, options.lake).existing(spec).read()),
        options,
    )


def _erase(spark: SparkSession, options: Options) -> None:
    """Remove accounts from the users and the play fact."""
    lake = Lake(spark, options.lake)
    accounts_df = spark.read.text(options.accounts).select(
        integer_id(F.col("value")).alias("user_id")
    )
    compact_user_changes(lake)
    erase_users(accounts_df, lake.existing(SONGPLAYS), lake.existing(USERS))


def _replay_quarantine(spark: SparkSession, options: Options) -> None:
    """Recover plays from quarantined lines whose only fault is a number in quotes."""
    lake = Lake(spark, options.lake)
    unrepairable_table = replay_quarantine(lake, RawZone(spark, options.raw).events())
    recovered_table = lake.table(RECOVERED_PLAYS)
    log.info(
        "%d plays recovered into %s",
        recovered_table.read().count(),
        recovered_table.path,
    )
    log.info(
        "%d lines beyond repair are in %s",
        unrepairable_table.read().count(),
        unrepairable_table.path,
    )


def _register(spark: SparkSession, options: Options) -> None:
    """Register the tables in the session's metastore, or refresh them after a load."""
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "no metastore is configured, so the tables are registered only until this command ends"
        )
    Lake(spark, options.lake).refresh(options.database)


def _top_titles(spark: SparkSession, options: Options) -> None:
    """Report the ten most-played titles of a month, from a database or a lake."""
    database = (
        Database(spark, options.database)
        if options.database
        else Lake(spark, options.lake).views()
    )
    _write_or_show(top_titles(database, options.year, options.month), options)


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL query on songs, artists, users, time and songplays."""
    configure_shuffle_partitions(spark, options.lake)
    Lake(spark, options.lake).views()
    _write_or_show(spark.sql(options.statement), options)


def _report(spark: SparkSession, options: Options) -> None:
    """Run a report on the stored tables."""
    configure_shuffle_partitions(spark, options.lake)
    report, *specs = LAKE_REPORTS[options.name]
    lake = Lake(spark, options.lake)
    _write_or_show(report(*(lake.existing(spec).read() for spec in specs)), options)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query on an archive."""
    configure_shuffle_partitions(spark, options.archive)
    _write_or_show(QUERIES[options.name](spark, options.archive), options)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.save_to:
        df.write.parquet(options.save_to)
    else:
        df.show(truncate=64)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable[[SparkSession, Options], None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for path_arg in path_args:
            flag = "--" + path_arg.replace("_", "-")
            subparser.add_argument(
                flag,
                required=path_arg != "save_to",
                metavar="URI",
                help=_PATH_ARG_HELP[path_arg],
            )
        spark_args = subparser.add_argument_group("Spark")
        spark_args.add_argument(
            "--master",
            help="by default the one from spark-submit, or else all local cores",
        )
        spark_args.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
        spark_args.add_argument(
            "--s3a",
            action="store_true",
            help="read s3:// as s3a://, as open-source Hadoop needs",
        )
        return subparser

    build_parser = add_command("build", _build, "raw", "lake")
    build_parser.add_argument(
        "--traced",
        action="store_true",
        help="keep the columns that load-day and streams need",
    )
    load_day_parser = add_command("load-day", _load_day, "raw", "lake")
    load_day_parser.add_argument(
        "day",
        type=date.fromisoformat,
        help="the date that begins the file names, as YYYY-MM-DD",
    )
    for load_parser in (build_parser, load_day_parser):
        load_parser.add_argument(
            "--database",
            help="register or refresh the tables in this database after the load",
        )
    stream_parser = add_command("stream", _stream, "raw", "lake")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; by default catch up once",
    )
    add_command("compact", _compact, "lake")
    add_command("compare", _compare, "lake", "other", "save_to")
    add_command("profile", _profile, "lake", "save_to").add_argument(
        "table", choices=[spec.name for spec in STAR_TABLES]
    )
    add_command("erase", _erase, "lake", "accounts")
    add_command("replay-quarantine", _replay_quarantine, "raw", "lake")
    add_command("register", _register, "lake").add_argument("database")
    add_command("sql", _sql, "lake", "save_to").add_argument("statement")
    top_titles_parser = add_command("top-titles", _top_titles, "save_to")
    source_args = top_titles_parser.add_mutually_exclusive_group(required=True)
    source_args.add_argument(
        "--database", help="the database in which the tables are registered"
    )
    source_args.add_argument("--lake", metavar="URI", help=_PATH_ARG_HELP["lake"])
    for part in MONTH_COLUMNS:
        top_titles_parser.add_argument(part, type=int)
    report_parser = add_command("report", _report, "lake", "save_to")
    report_parser.add_argument(
        "name", choices=LAKE_REPORTS, metavar="NAME", help="one of %(choices)s"
    )
    query_parser = add_command("query", _query, "archive", "save_to")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of %(choices)s"
    )
    return parser
