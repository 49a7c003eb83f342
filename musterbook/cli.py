"""Command-line interface: ``python -m musterbook COMMAND``."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from musterbook import registry
from musterbook.plans import changelog, erasure, exchange, landing, sync
from musterbook.session import build_session
from musterbook.sources.database import SqlDatabase
from musterbook.sources.exports import FORMATS
from musterbook.sources.ldif import KEY_ATTRIBUTE
from musterbook.streaming import Pace
from musterbook.views import register_views

# Maps JDBC properties to environment variables, which keep credentials off the command line.
CREDENTIAL_ENV_VARS = {
    "user": "MUSTERBOOK_DB_USER",
    "password": "MUSTERBOOK_DB_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    if options.command == "list":
        _cmd_list()
    else:
        options.run(build_session(), options)


def _cmd_list() -> None:
    registries = {
        "reports": registry.REPORTS,
        "jobs": registry.JOBS,
        "streams": registry.STREAMS,
    }
    for category, functions in registries.items():
        print(f"{category}:")
        for name, function in sorted(functions.items()):
            print(
                f"  {name:30} {inspect.getdoc(function).splitlines()[0].replace('``', '')}"
            )


def _cmd_sync(spark: SparkSession, options: Namespace) -> None:
    sync.run_sync(
        spark,
        source=options.source,
        target=options.target,
        as_of=options.as_of,
        mode=options.mode,
        max_missing=options.max_missing,
        skip=options.skip,
    )


def _cmd_changelog(spark: SparkSession, options: Namespace) -> None:
    _write_or_show(
        changelog.log_mirror_changes(spark, options.source, options.target), options
    )


def _cmd_report(spark: SparkSession, options: Namespace) -> None:
    kwargs = {"as_of": options.as_of, "usernames": options.usernames}
    _write_or_show(
        _call_with_supported_args(
            registry.REPORTS[options.name], spark, options.data, **kwargs
        ),
        options,
    )


def _cmd_job(spark: SparkSession, options: Namespace) -> None:
    job = registry.JOBS[options.name]
    kwargs = {
        name: getattr(options, name) for name in ("target", "as_of", "retention_days")
    }
    _call_with_supported_args(
        job, spark, options.source, mapping=options.map and dict(options.map), **kwargs
    )


def _cmd_superseded(spark: SparkSession, options: Namespace) -> None:
    for path in erasure.find_superseded_paths(spark, options.data):
        print(path)


def _cmd_stream(spark: SparkSession, options: Namespace) -> None:
    stream_config = Pace(options.files_per_batch, options.every, options.keep_versions)
    registry.STREAMS[options.name](spark, options.source, options.target, stream_config)


def _cmd_sql(spark: SparkSession, options: Namespace) -> None:
    register_views(spark, options.data)
    _write_or_show(spark.sql(options.statement), options)


def _cmd_land(spark: SparkSession, options: Namespace) -> None:
    landing_args = (spark, options.exports, options.format, options.data)
    if options.kind == "listing":
        landing.land_listing(*landing_args, options.key_attribute)
    else:
        landing.land_changes(*landing_args, options.at, options.key_attribute)


def _cmd_publish(spark: SparkSession, options: Namespace) -> None:
    exchange.publish(
        options.data,
        _create_database_client(spark, options),
        _sql_names(options),
        options.data,
    )


def _cmd_reconcile(spark: SparkSession, options: Namespace) -> None:
    _write_or_show(
        exchange.reconcile(
            options.data, _create_database_client(spark, options), _sql_names(options)
        ),
        options,
    )


def _cmd_publish_views(spark: SparkSession, options: Namespace) -> None:
    exchange.publish_views(
        options.data, _create_database_client(spark, options), dict(options.rename)
    )


def _cmd_take_over(spark: SparkSession, options: Namespace) -> None:
    sql_names = _sql_names(options) or exchange.SqlNames()
    exchange.take_over(_create_database_client(spark, options), options.data, sql_names)


def _cmd_import_tracker(spark: SparkSession, options: Namespace) -> None:
    exchange.import_tracker(_create_database_client(spark, options), options.data)


def _call_with_supported_args(
    function: registry.Runnable, spark: SparkSession, folder: str, **kwargs
) -> DataFrame:
    """Call a report or job, passing only the non-None keyword arguments that it accepts."""
    parameters = inspect.signature(function).parameters
    supported_kwargs = {
        name: kwargs[name]
        for name in kwargs.keys() & parameters
        if kwargs[name] is not None
    }
    return function(spark, folder, **supported_kwargs)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.out:
        df.write.format(options.format).option("header", True).save(options.out)
    else:
        df.show(options.rows, truncate=60)


def _create_database_client(spark: SparkSession, options: Namespace) -> SqlDatabase:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    partitioning_args = (options.connections, options.rows_per_range)
    return SqlDatabase(
        spark, options.url, credentials, options.namespace, *partitioning_args
    )


def _sql_names(options: Namespace) -> exchange.SqlNames | None:
    names = {
        field: getattr(options, field) for field in ("mirror", "stats", "stats_day")
    }
    overrides = {field: name for field, name in names.items() if name}
    return exchange.SqlNames(**overrides) if overrides else None


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    now = datetime.now(UTC)
    data_args, path_args, date_args, output_args, db_args, table_args = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    data_args.add_argument("--data", required=True, help="the folder with the tables")
    path_args.add_argument(
        "--source", required=True, help="the folder with the input tables"
    )
    path_args.add_argument(
        "--target", required=True, help="where to store; may be the source"
    )
    date_args.add_argument(
        "--as-of", type=date.fromisoformat, default=now.date(), help="default: today"
    )
    output_args.add_argument(
        "--out", help="a new folder for the whole result; otherwise show a preview"
    )
    output_args.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=40, help="the length of the preview"
    )
    db_args.add_argument("--url", required=True, help="the database's JDBC URL")
    db_args.add_argument("--namespace", help="the SQL schema that holds the tables")
    db_args.add_argument("--connections", type=int, default=SqlDatabase.connections)
    db_args.add_argument(
        "--rows-per-range", type=int, default=SqlDatabase.rows_per_range
    )
    table_args.add_argument(
        "--mirror", metavar="TABLE", help="the mirror's name in the database"
    )
    table_args.add_argument(
        "--stats", metavar="TABLE", help="the daily stats' name in the database"
    )
    table_args.add_argument(
        "--stats-day", metavar="COLUMN", help="the name of the stats' date column"
    )

    parser = ArgumentParser(prog="musterbook")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, help_text, *parents) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", None, "name every report, job and stream")

    sync_parser = add_command(
        "sync", _cmd_sync, "refresh the account mirror and the daily stats", path_args
    )
    sync_parser.add_argument("--as-of", type=date.fromisoformat, required=True)
    sync_parser.add_argument("--mode", choices=sync.MODES, required=True)
    sync_parser.add_argument(
        "--max-missing",
        type=float,
        metavar="SHARE",
        help="refuse to mark more accounts deleted",
    )
    sync_parser.add_argument(
        "--skip", nargs="+", choices=sync.OPTIONAL_STEPS, default=()
    )

    add_command(
        "changelog",
        _cmd_changelog,
        "log what the syncs changed in the mirror",
        path_args,
        output_args,
    )

    report_parser = add_command(
        "report", _cmd_report, "run a report", data_args, date_args, output_args
    )
    report_parser.add_argument("name", choices=registry.REPORTS, metavar="NAME")
    report_parser.add_argument(
        "--usernames", nargs="+", help="for former_accounts: look up only these"
    )

    job_parser = add_command("job", _cmd_job, "run a batch job", path_args, date_args)
    job_parser.add_argument("name", choices=registry.JOBS, metavar="NAME")
    job_parser.add_argument(
        "--map",
        nargs="+",
        type=_parse_key_value,
        metavar="COLUMN=ATTRIBUTE",
        help="for mirror_initial_load and mirror_remap: what fills these columns",
    )
    job_parser.add_argument(
        "--retention-days", type=int, help="for former_account_erasure; default: 30"
    )
    add_command(
        "superseded",
        _cmd_superseded,
        "list the paths to delete after an erasure",
        data_args,
    )

    stream_parser = add_command(
        "stream", _cmd_stream, "run or resume a streaming job", path_args
    )
    stream_parser.add_argument("name", choices=registry.STREAMS, metavar="NAME")
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument("--keep-versions", type=int, default=Pace.keep_versions)
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '10 minutes'"
    )

    sql_parser = add_command(
        "sql",
        _cmd_sql,
        "query the tables and views in Spark SQL",
        data_args,
        output_args,
    )
    sql_parser.add_argument("statement")

    land_parser = add_command(
        "land", _cmd_land, "bring a directory export into a data folder", data_args
    )
    land_parser.add_argument("kind", choices=("changes", "listing"))
    land_parser.add_argument("exports", help="the exported file or folder")
    land_parser.add_argument("--format", choices=FORMATS, required=True)
    land_parser.add_argument(
        "--at", type=datetime.fromisoformat, default=now, help="export time in UTC"
    )
    land_parser.add_argument(
        "--key-attribute", default=KEY_ATTRIBUTE, help="names the account in LDIF"
    )

    exchange_parents = (data_args, db_args, table_args)
    add_command(
        "publish",
        _cmd_publish,
        "upsert mirror and stats into a database",
        *exchange_parents,
    )
    add_command(
        "reconcile",
        _cmd_reconcile,
        "list and undo what others changed there",
        *exchange_parents,
        output_args,
    )

    views_parser = add_command(
        "publish-views",
        _cmd_publish_views,
        "send the tracker's views",
        data_args,
        db_args,
    )
    views_parser.add_argument(
        "--rename", nargs="+", type=_parse_key_value, metavar="VIEW=TABLE", default=()
    )

    add_command(
        "take-over",
        _cmd_take_over,
        "go on from a database's mirror and stats",
        *exchange_parents,
    )
    add_command(
        "import-tracker",
        _cmd_import_tracker,
        "copy the tracker's database",
        data_args,
        db_args,
    )
    return parser
