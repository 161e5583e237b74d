"""Command-line interface to list jobs and run a job, the polling service or a stream."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

import filmloom
from filmloom.plans import Job, all_jobs
from filmloom.session import local_session
from filmloom.sinks.search_server import Connection, SearchServer, basic_auth_header
from filmloom.sources.jdbc import Database
from filmloom.sources.tables import read_catalogue
from filmloom.streaming.documents import ChangeSync, QueueLoad, UpsertSync
from filmloom.streaming.monitors import ChangeLag, EditBursts, UnnoticedLinkEdits
from filmloom.streaming.search import GenreFacet, SearchAlerts, TermStatistics
from filmloom.sync import run_service

STREAMS = {
    "all_changes": ChangeSync,
    "upserts": UpsertSync,
    "load_queue": QueueLoad,
    "genre_facet": GenreFacet,
    "term_stats": TermStatistics,
    "search_alerts": SearchAlerts,
    "change_lag": ChangeLag,
    "edit_bursts": EditBursts,
    "unnoticed_link_edits": UnnoticedLinkEdits,
}

# Credentials are read from the environment to keep them out of process listings.
_DATABASE_ENV_VARS = {"user": "FILMLOOM_DB_USER", "password": "FILMLOOM_DB_PASSWORD"}
_SERVER_ENV_VARS = ("FILMLOOM_SEARCH_USER", "FILMLOOM_SEARCH_PASSWORD")


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value if it is valid JSON, such as a number or a list."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _get_session(arguments: argparse.Namespace) -> SparkSession:
    if arguments.cluster:
        return SparkSession.builder.appName("filmloom").getOrCreate()
    return SparkSession.getActiveSession() or local_session()


def _get_job_options(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)[2:]


def _list_command(arguments: argparse.Namespace) -> None:
    jobs = all_jobs()
    if job := jobs.get(arguments.job):
        lines = [
            inspect.getdoc(job),
            "",
            f"Options: {', '.join(_get_job_options(job)) or 'none'}",
        ]
    else:
        lines = [
            f"{name:28} {inspect.getdoc(jobs[name]).splitlines()[0]}" for name in jobs
        ]
    sys.stdout.write("\n".join([*lines, ""]))


def _run_command(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    options = dict(arguments.options)
    if unknown := options.keys() - _get_job_options(job):
        raise SystemExit(f"{arguments.job} has no option {', '.join(sorted(unknown))}")
    result = job(_get_session(arguments), arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _sync_command(arguments: argparse.Namespace) -> None:
    spark = _get_session(arguments)
    target = arguments.target
    if arguments.source.startswith("jdbc:"):
        credentials = {
            key: os.environ[v]
            for key, v in _DATABASE_ENV_VARS.items()
            if v in os.environ
        }
        database = Database(arguments.source, credentials, arguments.db_schema)
        source = partial(database.read_catalogue, spark)
    else:
        source = partial(read_catalogue, spark, arguments.source)
    if target.startswith(("http://", "https://")):
        user, password = (os.environ.get(name, "") for name in _SERVER_ENV_VARS)
        connection = Connection(
            target,
            headers=basic_auth_header(user, password) if user else {},
            batch_size=arguments.batch_size or Connection.batch_size,
            ca_file=arguments.ca_file,
        )
        target = SearchServer(spark, connection, arguments.state)
    run_service(
        spark,
        source,
        target,
        state=f"{arguments.state}/cursors",
        batch_size=arguments.batch_size,
        pause_seconds=arguments.pause,
        cycles=arguments.cycles,
        rewind_minutes=arguments.rewind_minutes,
        first_load_parts=arguments.parts,
    )


def _follow_command(arguments: argparse.Namespace) -> None:
    stream_class = STREAMS[arguments.stream]
    job = stream_class.from_folder(
        _get_session(arguments), arguments.target, arguments.data_dir
    )
    job.follow(
        arguments.inbox, arguments.interval, arguments.batch_bytes
    ).awaitTermination()
    job.result().show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmloom", description=filmloom.__doc__)
    parser.add_argument(
        "--cluster",
        action="store_true",
        help="use the session that spark-submit has configured",
    )
    subparsers = parser.add_subparsers(required=True)
    job_names = sorted(all_jobs())

    list_parser = subparsers.add_parser("list", help="list the jobs, or describe one")
    list_parser.add_argument("job", nargs="?", choices=job_names, metavar="JOB")
    list_parser.set_defaults(command=_list_command)

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument("data_dir", metavar="DATA_DIR")
    run_parser.add_argument(
        "options", nargs="*", type=_parse_option, metavar="NAME=VALUE", default=[]
    )
    run_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    run_parser.set_defaults(command=_run_command)

    sync_parser = subparsers.add_parser(
        "sync", help="keep the collections current, cycle after cycle"
    )
    sync_parser.add_argument(
        "source", metavar="SOURCE", help="a folder of Parquet tables, or a JDBC URL"
    )
    sync_parser.add_argument(
        "target", metavar="TARGET", help="a folder, or a search server's URL"
    )
    sync_parser.add_argument(
        "--state", required=True, help="the folder that keeps the cursors"
    )
    sync_parser.add_argument(
        "--db-schema", help="the database schema that holds the tables"
    )
    sync_parser.add_argument(
        "--batch-size", type=int, help="documents per file or bulk request"
    )
    sync_parser.add_argument(
        "--ca-file", help="the certificate that vouches for the search server"
    )
    sync_parser.add_argument(
        "--parts", type=int, default=1, help="cut the first load into this many"
    )
    sync_parser.add_argument(
        "--pause", type=float, default=60, help="seconds between cycles"
    )
    sync_parser.add_argument("--cycles", type=int, help="stop after this many cycles")
    sync_parser.add_argument(
        "--rewind-minutes",
        type=int,
        default=0,
        help="also reload rows this far behind the cursors",
    )
    sync_parser.set_defaults(command=_sync_command)

    follow_parser = subparsers.add_parser(
        "follow", help="run a stream on log files as they arrive"
    )
    follow_parser.add_argument(
        "stream", choices=STREAMS, metavar="STREAM", help=", ".join(STREAMS)
    )
    follow_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the tables before any logged change"
    )
    follow_parser.add_argument(
        "inbox", metavar="INBOX", help="a folder with one subfolder per log"
    )
    follow_parser.add_argument(
        "target", metavar="TARGET", help="the folder for results and progress"
    )
    follow_parser.add_argument(
        "--interval", help='such as "1 minute"; without it, stop when caught up'
    )
    follow_parser.add_argument(
        "--batch-bytes", type=int, help="the most input to take in one batch"
    )
    follow_parser.set_defaults(command=_follow_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("filmloom").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)
