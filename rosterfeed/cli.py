"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfeed.errors import RosterfeedError
from rosterfeed.functions.times import timestamp_literal
from rosterfeed.plans.delivery import queries as delivery_queries
from rosterfeed.plans.delivery.run import deliver_feeds
from rosterfeed.plans.delivery.settings import FeedSettings
from rosterfeed.plans.enrolment import queries as enrolment_queries
from rosterfeed.plans.history import queries as history_queries
from rosterfeed.plans.history.headcount import backfill_headcount
from rosterfeed.plans.identity import queries as identity_queries
from rosterfeed.plans.ledger import queries as ledger_queries
from rosterfeed.plans.ledger import upkeep
from rosterfeed.plans.ledger.daily import run_daily
from rosterfeed.plans.quality import queries as quality_queries
from rosterfeed.plans.quality.snapshot import load_snapshot
from rosterfeed.plans.steps import parse_as_of_label
from rosterfeed.plans.students import feed as student_feed
from rosterfeed.plans.students import queries as student_queries
from rosterfeed.plans.students.roster import refresh_student_table
from rosterfeed.plans.workforce import feed as workforce_feed
from rosterfeed.plans.workforce import queries as workforce_queries
from rosterfeed.plans.workforce.changes import merge_run_into_history
from rosterfeed.session import build_session
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.scratch import scratch_scope
from rosterfeed.sources.tables import StoredTable
from rosterfeed.streaming import contacts, jobs, ledger, registrations
from rosterfeed.streaming.journal import CallJournal
from rosterfeed.streaming.runner import Schedule, await_termination, read_stream

log = logging.getLogger(__name__)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: func
    for module in (
        workforce_queries,
        student_queries,
        delivery_queries,
        ledger_queries,
        history_queries,
        enrolment_queries,
        identity_queries,
        quality_queries,
    )
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each streaming job to its source table.
STREAMS = {
    "job-snapshot": "jobs",
    "job-changes": "jobs",
    "latest-contacts": "contacts",
    "registration-activity": "registrations",
    "ledger": "ledger_calls",
    "handshakes": "ledger_calls",
}

OPTIONS = {
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "see the list below",
    },
    "job": {"choices": list(STREAMS)},
    "--sources": {"required": True, "help": "folder that holds the source tables"},
    "--table": {"required": True, "help": "folder of the stored table"},
    "--feed": {"required": True, "help": "folder of the feed"},
    "--output": {"required": True, "help": "folder for the result"},
    "--as-of": {"type": datetime.fromisoformat, "help": "the time to treat as now"},
    "--since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the time to start at",
    },
    "--term": {"help": "term code; the current term by default"},
    "--strict": {
        "action": "store_true",
        "help": "fail on ambiguous lookups and over-long lines",
    },
    "--sanitize": {
        "action": "store_true",
        "help": "blank out characters that would break a line",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep a finished build, and by default its time",
    },
    "--file-name": {"help": "also deliver the feed as one file of this name"},
    "--settings": {
        "help": "TOML file with programs, job rules, labels, formats and file names"
    },
    "--expire": {
        "action": "store_true",
        "help": "remove the old copies that this run wrote",
    },
    "--batch": {"help": "a name for this batch of calls, which makes a retry harmless"},
    "--arrivals": {
        "required": True,
        "help": "folder in which new Parquet files arrive",
    },
    "--checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "--interval": {"help": "keep running and look this often, such as '1 minute'"},
}
EXPORT_OPTIONS = (
    "--table",
    "--feed",
    "--strict",
    "--sanitize",
    "--file-name",
    "--settings",
)

Command = Callable[[SparkSession, argparse.Namespace], None]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name with the given `OPTIONS`."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


@command("--sources", "--table", "--as-of", "--term", "--strict", "--settings")
def workforce_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the workforce roster."""
    workforce_feed.build_workforce_table(
        *_open_sources_and_table(spark, args),
        _resolve_as_of(args),
        args.term,
        args.strict,
        _load_settings(args).job_rules,
    )


@command(*EXPORT_OPTIONS)
def workforce_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the workforce feed from its stored roster."""
    settings = _load_settings(args)
    workforce_feed.export_workforce_feed(
        StoredTable(spark, args.table),
        args.feed,
        strict=args.strict,
        file_name=args.file_name or settings.workforce_file,
        sanitize=args.sanitize,
        labels=settings.workforce_labels,
    )


@command("--sources", "--as-of", "--term", "--resume", *EXPORT_OPTIONS)
def workforce_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the workforce roster, then write its feed."""
    (sources, table), settings = _open_sources_and_table(spark, args), _load_settings(
        args
    )
    workforce_feed.run_workforce_feed(
        sources,
        table,
        args.feed,
        _resolve_as_of(args, resumed=table if args.resume else None),
        args.term,
        strict=args.strict,
        file_name=args.file_name or settings.workforce_file,
        sanitize=args.sanitize,
        rules=settings.job_rules,
        resume=args.resume,
        labels=settings.workforce_labels,
    )


@command("--sources", "--table", "--as-of", "--settings")
def workforce_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the open assignments into a history table."""
    merge_run_into_history(
        *_open_sources_and_table(spark, args),
        _resolve_as_of(args),
        _load_settings(args).job_rules,
    )


@command("--sources", "--table", "--term", "--settings")
def student_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the student roster."""
    settings = _load_settings(args)
    student_feed.build_student_table(
        *_open_sources_and_table(spark, args),
        args.term,
        settings.programs,
        settings.lexical,
        settings.no_street,
    )


@command("--sources", "--table", "--term", "--since", "--settings")
def student_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh students whose names, curricula, contacts or addresses changed."""
    (sources, table), settings = _open_sources_and_table(spark, args), _load_settings(
        args
    )
    is_recent = F.col("activity_date") >= timestamp_literal(args.since)
    incremental_tables = ("person_names", "curricula", "contacts", "addresses")
    changed_dfs = [sources.table(name, is_recent) for name in incremental_tables]
    refresh_student_table(
        sources,
        table,
        changed_dfs,
        args.term,
        settings.programs,
        settings.lexical,
        settings.no_street,
    )


@command(*EXPORT_OPTIONS)
def student_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the student feed from its stored roster."""
    settings = _load_settings(args)
    student_feed.export_student_feed(
        StoredTable(spark, args.table),
        args.feed,
        strict=args.strict,
        file_name=args.file_name or settings.student_file,
        sanitize=args.sanitize,
        labels=settings.student_labels,
        date_format=settings.date_format,
    )


@command("--sources", "--output", "--as-of", "--term", "--strict", "--settings")
def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild both rosters, then write both feeds."""
    sources = Sources.from_folder(spark, args.sources)
    deliver_feeds(
        sources,
        args.output,
        _resolve_as_of(args),
        args.term,
        _load_settings(args),
        args.strict,
    )


@command("--sources", "--table", "--batch")
def ledger_register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the register calls to the stored ledger."""
    upkeep.register_requests(*_open_ledger(spark, args), args.batch)


@command("--sources", "--table", "--batch")
def ledger_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the check calls against the stored ledger and append to its verdicts table."""
    upkeep.check_states(
        *_open_ledger(spark, args), _open_verdicts_table(spark, args), args.batch
    )


@command("--sources", "--table", "--batch")
def ledger_fulfil(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the fulfil calls to the stored ledger."""
    upkeep.store_grants(*_open_ledger(spark, args), args.batch)


@command("--table", "--output", "--as-of")
def ledger_fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one unexpired ledger token and the unexpired token count to a new Parquet directory."""
    ledger_df = StoredTable(spark, args.table).read()
    upkeep.get_active_token(ledger_df, _resolve_as_of(args)).write.parquet(args.output)


@command("--table", "--as-of")
def ledger_purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete ledger rows that are past their retention period."""
    table = StoredTable(spark, args.table)
    table.replace(upkeep.purge_ledger(table.read(), _resolve_as_of(args)))


@command("--sources", "--table", "--expire")
def ledger_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply all calls to the stored ledger in daily batches and write summaries to `days`."""
    table, calls_df = _open_ledger(spark, args)
    run_daily(
        table,
        calls_df,
        _open_verdicts_table(spark, args),
        StoredTable(spark, f"{args.table}/days"),
    )
    if args.expire and (stale_dirs := table.expire()):
        log.warning(
            "earlier runs left %d folder(s); `unused-folders` lists them",
            len(stale_dirs),
        )


@command("--table")
def unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List directories that a stored table no longer references; they still contain purged rows."""
    for folder in StoredTable(spark, args.table).unused_folders():
        print(folder)


@command("--sources", "--output")
def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a cleaned snapshot of the feed source tables."""
    load_snapshot(Sources.from_folder(spark, args.sources), args.output).show()


@command("--sources", "--output", "--since", "--as-of")
def headcount(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the headcount for a range of months."""
    sources = Sources.from_folder(spark, args.sources)
    backfill_headcount(sources, args.output, args.since, _resolve_as_of(args))


@command(
    "job", "--sources", "--arrivals", "--table", "--checkpoint", "--interval", "--as-of"
)
def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from incoming rows."""
    sources, table = _open_sources_and_table(spark, args)
    stream_df = read_stream(spark, STREAMS[args.job], args.arrivals)
    config = Schedule(args.checkpoint, args.interval)
    journal = CallJournal(spark, f"{args.table}/journal")
    match args.job:
        case "job-snapshot":
            stream_query = jobs.maintain_job_snapshot(
                stream_df, table, _resolve_as_of(args, resumed=table), config
            )
        case "job-changes":
            quarantine = StoredTable(spark, f"{args.table}/quarantine")
            stream_query = jobs.send_job_changes(
                stream_df, sources, table, quarantine, config
            )
        case "latest-contacts":
            stream_query = contacts.maintain_latest_contacts(stream_df, table, config)
        case "registration-activity":
            stream_query = registrations.maintain_daily_activity(
                stream_df, table, config
            )
        case "ledger":
            initial_df = sources.table("grant_ledger")
            stream_query = ledger.maintain_ledger(
                stream_df, initial_df, table, journal, config
            )
        case _:
            stream_query = ledger.track_handshake_outcomes(
                stream_df, table, journal, config
            )
    await_termination(stream_query)


@command("query", "--sources", "--output", "--as-of", "--term")
def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and write its result to a new Parquet directory."""
    query_func = QUERIES[args.query]
    params = inspect.signature(query_func).parameters
    kwargs = {"as_of": _resolve_as_of(args)} if "as_of" in params else {}
    if "term" in params:
        kwargs["term"] = Sources.from_folder(spark, args.sources).resolve_term(
            args.term
        )
    query_func(spark, args.sources, **kwargs).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code."""
    parser = argparse.ArgumentParser(prog="rosterfeed")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            epilog=_format_query_list() if handler is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(run=handler)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rosterfeed").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except RosterfeedError:
        log.exception("the job did not finish")
        return 1
    return 0


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {func.__doc__.splitlines()[0]}" for name, func in QUERIES.items()
    )


def _resolve_as_of(
    args: argparse.Namespace, resumed: StoredTable | None = None
) -> datetime:
    """Return `--as-of`, falling back to the resumed table's as-of time, then the current time."""
    stored_as_of = resumed and parse_as_of_label(resumed.label())
    return args.as_of or stored_as_of or datetime.now().replace(microsecond=0)


def _load_settings(args: argparse.Namespace) -> FeedSettings:
    return FeedSettings.from_file(args.settings) if args.settings else FeedSettings()


def _open_verdicts_table(spark: SparkSession, args: argparse.Namespace) -> StoredTable:
    return StoredTable(spark, f"{args.table}/verdicts")


def _open_sources_and_table(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Sources, StoredTable]:
    return Sources.from_folder(spark, args.sources), StoredTable(spark, args.table)


def _open_ledger(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[StoredTable, DataFrame]:
    """Return the stored ledger and raw calls, seeding the ledger from its source if missing."""
    sources, table = _open_sources_and_table(spark, args)
    if not table.exists():
        table.replace(sources.table("grant_ledger"))
    return table, sources.raw("ledger_calls")
