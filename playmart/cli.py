"""Command-line interface: one subcommand per job, with options for the input, event log and warehouse locations."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.dice import DEFAULT_SEED
from playmart.functions.times import parse_run_date
from playmart.operators.dimensions import (
    POOL_FRACTION,
    build_track_dimension,
    track_pool,
)
from playmart.operators.events import HISTORY_FRACTION
from playmart.operators.responses import judge_responses
from playmart.operators.synthetic import (
    ACTIVE_FRACTION,
    DAILY_EVENT_LIMIT,
    DEFAULT_USERS,
    generate_profiles,
)
from playmart.plans import (
    accounts,
    daily,
    dimensions,
    facts,
    log_upkeep,
    publish,
    rekeying,
)
from playmart.plans.responses import quarantine_responses
from playmart.queries.index import all_queries
from playmart.reports.quality import audit_keys
from playmart.schemas import DIM_DATES, DIM_TRACKS, DIM_USERS
from playmart.session import build_session
from playmart.sources.event_log import EventLog
from playmart.sources.inputs import (
    MAX_BATCH_BYTES,
    read_catalog,
    read_input,
    read_star_export,
    stream_input,
    waiting_events,
)
from playmart.sources.warehouse import DEFAULT_DATABASE, Warehouse
from playmart.streaming import activity, loads, upserts
from playmart.streaming.runner import MAX_BATCH_ROWS, StreamRun

OPTIONS = {
    "date": {
        "type": parse_run_date,
        "help": "the run date, such as 2024-12-31 or 2024-12-31T00:00:00",
    },
    "cutoff": {
        "type": parse_run_date,
        "help": "the first day that the model must not learn from",
    },
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "a query that 'playmart list-queries' shows",
    },
    "--input": {"required": True, "help": "the folder of landed <table>.parquet files"},
    "--log": {"required": True, "help": "the event log's location"},
    "--warehouse": {"required": True, "help": "the warehouse's location"},
    "--database": {
        "default": DEFAULT_DATABASE,
        "help": "the warehouse's catalog database",
    },
    "--table": {
        "required": True,
        "help": "the location of the table that the stream maintains",
    },
    "--output": {
        "help": "a new Parquet folder for the result, which is otherwise shown"
    },
    "--first": {"type": parse_run_date, "help": "the first day; by default the log's"},
    "--last": {"type": parse_run_date, "help": "the last day; by default the log's"},
    "--through": {"type": parse_run_date, "help": "the last day, if there are several"},
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the seed of all random draws",
    },
    "--invent-users": {
        "type": int,
        "nargs": "?",
        "const": DEFAULT_USERS,
        "help": "invent this many users instead of reading the landed profiles",
    },
    "--users": {
        "type": int,
        "default": DEFAULT_USERS,
        "help": "how many users to invent",
    },
    "--pool-fraction": {
        "type": float,
        "default": POOL_FRACTION,
        "help": "the catalog's share in the track pool",
    },
    "--pools": {
        "help": "a Parquet table of user_id and track_ids, instead of the user dimension"
    },
    "--active-fraction": {
        "type": float,
        "default": ACTIVE_FRACTION,
        "help": "the share of users who listen",
    },
    "--max-events": {
        "type": int,
        "default": DAILY_EVENT_LIMIT,
        "help": "the most events per user",
    },
    "--fraction": {
        "type": float,
        "default": HISTORY_FRACTION,
        "help": "the share of users to sample",
    },
    "--state": {
        "required": True,
        "help": "the location of the stream's checkpoint and working files",
    },
    "--every": {"help": "keep running with this trigger interval, such as '1 minute'"},
    "--batch-bytes": {
        "type": int,
        "default": MAX_BATCH_BYTES,
        "help": "the most input in one batch; 0 for no limit",
    },
    "--batch-rows": {
        "type": int,
        "default": MAX_BATCH_ROWS,
        "help": "the most events in a batch of several hours",
    },
}
WAREHOUSE_OPTIONS = ("--warehouse", "--database")
USER_OPTIONS = ("--invent-users", "--pool-fraction", "--seed")
GENERATION_OPTIONS = (
    "date",
    "--log",
    *WAREHOUSE_OPTIONS,
    "--pools",
    "--active-fraction",
    "--max-events",
    "--seed",
)
STREAM_OPTIONS = ("--input", "--state", "--every", "--batch-bytes")
ORDERED_STREAM_OPTIONS = ("--input", "--state", "--every", "--batch-rows")


@dataclass
class Run:
    """The session, data sources and config resolved from one invocation's options."""

    options: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.database)

    @property
    def log(self) -> EventLog:
        return EventLog(self.spark, self.options.log)

    @property
    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.options.input)

    @property
    def events(self) -> DataFrame:
        return self.landed("user_events")

    @property
    def profiles(self) -> DataFrame:
        if self.options.invent_users is None:
            return self.landed("user_profiles")
        return generate_profiles(
            self.spark, self.options.invent_users, self.options.seed
        )

    @property
    def pools(self) -> DataFrame:
        if self.options.pools:
            return self.spark.read.parquet(self.options.pools)
        return facts.read_required_table(self.warehouse, DIM_USERS)

    @property
    def traffic(self) -> daily.Traffic:
        return daily.Traffic(
            self.options.active_fraction, self.options.max_events, self.options.seed
        )

    @property
    def stream_run(self) -> StreamRun:
        batch_rows = getattr(self.options, "batch_rows", MAX_BATCH_ROWS)
        return StreamRun(self.spark, self.options.state, self.options.every, batch_rows)

    @property
    def waiting_events(self) -> DataFrame:
        return waiting_events(self.spark, self.options.input)

    def landed(self, table: str) -> DataFrame:
        return read_input(self.spark, self.options.input, table)

    def stream(self, table: str) -> DataFrame:
        return stream_input(
            self.spark, self.options.input, table, self.options.batch_bytes
        )


Command = Callable[[Run], None]
COMMANDS: dict[Command, tuple[str, ...]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as the help text."""

    def register(func: Command) -> Command:
        COMMANDS[func] = options
        return func

    return register


@command("--input", *WAREHOUSE_OPTIONS, *USER_OPTIONS)
def initial_load(run: Run) -> None:
    """Reset the warehouse and load the track, user and date dimensions."""
    dimensions.build_warehouse(
        run.warehouse,
        run.catalog,
        run.profiles,
        run.options.pool_fraction,
        run.options.seed,
    )


@command("date", "--input", "--log", *WAREHOUSE_OPTIONS, "--users", "--seed")
def bootstrap(run: Run) -> None:
    """Reset the warehouse, then generate and load synthetic users and one day of listening events."""
    daily.bootstrap(
        run.catalog,
        run.log,
        run.warehouse,
        run.options.date,
        run.options.users,
        run.options.seed,
    )


@command("--input", *WAREHOUSE_OPTIONS)
def load_tracks(run: Run) -> None:
    """Overwrite the track dimension with the catalog export."""
    dimensions.load_tracks(run.warehouse, run.catalog)


@command("--input", *WAREHOUSE_OPTIONS, *USER_OPTIONS)
def load_users(run: Run) -> None:
    """Overwrite the user dimension, reassigning all surrogate keys."""
    pool = track_pool(
        build_track_dimension(run.catalog), run.options.pool_fraction, run.options.seed
    )
    dimensions.load_users(run.warehouse, run.profiles, pool)


@command("--input", *WAREHOUSE_OPTIONS)
def load_artists(run: Run) -> None:
    """Overwrite the artist dimension and its bridge table."""
    dimensions.load_artists(run.warehouse, run.catalog)


@command("--input", *WAREHOUSE_OPTIONS)
def refresh_tracks(run: Run) -> None:
    """Merge landed track records into the track dimension, and quarantine malformed responses."""
    responses = run.landed("api_responses")
    quarantine_responses(judge_responses(responses), run.warehouse)
    dimensions.refresh_tracks(run.warehouse, responses).groupBy("action").count().show()


@command("--input", *WAREHOUSE_OPTIONS)
def upsert_users(run: Run) -> None:
    """Merge account changes into the user dimension."""
    accounts.upsert_users(run.warehouse, run.landed("profile_updates"))


@command("--input", *WAREHOUSE_OPTIONS)
def profile_history(run: Run) -> None:
    """Rebuild the profile history table."""
    accounts.store_profile_history(
        run.warehouse, run.landed("user_profiles"), run.landed("profile_updates")
    )


@command("--input", "--log", *WAREHOUSE_OPTIONS)
def erase_accounts(run: Run) -> None:
    """Remove closed accounts from the event log and the warehouse's user tables."""
    tables = [table for table in accounts.USER_TABLES if run.warehouse.is_loaded(table)]
    erasure_report = accounts.erase_accounts(
        run.log, run.warehouse, tables, run.landed("profile_updates")
    )
    erasure_report.groupBy("table_name").sum().show()


@command(*GENERATION_OPTIONS, "--through")
def generate_day(run: Run) -> None:
    """Overwrite one day of the event log, or a date range, with synthetic events."""
    daily.generate_days(
        run.pools,
        run.log,
        run.options.date,
        run.options.through or run.options.date,
        run.traffic,
    )


@command("date", "--log", *WAREHOUSE_OPTIONS)
def load_day(run: Run) -> None:
    """Load facts from one day of the event log."""
    daily.transform_day(run.log, run.warehouse, run.options.date)


@command(*GENERATION_OPTIONS)
def daily_etl(run: Run) -> None:
    """Generate one day of events, then load its facts."""
    daily.run_daily_pipeline(
        run.pools, run.log, run.warehouse, run.options.date, run.traffic
    )


@command("--log", *WAREHOUSE_OPTIONS, "--first", "--last")
def backfill(run: Run) -> None:
    """Backfill facts for a date range, defaulting to the entire event log."""
    facts.backfill_log(run.log, run.warehouse, run.options.first, run.options.last)


@command("--log", *WAREHOUSE_OPTIONS)
def load_late_events(run: Run) -> None:
    """Rebuild facts for the event log days that have changed since this job last ran."""
    print("rebuilt:", *facts.load_changed_days(run.log, run.warehouse))


@command("--input", *WAREHOUSE_OPTIONS)
def rekey_facts(run: Run) -> None:
    """Migrate facts exported from a legacy star schema to the warehouse's keys."""
    export = read_star_export(run.spark, run.options.input)
    rekeying.migrate_exported_facts(run.warehouse, *export).groupBy(
        "user_status", "track_status"
    ).count().show()


@command("--log", *WAREHOUSE_OPTIONS)
def load_event_facts(run: Run) -> None:
    """Overwrite the event-level fact table."""
    facts.load_event_fact_table(run.log.read(), run.warehouse)


@command(*WAREHOUSE_OPTIONS)
def audit(run: Run) -> None:
    """Report referential integrity between the stored facts and the user, track and date dimensions."""
    audit_keys(
        facts.read_facts(run.warehouse),
        *map(run.warehouse.read, (DIM_USERS, DIM_TRACKS, DIM_DATES)),
    ).show()


@command("--input", "--log")
def append_events(run: Run) -> None:
    """Append the landed events to the event log unchanged."""
    run.log.append(run.events)


@command("--input", "--log", *WAREHOUSE_OPTIONS)
def ingest_records(run: Run) -> None:
    """Append valid player messages with new event ids to the event log."""
    log_upkeep.ingest_records(
        run.landed("event_records"), run.log, run.warehouse
    ).groupBy("outcome").count().show()


@command("--log", "--first", "--last")
def compact_events(run: Run) -> None:
    """Compact and deduplicate the event log, optionally within a date range."""
    log_upkeep.compact_log(run.log, run.options.first, run.options.last)


@command("--log", *WAREHOUSE_OPTIONS)
def validate_events(run: Run) -> None:
    """Write the log's valid events and quarantine the invalid ones."""
    log_upkeep.validate_and_write_events(run.log.read(), run.warehouse)


@command("--log", *WAREHOUSE_OPTIONS, "--fraction", "--seed")
def sample_listeners(run: Run) -> None:
    """Write the full event history for a sample of users."""
    log_upkeep.write_listener_sample(
        run.log.read(), run.warehouse, run.options.fraction, run.options.seed
    )


@command("--input", "--log", *WAREHOUSE_OPTIONS)
def publish_reports(run: Run) -> None:
    """Publish the listening time reports and the daily artist audience sketches."""
    publish.publish_listening_reports(
        run.warehouse, run.log.read(), run.catalog, run.landed("user_profiles")
    )
    publish.publish_artist_audiences(run.warehouse, run.log.read(), run.catalog)


@command("cutoff", "--input", "--log", *WAREHOUSE_OPTIONS)
def train_models(run: Run) -> None:
    """Train every model and publish its output and metrics."""
    events = run.log.read()
    for publisher in (
        publish.publish_recommendations,
        publish.publish_churn_risk,
        publish.publish_skip_risk,
    ):
        publisher(run.warehouse, events, run.options.cutoff)
    publish.publish_segments(run.warehouse, events, run.catalog)
    publish.publish_embeddings(run.warehouse, events, run.catalog)
    publish.publish_genre_predictions(run.warehouse, run.catalog)


@command(*STREAM_OPTIONS, "--log", *WAREHOUSE_OPTIONS)
def stream_records(run: Run) -> None:
    """Stream player messages into the event log."""
    loads.ingest_stream(
        run.stream("event_records"), run.log, run.warehouse, run.stream_run
    )


@command(*STREAM_OPTIONS, *WAREHOUSE_OPTIONS)
def stream_facts(run: Run) -> None:
    """Update the play facts from the event stream."""
    loads.run_fact_stream(run.stream("user_events"), run.warehouse, run.stream_run)


@command(*ORDERED_STREAM_OPTIONS, *WAREHOUSE_OPTIONS)
def stream_trends(run: Run) -> None:
    """Update the trending tracks chart from the event stream."""
    activity.follow_trends(run.waiting_events, run.warehouse, run.stream_run)


@command(*ORDERED_STREAM_OPTIONS, *WAREHOUSE_OPTIONS)
def stream_sessions(run: Run) -> None:
    """Sessionize streaming player activity, maintaining open and closed sessions."""
    activity.follow_sessions(run.waiting_events, run.warehouse, run.stream_run)


@command(*ORDERED_STREAM_OPTIONS, *WAREHOUSE_OPTIONS)
def stream_alerts(run: Run) -> None:
    """Emit an alert for each play with no matching stop event."""
    activity.watch_unfinished_plays(run.waiting_events, run.warehouse, run.stream_run)


@command(*STREAM_OPTIONS, "--table")
def stream_totals(run: Run) -> None:
    """Update each listener's yearly totals from the event stream."""
    upserts.run_listener_totals_stream(
        run.stream("user_events"), run.options.table, run.stream_run
    )


@command(*STREAM_OPTIONS, "--table")
def stream_accounts(run: Run) -> None:
    """Merge streaming profile updates into the active accounts table."""
    profiles = run.landed("user_profiles")
    upserts.run_account_upsert_stream(
        profiles, run.stream("profile_updates"), run.options.table, run.stream_run
    )


@command("name", "--input", "--output")
def query(run: Run) -> None:
    """Run one query on the landed tables."""
    result = all_queries()[run.options.name](run.spark, run.options.input)
    if run.options.output:
        result.write.parquet(run.options.output)
    else:
        result.show()


@command()
def list_queries(_: Run) -> None:
    """List the queries."""
    for name, func in all_queries().items():
        print(f"{name}: {func.__doc__.splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart", description="A music-listening warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for func, options in COMMANDS.items():
        name = func.__name__.replace("_", "-")
        summary = func.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=func)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        options.command(Run(options))
    except facts.MissingInput as exc:
        raise SystemExit(f"playmart: {exc}") from exc
