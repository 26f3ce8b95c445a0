"""Daily pipeline for a demo warehouse: generate a day of listening events, then load them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from playmart.functions.dice import DEFAULT_SEED
from playmart.functions.times import parse_run_date
from playmart.operators.synthetic import (
    ACTIVE_FRACTION,
    DAILY_EVENT_LIMIT,
    DEFAULT_USERS,
    sample_daily_active_users,
    build_daily_events,
    generate_profiles,
    build_window_events,
    with_time_bounds,
)
from playmart.plans.dimensions import build_warehouse
from playmart.plans.facts import load_day, read_facts
from playmart.schemas import BIGINT, DIM_USERS, STRING, Table, columns
from playmart.sources.event_log import EventLog
from playmart.sources.warehouse import Warehouse

PREVIEW_ROWS = 20

QUARANTINE_WINDOWS = Table(
    "quarantine_windows",
    columns(window_id=BIGINT, start_dt=STRING, end_dt=STRING, status=STRING),
)


@dataclass(frozen=True)
class Traffic:
    """Daily synthetic traffic settings: the fraction of active users and the maximum events per user."""

    active_fraction: float = ACTIVE_FRACTION
    max_events: int | None = DAILY_EVENT_LIMIT
    seed: int = DEFAULT_SEED


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows, sorted by all columns for deterministic output. Each task keeps only ``num_rows``."""
    return df.orderBy(*(df[name].asc_nulls_last() for name in df.columns)).limit(
        num_rows
    )


def generate_days(
    users: DataFrame,
    log: EventLog,
    start_date: date,
    end_date: date,
    traffic: Traffic = Traffic(),
) -> None:
    """Overwrite a date range of the log with synthetic events for a sample of users, and preview the last day.

    One pass over a range writes the same events as one run per day.
    """
    active_users = sample_daily_active_users(
        users, start_date, end_date, traffic.active_fraction, traffic.seed
    )
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    log.replace_days(
        build_daily_events(active_users, traffic.max_events, traffic.seed), days
    )
    preview(log.read_day(end_date)).show()


def transform_day(log: EventLog, warehouse: Warehouse, day: date) -> None:
    """Load one day's facts and show a preview."""
    load_day(log, warehouse, day)
    preview(read_facts(warehouse, day)).show()


def run_daily_pipeline(
    users: DataFrame,
    log: EventLog,
    warehouse: Warehouse,
    day: date,
    traffic: Traffic = Traffic(),
) -> None:
    """Generate and load events for one date. Each stage overwrites that date's partition, so reruns are idempotent."""
    generate_days(users, log, day, day, traffic)
    transform_day(log, warehouse, day)


def bootstrap(
    catalog: DataFrame,
    log: EventLog,
    warehouse: Warehouse,
    run_date: date | str,
    users: int = DEFAULT_USERS,
    seed: int = DEFAULT_SEED,
) -> None:
    """Build a working warehouse from only a catalog, with synthetic users, one day of events and the resulting facts.

    ``run_date`` may be an ISO date or datetime string. Every stage overwrites its previous output.
    """
    day = parse_run_date(str(run_date))
    build_warehouse(
        warehouse, catalog, generate_profiles(warehouse.spark, users, seed), seed=seed
    )
    run_daily_pipeline(
        warehouse.read(DIM_USERS), log, warehouse, day, Traffic(seed=seed)
    )


def generate_windows(
    windows: DataFrame, warehouse: Warehouse, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return synthetic events for the requested time windows, and quarantine windows with invalid bounds."""
    bounded_windows = with_time_bounds(windows)
    warehouse.replace(QUARANTINE_WINDOWS, bounded_windows.filter("status != 'ok'"))
    return build_window_events(bounded_windows, seed)
