"""Migrate legacy star schema facts to reloaded dimensions when they can't be rebuilt from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.operators.rekeying import rekey_facts
from playmart.plans.facts import read_dimensions
from playmart.schemas import BIGINT, FCT_TRACKPLAYS, INT, STRING, Table, columns
from playmart.session import run_concurrently
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse

DATE_KEY = FCT_TRACKPLAYS.partition

# Legacy facts don't record which daily load produced them, so those without a start date have no run date either.
MIGRATED_UNDATED_FACTS = Table(
    "fct_trackplays_carried_undated", FCT_TRACKPLAYS.schema[:-1]
)
MIGRATED_FACT_DAYS = Table("carried_fact_days", FCT_TRACKPLAYS.schema[-1:])
QUARANTINE_STORED_FACTS = Table(
    "quarantine_stored_facts",
    columns(
        row_no=BIGINT,
        old_user_dim_id=BIGINT,
        old_track_dim_id=BIGINT,
        play_duration_ms=INT,
        play_start_date_dim_id=INT,
        user_status=STRING,
        track_status=STRING,
    ),
)


def migrate_exported_facts(
    warehouse: Warehouse, facts: DataFrame, old_users: DataFrame, old_tracks: DataFrame
) -> DataFrame:
    """Write exported facts with current surrogate keys, quarantine failed track lookups, and return all rows.

    The export's date partitions are recorded as migrated, then fully overwritten, so reruns are idempotent. To
    prevent data loss, raises ``ValueError`` before any write if a target partition holds facts from another load.
    """
    rekeyed = materialize(
        rekey_facts(facts, old_users, old_tracks, *read_dimensions(warehouse))
    )
    matched = rekeyed.filter("track_status = 'ok'")
    dated_facts = matched.filter(f"{DATE_KEY} IS NOT NULL")
    export_days = dated_facts.select(DATE_KEY).distinct()
    migrated_days = warehouse.read(MIGRATED_FACT_DAYS)
    unmigrated_days = [row[0] for row in export_days.subtract(migrated_days).collect()]
    existing_facts = warehouse.read(FCT_TRACKPLAYS)
    if conflict := existing_facts.filter(
        existing_facts[DATE_KEY].isin(unmigrated_days)
    ).first():
        raise ValueError(
            f"day {conflict[DATE_KEY]} holds facts of another load; leave that day out of the export"
        )
    warehouse.replace(MIGRATED_FACT_DAYS, export_days.union(migrated_days).distinct())
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_partitions(FCT_TRACKPLAYS, dated_facts),
        lambda: warehouse.replace(
            MIGRATED_UNDATED_FACTS,
            matched.filter(f"{DATE_KEY} IS NULL").hint("rebalance"),
        ),
        lambda: warehouse.replace(
            QUARANTINE_STORED_FACTS,
            rekeyed.filter("track_status != 'ok'").hint("rebalance"),
        ),
    )
    return rekeyed
