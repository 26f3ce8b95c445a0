"""Queries for the event-to-fact pipeline: individual transformation steps and fact table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, when

from playmart.functions.times import utc_midnight, on_days, utc_date
from playmart.operators.dimensions import assign_user_keys, build_track_dimension
from playmart.operators.plays import (
    sequence_daily_events,
    find_cross_midnight_plays,
    pair_plays,
    play_facts,
    with_date_key,
    with_play_span,
    with_track_key,
    with_user_key,
)
from playmart.plans.daily import preview, transform_day
from playmart.plans.facts import (
    FCT_USER_EVENTS,
    backfill,
    load_changed_days,
    load_event_fact_table,
    read_facts,
)
from playmart.plans.rekeying import migrate_exported_facts
from playmart.queries.sql_terms import (
    FACTS_CTE,
    PLAYS_CTE,
    SPANS_CTE,
    EVENT_TIEBREAK_ORDER,
    TRACKS_CTE,
    USER_KEYS_CTE,
    epoch_millis_sql,
)
from playmart.queries.trial import (
    CUTOFF,
    RUN_DATE,
    create_warehouse_with_dimensions,
    create_scratch_log,
)
from playmart.schemas import FCT_TRACKPLAYS
from playmart.sources.inputs import (
    read_catalog,
    read_events,
    read_input,
    read_star_export,
)
from playmart.sources.scratch import materialize

_EVENT_IN_ORDER = (
    "event_date",
    "user_id",
    "track_id",
    "event_id",
    "event_name",
    "event_ts",
    "prev_event_ts",
)

PREVIOUS_EVENT_SQL = f"""
WITH {SPANS_CTE}
SELECT event_date, user_id, track_id, event_id, event_name, event_ts, prev_event_ts, count(*) AS copies
FROM spans GROUP BY ALL"""


def previous_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with the previous timestamp per user, track and day, collapsing identical rows into a count."""
    sequenced_events = sequence_daily_events(
        read_events(spark, data_dir), keep=("event_id", "event_name")
    )
    return sequenced_events.groupBy(*_EVENT_IN_ORDER).agg(
        F.sum("copies").alias("copies")
    )


EVENT_PLAY_SPAN_SQL = f"""
WITH {SPANS_CTE}
SELECT event_date, user_id, track_id, event_id, event_name, event_ts, prev_event_ts, play_start_ts,
       play_duration_ms, count(*) AS copies
FROM spans GROUP BY ALL"""


def event_play_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its play's start time and the duration it contributes, for fact-to-event lineage."""
    spans = with_play_span(
        sequence_daily_events(
            read_events(spark, data_dir), keep=("event_id", "event_name")
        )
    )
    return spans.groupBy(*_EVENT_IN_ORDER, "play_start_ts", "play_duration_ms").agg(
        F.sum("copies").alias("copies")
    )


TRACK_PLAYS_SQL = f"WITH {PLAYS_CTE} SELECT * FROM plays"


def track_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events paired into plays with a start and a duration."""
    return pair_plays(read_events(spark, data_dir)).drop("events")


PLAY_DATE_KEY_SQL = f"""
WITH {PLAYS_CTE}
SELECT * EXCLUDE (play_start_ts), strftime(play_start_ts, '%Y%m%d')::INT AS play_start_date_dim_id FROM plays"""


def play_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each play's start timestamp with its date dimension key."""
    return with_date_key(track_plays(spark, data_dir))


LOOKUP_USER_KEY_SQL = f"""
WITH {PLAYS_CTE}, {USER_KEYS_CTE}
SELECT plays.* EXCLUDE (user_id), user_dim_id FROM plays LEFT JOIN user_keys USING (user_id)"""


def lookup_user_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays with the user surrogate key, which is null for users without a profile."""
    users = assign_user_keys(
        read_input(spark, data_dir, "user_profiles").select("user_id", "name")
    )
    return with_user_key(track_plays(spark, data_dir), users)


LOOKUP_TRACK_KEY_SQL = f"""
WITH {PLAYS_CTE}
SELECT plays.* EXCLUDE (track_id), row_index + 1 AS track_dim_id FROM plays JOIN track_catalog USING (track_id)"""


def lookup_track_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join plays to track surrogate keys, producing one row per matching catalog row."""
    return with_track_key(
        track_plays(spark, data_dir),
        build_track_dimension(read_catalog(spark, data_dir)),
    )


TRACKPLAY_FACTS_SQL = f"WITH {FACTS_CTE} SELECT * EXCLUDE (run_date) FROM facts"


def trackplay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build play facts (user, track, date and duration) for the full event log without writing them."""
    users = assign_user_keys(
        read_input(spark, data_dir, "user_profiles").select("user_id", "name")
    )
    tracks = build_track_dimension(read_catalog(spark, data_dir))
    return play_facts(read_events(spark, data_dir), users, tracks).drop("run_date")


PREVIEW_ROWS_SQL = f"{TRACKPLAY_FACTS_SQL} ORDER BY ALL NULLS LAST LIMIT 20"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 fact rows for the full event log, as shown in a load preview."""
    return preview(trackplay_facts(spark, data_dir))


DAILY_TRACKPLAY_LOAD_SQL = f"{TRACKPLAY_FACTS_SQL} WHERE run_date = '{RUN_DATE}'"


def daily_trackplay_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the run date's events to an event log, load that day into the fact table and read its facts back."""
    event_log = create_scratch_log(spark)
    warehouse = create_warehouse_with_dimensions(spark, data_dir)
    event_log.append(
        read_events(spark, data_dir).filter(on_days("event_ts", [RUN_DATE]))
    )
    transform_day(event_log, warehouse, RUN_DATE)
    return read_facts(warehouse, RUN_DATE).drop("run_date")


LOAD_FACT_PARTITION_SQL = (
    f"{DAILY_TRACKPLAY_LOAD_SQL} AND play_start_date_dim_id IS NOT NULL"
)


def load_fact_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the run date's fact table partition directly from the landed events and read the table back."""
    warehouse = create_warehouse_with_dimensions(spark, data_dir)
    backfill(read_events(spark, data_dir), warehouse, RUN_DATE, RUN_DATE)
    return warehouse.read(FCT_TRACKPLAYS)


BACKFILL_TRACKPLAYS_SQL = f"WITH {FACTS_CTE} SELECT * FROM facts"


def backfill_trackplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table for all dates in one pass and read all facts back."""
    warehouse = create_warehouse_with_dimensions(spark, data_dir)
    backfill(read_events(spark, data_dir), warehouse)
    return read_facts(warehouse)


LATE_EVENT_RELOAD_SQL = f"""
WITH first_load AS (
    WITH early AS (SELECT * FROM user_events WHERE landed_at < '{CUTOFF}')
    FROM (WITH user_events AS (FROM early), {FACTS_CTE}
          SELECT run_date AS event_date, count(*) AS facts, sum(play_duration_ms) AS ms FROM facts GROUP BY ALL)
), second_load AS (
    WITH {FACTS_CTE}
    SELECT run_date AS event_date, count(*) AS facts, sum(play_duration_ms) AS ms FROM facts GROUP BY ALL
), days AS (
    SELECT event_ts::DATE AS event_date,
           CASE WHEN max(landed_at) < '{CUTOFF}' THEN 'kept' WHEN min(landed_at) < '{CUTOFF}' THEN 'rebuilt'
                ELSE 'new' END AS action
    FROM user_events WHERE event_ts IS NOT NULL GROUP BY 1)
SELECT event_date, action, coalesce(a.facts, 0) AS facts_before, coalesce(a.ms, 0)::BIGINT AS ms_before,
       coalesce(b.facts, 0) AS facts_after, coalesce(b.ms, 0)::BIGINT AS ms_after
FROM days LEFT JOIN first_load a USING (event_date) LEFT JOIN second_load b USING (event_date)"""


def late_event_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events that landed before the cutoff, incrementally load the rest, and compare daily fact totals."""
    event_log = create_scratch_log(spark)
    warehouse = create_warehouse_with_dimensions(spark, data_dir)
    events = read_events(spark, data_dir)
    before_cutoff = col("landed_at") < utc_midnight(CUTOFF)

    def compute_daily_totals(suffix: str) -> DataFrame:
        facts_by_date = read_facts(warehouse).groupBy(
            col("run_date").alias("event_date")
        )
        return facts_by_date.agg(
            count("*").alias(f"facts_{suffix}"),
            F.sum("play_duration_ms").alias(f"ms_{suffix}"),
        )

    event_log.append(events.filter(before_cutoff))
    load_changed_days(event_log, warehouse)
    totals_before = materialize(compute_daily_totals("before"))
    event_log.append(events.filter(~before_cutoff))
    load_changed_days(event_log, warehouse)

    action = (
        when(bool_and(before_cutoff), "kept")
        .when(bool_or(before_cutoff), "rebuilt")
        .otherwise("new")
    )
    timestamped_events = events.filter("event_ts IS NOT NULL")
    daily_actions = timestamped_events.groupBy(
        utc_date("event_ts").alias("event_date")
    ).agg(action.alias("action"))
    return (
        daily_actions.join(totals_before, "event_date", "left")
        .join(compute_daily_totals("after"), "event_date", "left")
        .fillna(0)
    )


LOAD_EVENT_FACTS_SQL = f"""
WITH {USER_KEYS_CTE}, {TRACKS_CTE}
SELECT event_id, event_ts, event_name, user_dim_id, ipv4, user_agent, row_index + 1 AS track_dim_id,
       strftime(event_ts, '%Y%m%d')::INT AS event_date
FROM user_events LEFT JOIN user_keys USING (user_id) LEFT JOIN tracks USING (track_id)
WHERE event_ts IS NOT NULL
  AND (length(event_id) > 64 OR length(event_name) > 4 OR length(ipv4) > 15 OR length(user_agent) > 250)
      IS NOT TRUE"""


def load_event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load individual events with surrogate keys into the date-partitioned event fact table and read it back."""
    warehouse = create_warehouse_with_dimensions(spark, data_dir)
    load_event_fact_table(read_events(spark, data_dir), warehouse)
    return warehouse.read(FCT_USER_EVENTS)


STITCH_MIDNIGHT_PLAYS_SQL = f"""
SELECT user_id, track_id, lag(event_ts) OVER history AS play_start_ts, event_ts AS stop_ts,
       {epoch_millis_sql("date_trunc('day', event_ts)")} - {epoch_millis_sql("play_start_ts")} AS ms_before_midnight,
       {epoch_millis_sql("event_ts")} - {epoch_millis_sql("date_trunc('day', event_ts)")} AS ms_after_midnight,
       ms_before_midnight + ms_after_midnight AS play_duration_ms
FROM user_events WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND event_ts IS NOT NULL
WINDOW history AS (PARTITION BY user_id, track_id ORDER BY event_ts, {EVENT_TIEBREAK_ORDER})
QUALIFY event_name = 'stop' AND lag(event_name) OVER history = 'play' AND play_start_ts::DATE + 1 = event_ts::DATE"""


def stitch_midnight_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plays across midnight, which daily loads split into an empty play and an undated stop."""
    return find_cross_midnight_plays(read_events(spark, data_dir))


def _rekey_status_sql(name: str) -> str:
    return f"""CASE WHEN fact.{name}_dim_id IS NULL THEN 'no_key' WHEN coalesce({name}s.ids, 0) = 0 THEN 'orphan'
            WHEN {name}s.ids > 1 THEN 'ambiguous' WHEN {name}s.new_key IS NULL THEN 'gone' ELSE 'ok' END"""


REKEY_STORED_FACTS_SQL = f"""
WITH {USER_KEYS_CTE}, users AS (
    SELECT old.user_dim_id AS old_key, count(DISTINCT user_id) AS ids, min(new.user_dim_id) AS new_key
    FROM stored_users old LEFT JOIN user_keys new USING (user_id) GROUP BY 1
), tracks AS (
    SELECT old.track_dim_id AS old_key, count(DISTINCT old.track_id) AS ids,
           1 + coalesce(min(row_index) FILTER (new.track_genre IS NOT DISTINCT FROM sibling.track_genre),
                        min(row_index)) AS new_key
    FROM stored_tracks old JOIN stored_tracks sibling USING (track_dim_id)
         LEFT JOIN track_catalog new ON new.track_id = old.track_id
    GROUP BY 1)
SELECT row_no, if(users.ids = 1, users.new_key, NULL) AS user_dim_id,
       if(tracks.ids = 1, tracks.new_key, NULL) AS track_dim_id, play_duration_ms, play_start_date_dim_id,
       {_rekey_status_sql("user")} AS user_status, {_rekey_status_sql("track")} AS track_status
FROM stored_trackplays fact LEFT JOIN users ON users.old_key = fact.user_dim_id
     LEFT JOIN tracks ON tracks.old_key = fact.track_dim_id"""


def rekey_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap facts exported from an earlier star schema to current surrogate keys and report each row's status."""
    rekeyed = migrate_exported_facts(
        create_warehouse_with_dimensions(spark, data_dir),
        *read_star_export(spark, data_dir),
    )
    return rekeyed.select(
        "row_no", *FCT_TRACKPLAYS.schema.names, "user_status", "track_status"
    )
