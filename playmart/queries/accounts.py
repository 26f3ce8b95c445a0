"""Queries for user upserts, profile history and account erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.accounts import join_listens_to_profiles, build_profile_history
from playmart.plans.accounts import (
    PROFILE_HISTORY,
    TRACKED_DIM_USERS,
    USER_POOLS,
    USER_PROFILES,
    erase_accounts,
    store_profile_history,
    upsert_users,
)
from playmart.plans.dimensions import load_users
from playmart.queries.sql_terms import LISTENS_CTE, PROFILE_FIELDS, USER_KEYS_CTE
from playmart.queries.trial import create_scratch_log, create_scratch_warehouse
from playmart.schemas import LANDED_EVENT_SCHEMA, PROFILE_SCHEMA
from playmart.sources.inputs import read_events, read_input
from playmart.sources.scratch import materialize

UPSERT_DIM_USERS_SQL = f"""
WITH {USER_KEYS_CTE}, newcomers AS (
    SELECT user_id, (SELECT count(*) FROM user_keys) + row_number() OVER (ORDER BY min(changed_at), user_id)
    FROM profile_updates ANTI JOIN user_keys USING (user_id) GROUP BY user_id
), users AS (
    SELECT user_id, user_dim_id, false AS is_new FROM user_keys UNION ALL SELECT *, true FROM newcomers
), last_profile AS (
    SELECT user_id, {PROFILE_FIELDS}
    FROM (FROM profile_updates WHERE change_type != 'close' UNION ALL BY NAME FROM user_profiles)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), last_update AS (
    SELECT user_id, change_type, changed_at FROM profile_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT user_dim_id, user_id, username, name, sex, address, email, birth_date,
       change_type IS NOT DISTINCT FROM 'close' AS is_closed, is_new, changed_at
FROM users LEFT JOIN last_profile USING (user_id) LEFT JOIN last_update USING (user_id)"""


def upsert_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profiles, upsert the account changes into the user dimension and read it back."""
    warehouse = create_scratch_warehouse(spark)
    load_users(warehouse, read_input(spark, data_dir, "user_profiles"))
    upsert_users(warehouse, read_input(spark, data_dir, "profile_updates"))
    return warehouse.read(TRACKED_DIM_USERS).select(
        "user_dim_id",
        "user_id",
        *PROFILE_SCHEMA.names,
        "is_closed",
        "is_new",
        "changed_at",
    )


USER_PROFILE_HISTORY_SQL = f"""
WITH states AS (
    SELECT *, if(change_type = 'close', NULL, to_json((username, name, sex, address, mail, birthdate))) AS state
    FROM (FROM profile_updates UNION ALL BY NAME FROM user_profiles)
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1
), turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST))
SELECT user_id, count(state) OVER history::INT AS version, changed_at AS valid_from,
       lead(changed_at) OVER history AS valid_to, {PROFILE_FIELDS}
FROM turns WINDOW history AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
QUALIFY state IS NOT NULL"""


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each profile version with its validity interval (SCD Type 2) and read the history back."""
    warehouse = create_scratch_warehouse(spark)
    profiles = read_input(spark, data_dir, "user_profiles")
    store_profile_history(
        warehouse, profiles, read_input(spark, data_dir, "profile_updates")
    )
    return warehouse.read(PROFILE_HISTORY)


LISTENS_WITH_PROFILE_SQL = f"""
WITH {LISTENS_CTE}
SELECT listens.user_id, track_id, start_ts, ms AS listen_ms, history.* EXCLUDE (user_id, valid_from, valid_to)
FROM listens LEFT JOIN ({USER_PROFILE_HISTORY_SQL}) history
ON listens.user_id = history.user_id AND (start_ts < valid_from OR start_ts >= valid_to) IS NOT TRUE"""


def listens_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listen to the user's profile as of its start time (point-in-time join)."""
    profiles = read_input(spark, data_dir, "user_profiles")
    updates = read_input(spark, data_dir, "profile_updates")
    return join_listens_to_profiles(
        read_events(spark, data_dir),
        materialize(build_profile_history(profiles, updates)),
    )


ERASE_CLOSED_ACCOUNTS_SQL = """
WITH closed AS (
    SELECT user_id, true AS is_closed FROM profile_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
            AND change_type = 'close'
), held AS (
    SELECT 'user_events' AS table_name, event_ts::DATE AS event_date, user_id FROM user_events
    UNION ALL SELECT 'user_profiles', NULL, user_id FROM user_profiles
    UNION ALL SELECT 'user_pools', NULL, user_id FROM user_pools)
SELECT table_name, event_date, count(*) AS rows_before, count(is_closed) AS rows_erased,
       rows_before - rows_erased AS rows_after
FROM held LEFT JOIN closed USING (user_id) GROUP BY table_name, event_date"""


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from copies of the event log and user tables, and return audit row counts."""
    log = create_scratch_log(spark, LANDED_EVENT_SCHEMA)
    warehouse = create_scratch_warehouse(spark)
    tables = (USER_PROFILES, USER_POOLS)
    log.append(read_events(spark, data_dir))
    for table in tables:
        warehouse.replace(table, read_input(spark, data_dir, table.name))
    return erase_accounts(
        log, warehouse, tables, read_input(spark, data_dir, "profile_updates")
    )
