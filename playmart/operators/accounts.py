"""Account change processing. An update either closes an account or replaces its entire profile.

Updates are applied in order of ``changed_at`` and then ``update_id``, regardless of late or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from playmart.operators.dimensions import get_max_surrogate_key
from playmart.operators.ordered import (
    detect_hot_groups,
    with_lookback_columns,
    max_before,
    previous,
    sum_before,
)
from playmart.operators.plays import find_listens, detect_hot_users
from playmart.operators.ranking import number_rows
from playmart.operators.skew import skew_join
from playmart.schemas import PROFILE_SCHEMA, PROFILE_RENAMES

MAX_LONG = 2**63 - 1


def normalize_account_updates(updates: DataFrame) -> DataFrame:
    """Rename columns to match the warehouse schema and replace ``change_type`` with an ``is_closed`` flag."""
    changes = updates.withColumnsRenamed(PROFILE_RENAMES)
    return changes.withColumn("is_closed", col("change_type") == "close").drop(
        "change_type"
    )


def find_closed_accounts(updates: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each account whose latest update is a closure, with that update as ``closing``."""
    latest_update = F.max(struct("changed_at", "update_id", "is_closed")).alias(
        "closing"
    )
    return (
        normalize_account_updates(updates)
        .groupBy("user_id")
        .agg(latest_update)
        .filter("closing.is_closed")
    )


def redact_closed_users(dim_users: DataFrame, closures: DataFrame) -> DataFrame:
    """Null out the profile columns of closed accounts in the user dimension.

    Rows are retained so that their surrogate keys are never reused. The closure is recorded as the latest
    profile update, so replaying older updates can't restore the redacted data.
    """
    redacted_cols = {
        name: when(col("closing").isNull(), col(name)) for name in PROFILE_SCHEMA.names
    }
    version_cols = {
        "set_at": coalesce("closing.changed_at", "set_at"),
        "set_update_id": coalesce("closing.update_id", "set_update_id"),
    }
    return (
        dim_users.join(closures, "user_id", "left")
        .withColumns({**redacted_cols, **version_cols})
        .select(*dim_users.columns)
    )


def merge_account_changes(dim_users: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert account updates into the user dimension, keeping existing surrogate keys and assigning new ones in order.

    Each row tracks its latest update (``changed_at``, ``update_id``) and its latest profile update
    (``set_at``, ``set_update_id``), so the merge is idempotent and handles out-of-order updates.
    """
    status = struct("changed_at", "update_id", "is_closed")
    profile = struct("set_at", "set_update_id", *PROFILE_SCHEMA.names)
    latest_changes = (
        normalize_account_updates(updates)
        .withColumns({"set_at": col("changed_at"), "set_update_id": col("update_id")})
        .groupBy("user_id")
        .agg(
            F.max(status).alias("status"),
            F.max(when(~col("is_closed"), profile)).alias("profile"),
        )
    )
    first_changes = updates.groupBy("user_id").agg(
        F.min("changed_at").alias("first_at")
    )
    new_users = number_rows(
        first_changes.join(dim_users, "user_id", "left_anti"),
        ["first_at", "user_id"],
        "user_dim_id",
        after=get_max_surrogate_key(dim_users, "user_dim_id"),
    )
    shared_track_ids = coalesce(
        dim_users.select("track_ids").limit(1).scalar(), array()
    )
    new_users = new_users.drop("first_at").withColumns(
        {"is_new": lit(True), "track_ids": shared_track_ids}
    )
    # A struct with a leading null timestamp sorts lowest, so any update overrides the initially loaded profile.
    return (
        dim_users.unionByName(new_users, allowMissingColumns=True)
        .join(latest_changes, "user_id", "left")
        .withColumns(
            {
                "status": greatest("status", status),
                "profile": greatest("profile", profile),
            }
        )
        .select(
            "user_dim_id", "user_id", "track_ids", "is_new", "status.*", "profile.*"
        )
        .fillna(False, ["is_new", "is_closed"])
    )


def build_profile_history(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 profile history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    A null bound means unbounded. Among updates with the same timestamp, only the highest ``update_id`` applies.
    No-op updates don't create a new version.
    """
    # An account's state is its profile, or null while it is closed.
    state = struct(*PROFILE_SCHEMA.names)
    initial_states = profiles.withColumnsRenamed(PROFILE_RENAMES).select(
        "user_id", state.alias("state")
    )
    states = (
        normalize_account_updates(updates)
        .groupBy("user_id", col("changed_at").alias("valid_from"))
        .agg(max_by(when(~col("is_closed"), state), "update_id").alias("state"))
        .unionByName(initial_states, allowMissingColumns=True)
    )
    user_groups = detect_hot_groups(updates, "user_id")
    state_changes = (
        with_lookback_columns(
            states, user_groups, ["valid_from"], prev_state=previous("state")
        )
        .filter("NOT state <=> prev_state")
        .selectExpr(
            "user_id",
            "valid_from",
            "state",
            "int(state IS NOT NULL) AS opens",
            f"coalesce(-unix_micros(valid_from), {MAX_LONG}) AS newest_first",
        )
    )
    versioned = with_lookback_columns(
        state_changes, user_groups, ["valid_from"], earlier_versions=sum_before("opens")
    )
    return (
        with_lookback_columns(
            versioned, user_groups, ["newest_first"], valid_to=previous("valid_from")
        )
        .filter("opens = 1")
        .selectExpr(
            "user_id",
            "int(earlier_versions + 1) AS version",
            "valid_from",
            "valid_to",
            "state.*",
        )
    )


def join_listens_to_profiles(events: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each listen to the profile version valid at its start time, with nulls if there is none.

    Versions and listens are unioned into one timeline per user and the latest version is forward-filled.
    A range join would compare each of a user's listens with all of their versions.
    """
    keys = events.select("user_id", "track_id").union(
        versions.selectExpr("user_id", "NULL")
    )
    user_groups = detect_hot_users(keys.filter("user_id IS NOT NULL"))
    listens = find_listens(events, user_groups).select(
        "user_id", "track_id", "start_ts", "listen_ms"
    )
    version_starts = versions.selectExpr(
        "user_id", "valid_from AS start_ts", "version AS opened"
    )
    # Version rows have a null track_id, so they sort before listens with the same timestamp.
    timeline = listens.unionByName(version_starts, allowMissingColumns=True)
    versioned = with_lookback_columns(
        timeline, user_groups, ["start_ts", "track_id"], version=max_before("opened")
    )
    profile_exprs = (
        f"if(start_ts >= valid_to, NULL, {name}) AS {name}"
        for name in ("version", *PROFILE_SCHEMA.names)
    )
    return skew_join(
        versioned.filter("opened IS NULL"), versions, ["user_id", "version"], "left"
    ).selectExpr(*listens.columns, *profile_exprs)
