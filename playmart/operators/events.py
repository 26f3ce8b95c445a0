"""Parse, validate, deduplicate and sample events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, expr, length, lit, when

from playmart.functions.dice import DEFAULT_SEED, DeterministicRandom
from playmart.functions.json_values import json_string, with_json_object
from playmart.functions.times import date_key, parse_iso_time, utc_date
from playmart.operators.plays import with_user_key
from playmart.operators.skew import skew_join, prefilter_by_keys
from playmart.schemas import EVENT_SCHEMA

# Allowed event names and the required user id format.
EVENT_NAMES = ("play", "stop")
USER_ID_PATTERN = r"\A[0-9a-fA-F]{22}\z"

# Maximum length, in characters, of the event fact table's string columns.
EVENT_FACT_WIDTHS = {"event_id": 64, "event_name": 4, "ipv4": 15, "user_agent": 250}

HISTORY_FRACTION = 0.1


def _with_raw_fields(records: DataFrame) -> DataFrame:
    raw_fields = {
        name: json_string("_message", f"$.{name}") for name in EVENT_SCHEMA.names
    }
    messages = with_json_object(records, "payload", "_message")
    return messages.withColumns(
        {"parsed": col("_message").isNotNull(), **raw_fields}
    ).drop("_message")


def parse_records(records: DataFrame) -> DataFrame:
    """Extract the seven event fields from ``payload``, with a ``parsed`` flag set if it is a single JSON object.

    A field is null unless the payload has a top-level string of that name. Invalid timestamps become null.
    """
    return _with_raw_fields(records).withColumn("event_ts", parse_iso_time("event_ts"))


def _concat_reasons(rules: dict[str, Column]) -> Column:
    return concat_ws(
        ",", *(when(is_violated, reason) for reason, is_violated in rules.items())
    )


def _event_validation_rules() -> dict[str, Column]:
    """Map each rejection reason to the condition that triggers it."""
    return {
        "missing_field": expr(
            " OR ".join(f"{name} IS NULL" for name in EVENT_SCHEMA.names)
        ),
        "bad_event_name": ~col("event_name").isin(*EVENT_NAMES),
        "bad_user_id": ~col("user_id").rlike(USER_ID_PATTERN),
    }


def validate_events(events: DataFrame) -> DataFrame:
    """Return the events with comma-separated rejection ``reasons``, an empty string for valid events."""
    return events.select(
        *EVENT_SCHEMA.names, _concat_reasons(_event_validation_rules()).alias("reasons")
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse records and add their rejection ``reasons``. The payload is retained only for rejected records."""
    rules = {
        **_event_validation_rules(),
        "bad_event_ts": expr("event_ts IS NOT NULL AND instant IS NULL"),
    }
    return (
        _with_raw_fields(records)
        .withColumn("instant", parse_iso_time("event_ts"))
        .withColumn(
            "reasons",
            when(col("parsed"), _concat_reasons(rules)).otherwise("not_a_json_object"),
        )
        .withColumns(
            {
                "event_ts": col("instant"),
                "payload": expr("if(reasons = '', NULL, payload)"),
            }
        )
        .drop("parsed", "instant")
    )


def with_ingest_outcome(
    valid_records: DataFrame, logged_events: DataFrame
) -> DataFrame:
    """Add the ingest ``outcome`` of each valid record, based on its event id.

    The outcome is 'known' if the id is already logged, 'repeat' if an earlier record has it, otherwise 'inserted'.
    """
    logged_events = prefilter_by_keys(logged_events, valid_records, "event_id")
    # Aggregate to one row per id first, so duplicates on either side cannot fan out the join.
    id_occurrences = valid_records.select("event_id", "record_id").unionByName(
        logged_events.select("event_id", lit(True).alias("is_logged")),
        allowMissingColumns=True,
    )
    id_summary = id_occurrences.groupBy("event_id").agg(
        F.min("record_id").alias("first_record"),
        bool_or("is_logged").alias("is_logged"),
    )
    outcome = "CASE WHEN is_logged THEN 'known' WHEN record_id > first_record THEN 'repeat' ELSE 'inserted' END"
    joined = skew_join(
        valid_records, id_summary.filter("first_record IS NOT NULL"), "event_id"
    )
    return joined.withColumn("outcome", expr(outcome)).drop("first_record", "is_logged")


def event_digest() -> Column:
    """Hash the event to distinguish a user's events in the same microsecond. Nulls are flagged as xxhash64 skips them."""
    return expr(
        f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in EVENT_SCHEMA.names)})"
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ``first_landed_at`` and summing ``deliveries`` (null counts as 1)."""
    return events.groupBy(*EVENT_SCHEMA.names).agg(
        F.min("first_landed_at").alias("first_landed_at"),
        expr("sum(coalesce(deliveries, 1)) AS deliveries"),
    )


def sample_listeners(
    events: DataFrame, fraction: float = HISTORY_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all events for a sample of users. Inclusion depends only on the seed and the user id."""
    return events.filter(
        col("user_id").isNotNull()
        & DeterministicRandom(seed, "user_id").chance("history", fraction)
    )


def fact_rejection_reasons() -> Column:
    """Return an event's comma-separated fact table constraint violations, or an empty string if there are none."""
    length_rules = {
        f"long_{name}": length(name) > width
        for name, width in EVENT_FACT_WIDTHS.items()
    }
    return _concat_reasons(
        {"missing_event_ts": col("event_ts").isNull(), **length_rules}
    )


def build_event_facts(
    events: DataFrame, dim_users: DataFrame, dim_tracks: DataFrame
) -> DataFrame:
    """Build exactly one fact row per event, using each track's lowest surrogate key. Unmatched ids get null keys."""
    first_listings = dim_tracks.groupBy("track_id").agg(
        F.min("track_dim_id").alias("track_dim_id")
    )
    keyed_events = skew_join(
        with_user_key(events, dim_users), first_listings, "track_id", "left"
    )
    return keyed_events.withColumn("event_date", date_key(utc_date("event_ts")))
