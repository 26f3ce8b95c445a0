"""Schemas of the landed inputs and of the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
SMALLINT = ShortType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampType()
TINYINT = ByteType()


def columns(*parts: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by one nullable column per keyword argument."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.select(*schema.names).to(schema)


@dataclass(frozen=True)
class Table:
    """A warehouse table. The partition column, if there is one, comes last in the schema."""

    name: str
    schema: StructType
    partition: str | None = None


SOUND_FEATURES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "valence",
)

EVENT_SCHEMA = columns(
    event_id=STRING,
    event_ts=TIMESTAMP,
    event_name=STRING,
    ipv4=STRING,
    user_id=STRING,
    user_agent=STRING,
    track_id=STRING,
)
LANDED_EVENT_SCHEMA = columns(EVENT_SCHEMA, landed_at=TIMESTAMP)

LANDED_PROFILE_SCHEMA = columns(
    username=STRING,
    name=STRING,
    sex=STRING,
    address=STRING,
    mail=STRING,
    birthdate=DATE,
)
PROFILE_SCHEMA = columns(
    username=STRING,
    name=STRING,
    sex=STRING,
    address=STRING,
    email=STRING,
    birth_date=DATE,
)
PROFILE_RENAMES = {"mail": "email", "birthdate": "birth_date"}

INPUT_SCHEMAS = {
    "user_events": LANDED_EVENT_SCHEMA,
    "event_records": columns(record_id=BIGINT, received_at=TIMESTAMP, payload=STRING),
    "user_profiles": columns(columns(user_id=STRING), LANDED_PROFILE_SCHEMA),
    "profile_updates": columns(
        columns(
            update_id=BIGINT, user_id=STRING, changed_at=TIMESTAMP, change_type=STRING
        ),
        LANDED_PROFILE_SCHEMA,
    ),
    "user_pools": columns(user_id=STRING, track_ids=STRING_ARRAY),
    "synth_windows": columns(
        window_id=BIGINT,
        user_id=STRING,
        start_dt=STRING,
        end_dt=STRING,
        max_events=INT,
        min_tracks=INT,
        max_tracks=INT,
        track_ids=STRING_ARRAY,
    ),
    "api_requests": columns(
        request_id=BIGINT,
        endpoint=STRING,
        requested_at=TIMESTAMP,
        search_text=STRING,
        item_types=STRING_ARRAY,
        follow_next=BOOLEAN,
        max_pages=INT,
        track_ids=STRING_ARRAY,
    ),
    "api_responses": columns(
        response_id=BIGINT,
        request_id=BIGINT,
        endpoint=STRING,
        page_no=INT,
        fetched_at=TIMESTAMP,
        url=STRING,
        status=INT,
        content_type=STRING,
        body=STRING,
    ),
    "stored_users": columns(row_no=BIGINT, user_dim_id=BIGINT, user_id=STRING),
    "stored_tracks": columns(
        row_no=BIGINT, track_dim_id=BIGINT, track_id=STRING, track_genre=STRING
    ),
    "stored_trackplays": columns(
        row_no=BIGINT,
        user_dim_id=BIGINT,
        track_dim_id=BIGINT,
        play_duration_ms=INT,
        play_start_date_dim_id=INT,
    ),
}

DIM_TRACKS = Table(
    "dim_tracks",
    columns(
        track_dim_id=BIGINT,
        track_id=STRING,
        track_name=STRING,
        artists=STRING_ARRAY,
        album_name=STRING,
        track_genre=STRING,
        duration_ms=INT,
    ),
)
DIM_USERS = Table(
    "dim_users",
    columns(
        columns(user_dim_id=BIGINT, user_id=STRING),
        PROFILE_SCHEMA,
        track_ids=STRING_ARRAY,
    ),
)
DIM_DATES = Table(
    "dim_dates",
    columns(
        date_dim_id=INT,
        full_date=DATE,
        year=SMALLINT,
        month=TINYINT,
        day=TINYINT,
        week_of_year=TINYINT,
        day_of_week=TINYINT,
    ),
)

_KEYED_PLAY_SCHEMA = columns(
    user_dim_id=BIGINT, track_dim_id=BIGINT, play_duration_ms=INT
)
FCT_TRACKPLAYS = Table(
    "fct_trackplays",
    columns(_KEYED_PLAY_SCHEMA, play_start_date_dim_id=INT),
    partition="play_start_date_dim_id",
)
# Facts without a start date have no natural partition key, so they are partitioned by the load's run date.
FCT_UNDATED_TRACKPLAYS = Table(
    "fct_trackplays_undated",
    columns(_KEYED_PLAY_SCHEMA, run_date=DATE),
    partition="run_date",
)

STAR_SCHEMA = (DIM_TRACKS, DIM_USERS, DIM_DATES, FCT_TRACKPLAYS)
