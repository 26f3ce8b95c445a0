"""Generate synthetic users and listening events for testing the warehouse at any scale.

Every value is a function of the seed and the row's key, so rows are generated independently on the
executors, and the same seed produces the same rows regardless of partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    date_sub,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    least,
    lit,
    lower,
    nullif,
    sequence,
    transform,
    when,
)

from playmart.functions.dice import DEFAULT_SEED, DeterministicRandom
from playmart.functions.times import (
    SECOND_MS,
    date_literal,
    micros_between,
    parse_iso_time,
)
from playmart.operators.skew import explode_range
from playmart.schemas import EVENT_SCHEMA

# Event generation parameters. Ranges are inclusive.
ID_DIGITS = 22
EVENT_ID_DIGITS = 64
ACTIVE_FRACTION = 0.1
DAILY_EVENT_LIMIT = 100
TRACKLIST_SIZE_RANGE = (5, 30)
MAX_FIRST_PLAY_OFFSET_MS = 600 * SECOND_MS
SHORTEST_PLAY_MS = 10 * SECOND_MS
LONGEST_PLAY_MS = 750 * SECOND_MS
SHORTEST_PAUSE_MS = 60 * SECOND_MS
LONGEST_PAUSE_MS = 1200 * SECOND_MS

DEFAULT_USERS = 10_000
BIRTHDATE_CUTOFF = date(2025, 1, 1)
MAX_AGE_DAYS = 116 * 365

# Word lists for generating profiles and devices. The email domains are reserved for examples.
GIVEN_NAMES = "Ari Bo Cato Dara Eli Fen Gale Hao Ira Jun Kit Lior Mika Noor Ode Pax Quin Remy Sol Tam".split()
SURNAME_PREFIXES = "Alder Birch Cress Dun Elm Fair Gold Hart Iron Kings Lark Mere North Oak Pen Rush".split()
SURNAME_SUFFIXES = "berg brook by cott dale field ford gate ham ley more ridge stead ton well wood".split()
STREET_SUFFIXES = "Avenue Close Court Lane Road Row Street Way".split()
MAIL_DOMAINS = "example.com example.net example.org".split()
DEVICES = (
    "Linux; Android 14",
    "iPhone; CPU iPhone OS 17_4",
    "iPad; CPU OS 17_4",
    "Windows NT 10.0; Win64; x64",
    "Macintosh; Intel Mac OS X 14_4",
    "X11; Linux x86_64",
)


def generate_entity_ids(
    spark: SparkSession, entity_type: str, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` random user or track ids, as ``entity_no`` (zero-based) and ``entity_id``."""
    if count < 0:
        raise ValueError(f"can't make {count} ids")
    entities = spark.range(count).toDF("entity_no")
    return entities.withColumn(
        "entity_id", DeterministicRandom(seed, "entity_no").hex(entity_type, ID_DIGITS)
    )


def generate_profiles(
    spark: SparkSession, count: int = DEFAULT_USERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` profiles matching the ``user_profiles`` input schema."""
    rng = DeterministicRandom(seed, "entity_no")

    def generate_compound_name(label: str) -> Column:
        return concat(
            rng.pick(f"{label} stem", SURNAME_PREFIXES),
            rng.pick(f"{label} end", SURNAME_SUFFIXES),
        )

    named_users = generate_entity_ids(spark, "user", count, seed).withColumns(
        {
            "given": rng.pick("given name", GIVEN_NAMES),
            "family": generate_compound_name("family"),
        }
    )
    address = format_string(
        "%d %s %s\n%s %05d",
        rng.between("house", 1, 9999),
        rng.pick("street", SURNAME_PREFIXES),
        rng.pick("street kind", STREET_SUFFIXES),
        generate_compound_name("town"),
        rng.between("postcode", 1, 99_999),
    )
    email_local_part = lower(concat_ws(".", "given", "family", "entity_no"))
    return named_users.select(
        col("entity_id").alias("user_id"),
        lower(concat_ws("", "given", "family", rng.between("suffix", 1, 99))).alias(
            "username"
        ),
        concat_ws(" ", "given", "family").alias("name"),
        rng.pick("sex", ("F", "M")).alias("sex"),
        address.alias("address"),
        concat_ws("@", email_local_part, rng.pick("domain", MAIL_DOMAINS)).alias(
            "mail"
        ),
        date_sub(
            lit(BIRTHDATE_CUTOFF), rng.between("age", 1, MAX_AGE_DAYS).cast("int")
        ).alias("birthdate"),
    )


def with_time_bounds(windows: DataFrame) -> DataFrame:
    """Add ``start_ts``, ``end_ts`` and a ``status``: 'bad_start', 'bad_end', 'reversed' or 'ok'."""
    status = """
        CASE WHEN start_ts IS NULL THEN 'bad_start'
             WHEN end_ts IS NULL THEN 'bad_end'
             WHEN start_ts > end_ts THEN 'reversed'
             ELSE 'ok' END"""
    bounds = {
        "start_ts": parse_iso_time("start_dt"),
        "end_ts": parse_iso_time("end_dt"),
    }
    return windows.withColumns(bounds).withColumn("status", expr(status))


def _with_distinct_pool(specs: DataFrame) -> DataFrame:
    """Add each row's sorted, distinct track ids as ``pool``. The shared pool is pre-sorted, so it takes one pass."""
    return specs.withColumn(
        "pool",
        expr("sort_array(array_distinct(array_compact(coalesce(track_ids, array()))))"),
    )


def _tracklist_or_random_ids(
    rng: DeterministicRandom, size: Column, sampled_tracks: Column
) -> Column:
    """Return ``sampled_tracks``, or ``size`` random ids if the row's pool is empty."""
    placeholders = array_repeat(lit(0), size.cast("int"))
    random_ids = transform(
        placeholders, lambda _, index: rng.at(index).hex("track", ID_DIGITS)
    )
    return when(F.size("pool") == 0, random_ids).otherwise(sampled_tracks)


def sample_tracklists(windows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample ``min_tracks`` to ``max_tracks`` distinct tracks per window, or report the failure in ``status``."""
    rng = DeterministicRandom(seed, "window_id")
    status = """
        CASE WHEN (min_tracks BETWEEN 0 AND max_tracks) IS NOT TRUE THEN 'bad_bounds'
             WHEN pool_size > 0 AND pool_size < min_tracks THEN 'pool_too_small'
             ELSE 'ok' END"""
    size = rng.between(
        "size", col("min_tracks"), expr("least(max_tracks, nullif(pool_size, 0))")
    )
    sampled_tracks = F.slice(rng.shuffle("pool", col("pool")), 1, size.cast("int"))
    return (
        _with_distinct_pool(windows)
        .withColumn("pool_size", F.size("pool"))
        .withColumn("status", expr(status))
        .withColumn(
            "tracklist",
            when(
                col("status") == "ok",
                _tracklist_or_random_ids(rng, size, sampled_tracks),
            ),
        )
        .select("window_id", "status", "pool_size", "tracklist")
    )


def expand_specs_to_events(specs: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Expand each generation spec into alternating play and stop events, numbered by ``event_no``.

    A spec has unique ``keys``, a ``user_id``, ``start_ts``, ``end_ts``, ``max_events`` (null for no limit)
    and ``track_ids``. Its n-th play starts at n times the spec's play interval plus random jitter, and the
    stop time keeps both the play and the following pause within their duration limits. No timestamp depends on
    the previous one, so no running sum is needed and even one very long spec is distributed across many tasks.
    """
    rng = DeterministicRandom(seed, *keys)
    play_interval_ms = rng.between(
        "tempo",
        SHORTEST_PLAY_MS + SHORTEST_PAUSE_MS + MAX_FIRST_PLAY_OFFSET_MS,
        LONGEST_PLAY_MS + LONGEST_PAUSE_MS - MAX_FIRST_PLAY_OFFSET_MS,
    )
    octets = (rng.between(f"octet {index}", 1, 254) for index in range(3))
    user_agent = format_string(
        "Player/%d.0 (%s)", rng.between("release", 1, 20), rng.pick("device", DEVICES)
    )
    size = rng.between("size", *TRACKLIST_SIZE_RANGE)
    listeners = _with_distinct_pool(specs).withColumns(
        {
            "tempo_ms": play_interval_ms,
            "tracklist": _tracklist_or_random_ids(
                rng, size, rng.spread_sample("pool", col("pool"), size)
            ),
            "ipv4": concat_ws(".", lit(10), *octets),
            "user_agent": user_agent,
        }
    )
    last_play_in_window = floor(
        micros_between("start_ts", "end_ts") / 1000 / col("tempo_ms")
    )
    last_play_no = least(last_play_in_window, expr("max_events div 2 - 1"))
    plays = explode_range(
        listeners.drop("track_ids", "pool"), keys, lit(0), last_play_no, "play_no"
    )

    def get_start_offset_ms(play_no: Column) -> Column:
        return play_no * col("tempo_ms") + rng.at(play_no).between(
            "delay", 0, MAX_FIRST_PLAY_OFFSET_MS - 1
        )

    play_rng = rng.at("play_no")
    play_ms = col("play_ms")
    next_ms = col("next_ms")
    stop_ms = play_rng.between(
        "stop",
        greatest(play_ms + SHORTEST_PLAY_MS, next_ms - LONGEST_PAUSE_MS),
        least(play_ms + LONGEST_PLAY_MS, next_ms - SHORTEST_PAUSE_MS),
    )
    unpivot_events_sql = """
        stack(2, int(2 * play_no + 1), 'play', play_ms, int(2 * play_no + 2), 'stop', stop_ms)
        AS (event_no, event_name, offset_ms)"""
    return (
        plays.withColumns(
            {
                "play_ms": get_start_offset_ms(col("play_no")),
                "next_ms": get_start_offset_ms(col("play_no") + 1),
            }
        )
        .withColumns(
            {"stop_ms": stop_ms, "track_id": play_rng.pick("track", col("tracklist"))}
        )
        .selectExpr("*", unpivot_events_sql)
        .withColumn(
            "event_ts",
            expr("timestamp_micros(unix_micros(start_ts) + 1000 * offset_ms)"),
        )
        .filter("event_ts < end_ts")
        .withColumn("event_id", rng.at("event_no").hex("event", EVENT_ID_DIGITS))
    )


def build_window_events(
    bounded_windows: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate events for windows where ``start_ts < end_ts``. A window without a user gets a random user id."""
    user_id = coalesce(
        nullif("user_id", lit("")),
        DeterministicRandom(seed, "window_id").hex("window user", ID_DIGITS),
    )
    specs = bounded_windows.filter("start_ts < end_ts").withColumn("user_id", user_id)
    return expand_specs_to_events(specs, ["window_id"], seed).select(
        "window_id", "event_no", *EVENT_SCHEMA.names
    )


def sample_daily_active_users(
    users: DataFrame,
    start_date: date,
    end_date: date,
    fraction: float = ACTIVE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per user and active ``day`` from ``start_date`` through ``end_date``, with the user's track pool.

    Each day is sampled independently, and its sample does not depend on the requested range.
    """
    if start_date > end_date:
        raise ValueError(
            f"the range can't start on {start_date}, after its end on {end_date}"
        )
    rng = DeterministicRandom(seed, "user_id")
    days = sequence(date_literal(start_date), date_literal(end_date))
    active_days = F.filter(days, lambda day: rng.at(day).chance("active", fraction))
    return users.select("user_id", "track_ids", explode(active_days).alias("day"))


def build_daily_events(
    active_users: DataFrame,
    max_events: int | None = DAILY_EVENT_LIMIT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate events for each active user on their UTC ``day``."""
    specs = active_users.withColumns(
        {
            "start_ts": expr("timestamp_seconds(unix_date(day) * 86400L)"),
            "end_ts": expr("timestamp_seconds(unix_date(day + 1) * 86400L)"),
            "max_events": lit(max_events).cast("int"),
        }
    )
    return expand_specs_to_events(specs, ["user_id", "day"], seed).select(
        *EVENT_SCHEMA.names
    )
