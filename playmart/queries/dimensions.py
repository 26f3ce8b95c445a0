"""Queries that build and load the star schema dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.catalog import aggregate_listings, split_names
from playmart.operators.dimensions import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    assign_user_keys,
    build_track_dimension,
    track_pool,
    build_user_dimension,
    with_track_pool,
)
from playmart.operators.skew import skew_join
from playmart.plans.dimensions import (
    DIM_ARTISTS,
    TRACK_ARTISTS,
    build_warehouse,
    describe_tables,
    load_artists,
    load_tracks,
    load_users,
    refresh_tracks,
)
from playmart.queries.sql_terms import (
    CREDITS_CTE,
    TRACK_RECORDS_CTE,
    TRACKS_CTE,
    USER_KEYS_CTE,
    json_string_sql,
)
from playmart.queries.trial import configure_json_parsing, create_scratch_warehouse
from playmart.schemas import (
    DIM_DATES,
    DIM_TRACKS,
    DIM_USERS,
    FCT_TRACKPLAYS,
    STAR_SCHEMA,
)
from playmart.sources.inputs import read_catalog, read_input
from playmart.sources.warehouse import Warehouse

SCAN_TRACK_CATALOG_SQL = "SELECT * FROM track_catalog"


def scan_track_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog export, using its first column as the row index."""
    return read_catalog(spark, data_dir)


SPLIT_ARTISTS_SQL = "SELECT row_index, track_id, string_split(artists, ';') AS artists FROM track_catalog"


def split_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing's delimited artist string into an array."""
    return read_catalog(spark, data_dir).select(
        "row_index", "track_id", split_names("artists").alias("artists")
    )


DIM_TRACKS_SQL = """
SELECT row_index + 1 AS track_dim_id, track_id, track_name, string_split(artists, ';') AS artists, album_name,
       track_genre, try_cast(duration_ms AS INT) AS duration_ms
FROM track_catalog"""


def dim_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the track dimension without writing it."""
    return build_track_dimension(read_catalog(spark, data_dir))


LOAD_DIM_TRACKS_SQL = DIM_TRACKS_SQL


def load_dim_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog into the track dimension and read it back."""
    warehouse = create_scratch_warehouse(spark)
    load_tracks(warehouse, read_catalog(spark, data_dir))
    return warehouse.read(DIM_TRACKS)


SCAN_DIMENSION_SQL = "SELECT row_index + 1 AS track_dim_id, track_id FROM track_catalog"


def scan_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the track dimension and select only the surrogate and natural keys needed by a fact load."""
    return load_dim_tracks(spark, data_dir).select("track_dim_id", "track_id")


USER_SURROGATE_KEYS_SQL = (
    f"WITH {USER_KEYS_CTE} SELECT user_id, name, user_dim_id FROM user_keys"
)


def user_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to users, ordered by name."""
    return assign_user_keys(
        read_input(spark, data_dir, "user_profiles").select("user_id", "name")
    )


def sample_track_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the catalog into a single array of tracks shared by all synthetic users."""
    return track_pool(dim_tracks(spark, data_dir))


def attach_track_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the shared track pool to every user."""
    users = read_input(spark, data_dir, "user_profiles").select("user_id")
    return with_track_pool(users, sample_track_pool(spark, data_dir))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension without writing it."""
    return build_user_dimension(
        read_input(spark, data_dir, "user_profiles"), sample_track_pool(spark, data_dir)
    )


def load_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profiles into the user dimension and read it back."""
    warehouse = create_scratch_warehouse(spark)
    load_users(
        warehouse,
        read_input(spark, data_dir, "user_profiles"),
        sample_track_pool(spark, data_dir),
    )
    return warehouse.read(DIM_USERS)


OVERWRITE_DIMENSION_SQL = DIM_TRACKS_SQL


def overwrite_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the track dimension in a populated warehouse and read it back."""
    warehouse = _create_populated_warehouse(spark, data_dir)
    load_tracks(warehouse, read_catalog(spark, data_dir))
    return warehouse.read(DIM_TRACKS)


def _create_populated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    build_warehouse(
        warehouse,
        read_catalog(spark, data_dir),
        read_input(spark, data_dir, "user_profiles"),
    )
    return warehouse


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the star schema, and return each column's data type and non-null count."""
    return describe_tables(_create_populated_warehouse(spark, data_dir), STAR_SCHEMA)


INITIAL_LOAD_SQL = f"""
WITH {USER_KEYS_CTE}
SELECT 'dim_tracks' AS table_name, row_index + 1 AS dim_id, track_id AS natural_key, track_name AS label
FROM track_catalog
UNION ALL SELECT 'dim_users', user_dim_id, user_id, mail FROM user_keys
UNION ALL SELECT 'dim_dates', strftime(day, '%Y%m%d')::BIGINT, strftime(day, '%Y-%m-%d'), NULL
          FROM generate_series(DATE '{CALENDAR_START_DATE}', DATE '{CALENDAR_END_DATE}', INTERVAL 1 DAY) days(day)"""


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star schema, load its dimensions, and return each row's surrogate key, natural key and label."""
    warehouse = _create_populated_warehouse(spark, data_dir)
    projections = (
        (DIM_TRACKS, "track_dim_id", "track_id", "track_name"),
        (DIM_USERS, "user_dim_id", "user_id", "email"),
        (DIM_DATES, "date_dim_id", "string(full_date)", "NULL"),
        (FCT_TRACKPLAYS, "track_dim_id", "NULL", "NULL"),
    )
    table_dfs = (
        warehouse.read(table).selectExpr(repr(table.name), *columns)
        for table, *columns in projections
    )
    return reduce(DataFrame.union, table_dfs).toDF(
        "table_name", "dim_id", "natural_key", "label"
    )


REFRESH_DIM_TRACKS_SQL = f"""
WITH {TRACK_RECORDS_CTE}, known AS ({DIM_TRACKS_SQL}), fresh AS (
    SELECT track_id, track_name, album_name, try_cast(duration_ms AS INT) AS duration_ms,
           CASE WHEN json_type(item, '$.artists') = 'ARRAY' THEN list_filter(
               [{json_string_sql("artist", "$.name")} FOR artist IN json_extract(item, '$.artists[*]')],
               lambda name: name IS NOT NULL) END AS artists
    FROM records
), merged AS (
    SELECT track_dim_id, track_id, coalesce(fresh.track_name, known.track_name) AS track_name,
           coalesce(fresh.artists, known.artists) AS artists,
           coalesce(fresh.album_name, known.album_name) AS album_name, track_genre,
           coalesce(fresh.duration_ms, known.duration_ms) AS duration_ms
    FROM known LEFT JOIN fresh USING (track_id))
SELECT *, 'unchanged' AS action FROM (FROM merged INTERSECT FROM known)
UNION ALL SELECT *, 'updated' FROM (FROM merged EXCEPT FROM known)
UNION ALL SELECT (SELECT coalesce(max(track_dim_id), 0) FROM known) + row_number() OVER (ORDER BY track_id),
                 track_id, track_name, artists, album_name, NULL, duration_ms, 'inserted'
          FROM fresh ANTI JOIN known USING (track_id)"""


def refresh_dim_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog, upsert the API track records into the dimension, and return each row with its merge action."""
    warehouse = create_scratch_warehouse(spark)
    load_tracks(warehouse, read_catalog(spark, data_dir))
    return refresh_tracks(
        warehouse, read_input(configure_json_parsing(spark), data_dir, "api_responses")
    )


CANONICAL_TRACKS_SQL = f"""
WITH {TRACKS_CTE}, listed AS (
    SELECT track_id, count(*) AS listings, string_agg(DISTINCT track_genre, ';' ORDER BY track_genre) AS genres,
           count(DISTINCT (track_name, artists, album_name, duration_ms)) > 1 AS conflicting
    FROM track_catalog GROUP BY ALL)
SELECT track_id, row_index + 1 AS track_dim_id, track_name, album_name, duration_ms, listings, genres, conflicting
FROM tracks JOIN listed USING (track_id)"""


def canonical_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog by track, reporting the duplicate listings that cause fact rows to fan out."""
    return aggregate_listings(read_catalog(spark, data_dir))


LOAD_ARTIST_BRIDGE_SQL = f"""
WITH {CREDITS_CTE}
SELECT track_id, artist, dense_rank() OVER (ORDER BY artist) AS artist_dim_id,
       row_number() OVER (PARTITION BY track_id ORDER BY place)::INT AS credit_position,
       count(*) OVER (PARTITION BY artist) AS artist_tracks
FROM credits"""


def load_artist_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the artist dimension and the track-artist bridge table, and return them joined."""
    warehouse = create_scratch_warehouse(spark)
    load_artists(warehouse, read_catalog(spark, data_dir))
    return skew_join(
        warehouse.read(TRACK_ARTISTS), warehouse.read(DIM_ARTISTS), "artist_dim_id"
    ).select("track_id", "artist", "artist_dim_id", "credit_position", "artist_tracks")
