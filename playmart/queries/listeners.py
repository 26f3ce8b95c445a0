"""Per-listener analytics queries: yearly summaries, rankings and listening habits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.publish import publish_year_in_review
from playmart.queries.sql_terms import CREDITS_CTE, LISTENS_CTE, STARTS_CTE, TRACKS_CTE
from playmart.queries.trial import create_scratch_warehouse, read_listens
from playmart.reports import listeners
from playmart.schemas import SOUND_FEATURES
from playmart.sources.inputs import read_catalog, read_events


def _facet_summary_sql(
    value: str, source: str, count_alias: str, top_alias: str
) -> str:
    return f"""(
    SELECT user_id, year, count(*) AS {count_alias}, first(value ORDER BY ms DESC, value) AS {top_alias}
    FROM (SELECT user_id, year, {value} AS value, sum(ms) AS ms FROM {source} WHERE value IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)"""


YEAR_IN_REVIEW_SQL = f"""
WITH {LISTENS_CTE}, {CREDITS_CTE}
SELECT user_id, year, listens, minutes, tracks, coalesce(artists, 0) AS artists, coalesce(genres, 0) AS genres,
       active_days, top_track_id, top_artist, top_genre, top_day
FROM (SELECT user_id, year, count(*) AS listens, (sum(ms) // 60000)::BIGINT AS minutes FROM listens GROUP BY ALL)
JOIN {_facet_summary_sql("track_id", "listens", "tracks", "top_track_id")} USING (user_id, year)
JOIN {_facet_summary_sql("day", "listens", "active_days", "top_day")} USING (user_id, year)
LEFT JOIN {_facet_summary_sql("artist", "listens NATURAL JOIN credits", "artists", "top_artist")} USING (user_id, year)
LEFT JOIN {_facet_summary_sql("track_genre", "listens NATURAL JOIN tracks", "genres", "top_genre")} USING (user_id, year)"""


def year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back each listener's yearly summary of listening time, distinct counts and top items."""
    return publish_year_in_review(
        create_scratch_warehouse(spark),
        read_listens(spark, data_dir),
        read_catalog(spark, data_dir),
    )


USER_TOP_TRACKS_SQL = f"""
WITH {LISTENS_CTE}, {TRACKS_CTE}
SELECT user_id, year,
       row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, sum(ms) DESC, track_id)::INT AS position,
       track_id, track_name, album_name, count(*) AS listens, sum(ms)::BIGINT AS listen_ms
FROM listens LEFT JOIN tracks USING (track_id)
GROUP BY user_id, year, track_id, track_name, album_name QUALIFY position <= 5"""


def user_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played tracks per listener and year."""
    return listeners.rank_top_tracks(
        read_listens(spark, data_dir), read_catalog(spark, data_dir)
    )


USER_TOP_ARTISTS_SQL = f"""
WITH {LISTENS_CTE}, {CREDITS_CTE}
SELECT user_id, year, row_number() OVER (PARTITION BY user_id, year ORDER BY sum(ms) DESC, artist)::INT AS position,
       artist, sum(plays)::BIGINT AS listens, sum(ms)::BIGINT AS listen_ms,
       first(track_id ORDER BY ms DESC, track_id) AS top_track_id
FROM (SELECT user_id, year, artist, track_id, count(*) AS plays, sum(ms) AS ms
      FROM listens JOIN credits USING (track_id) GROUP BY ALL)
GROUP BY user_id, year, artist QUALIFY position <= 5"""


def user_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five artists by listening time per listener and year, each with its top track."""
    return listeners.rank_top_artists(
        read_listens(spark, data_dir), read_catalog(spark, data_dir)
    )


USER_GENRE_MIX_SQL = f"""
WITH {LISTENS_CTE}, genres AS (
    SELECT track_id, track_genre AS genre, count(*) OVER (PARTITION BY track_id) AS parts
    FROM track_catalog WHERE track_genre IS NOT NULL GROUP BY track_id, track_genre)
SELECT user_id, year, genre, sum(ms / parts) AS listen_ms,
       listen_ms / sum(listen_ms) OVER (PARTITION BY user_id, year) AS share
FROM listens JOIN genres USING (track_id) GROUP BY user_id, year, genre"""


def user_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each listener's yearly listening time by genre without double-counting multi-genre tracks."""
    return listeners.compute_genre_mix(
        read_listens(spark, data_dir), read_catalog(spark, data_dir)
    )


LISTENER_PERCENTILES_SQL = f"""
WITH {LISTENS_CTE}
SELECT user_id, year, sum(ms)::BIGINT AS listen_ms,
       rank() OVER (PARTITION BY year ORDER BY listen_ms DESC) AS listener_rank,
       count(*) OVER (PARTITION BY year) AS listeners, ceil(100 * listener_rank / listeners)::INT AS top_percent
FROM listens GROUP BY user_id, year"""


def listener_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's exact rank and top percentile by yearly listening time."""
    return listeners.rank_listeners(read_listens(spark, data_dir))


LISTENING_STREAKS_SQL = f"""
WITH {STARTS_CTE}, days AS (SELECT DISTINCT user_id, day FROM starts), runs AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS length
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY day) AS run
          FROM (SELECT *, day - 1 IS DISTINCT FROM lag(day) OVER (PARTITION BY user_id ORDER BY day) AS opens
                FROM days))
    GROUP BY user_id, run)
SELECT user_id, sum(length)::INT AS active_days, count(*)::INT AS streaks, max(length) AS longest_days,
       first(first_day ORDER BY length DESC, first_day) AS longest_from,
       first(last_day ORDER BY length DESC, first_day) AS longest_to
FROM runs GROUP BY user_id"""


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's longest streak of consecutive active days."""
    return listeners.compute_streaks(read_events(spark, data_dir))


MONTHLY_DISCOVERIES_SQL = f"""
WITH {LISTENS_CTE}, {CREDITS_CTE}, heard AS (
    SELECT user_id, date_trunc('month', day)::DATE AS month, artist, sum(ms)::BIGINT AS ms,
           row_number() OVER (PARTITION BY user_id, artist ORDER BY month) = 1 AS is_new
    FROM listens JOIN credits USING (track_id) GROUP BY user_id, month, artist)
SELECT user_id, month, count(*) AS artists, count(*) FILTER (is_new) AS new_artists,
       first(artist ORDER BY ms DESC, artist) FILTER (is_new) AS top_new_artist, max(ms) FILTER (is_new) AS top_new_ms
FROM heard GROUP BY user_id, month"""


def monthly_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly discovered artists per listener and month, and return the top one by listening time."""
    return listeners.compute_artist_discoveries(
        read_listens(spark, data_dir), read_catalog(spark, data_dir)
    )


_MEAN_SOUND = ", ".join(
    f"sum({feature} * ms) / sum(ms) AS {feature}" for feature in SOUND_FEATURES
)

USER_SOUND_PROFILE_SQL = f"""
WITH {LISTENS_CTE}, {TRACKS_CTE}, heard AS (
    FROM listens JOIN tracks USING (track_id)
    WHERE COLUMNS({list(SOUND_FEATURES)}) BETWEEN 0 AND 1 AND ({" + ".join(SOUND_FEATURES)})::VARCHAR != 'nan'
), own AS (SELECT user_id, year, sum(ms)::BIGINT AS listen_ms, {_MEAN_SOUND} FROM heard GROUP BY user_id, year
), usual AS (SELECT year, {_MEAN_SOUND} FROM heard GROUP BY year)
SELECT * REPLACE (if(distance < 1e-9, 0, distance) AS distance)
FROM (SELECT own.*, sqrt({" + ".join(f"(own.{feature} - usual.{feature}) ** 2" for feature in SOUND_FEATURES)}) AS distance
      FROM own JOIN usual USING (year))"""


def user_sound_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's yearly time-weighted mean audio features and their distance from the overall mean."""
    return listeners.compute_sound_profiles(
        read_listens(spark, data_dir), read_catalog(spark, data_dir)
    )
