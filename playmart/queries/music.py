"""Artist, track and genre analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.dimensions import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    build_date_dimension,
)
from playmart.queries.sql_terms import CREDITS_CTE, LISTENS_CTE, STARTS_CTE, TRACKS_CTE
from playmart.queries.trial import read_listens
from playmart.reports import music
from playmart.sources.inputs import read_catalog, read_events, read_input

ARTIST_YEAR_SUMMARY_SQL = f"""
WITH {LISTENS_CTE}, {CREDITS_CTE}, heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist, year, track_id) AS track_listens,
           count(DISTINCT day) OVER (PARTITION BY artist, year, user_id) AS user_days
    FROM listens JOIN credits USING (track_id))
SELECT artist, year, count(*) AS listens, sum(ms)::BIGINT AS listen_ms, count(DISTINCT user_id) AS listeners,
       count(DISTINCT track_id) AS tracks, count(DISTINCT user_id) FILTER (user_days >= 2) AS returning_listeners,
       first(track_id ORDER BY track_listens DESC, track_id) AS top_track_id
FROM heard GROUP BY artist, year"""


def artist_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's yearly listens, listening time, unique and returning listeners, and top track."""
    return music.compute_artist_summaries(
        read_listens(spark, data_dir), read_catalog(spark, data_dir)
    )


ARTIST_TOP_FANS_SQL = f"""
WITH {LISTENS_CTE}, {CREDITS_CTE}
SELECT artist, year, user_id, sum(ms)::BIGINT AS listen_ms,
       rank() OVER (PARTITION BY artist, year ORDER BY listen_ms DESC) AS fan_rank,
       count(*) OVER (PARTITION BY artist, year) AS audience
FROM listens JOIN credits USING (track_id) GROUP BY artist, year, user_id
QUALIFY fan_rank <= ceil(audience / 100)"""


def artist_top_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1% of listeners by listening time per artist and year."""
    return music.find_top_fans(
        read_listens(spark, data_dir), read_catalog(spark, data_dir)
    )


WEEKLY_TRACK_CHART_SQL = f"""
WITH {STARTS_CTE}, {TRACKS_CTE}, chart AS (
    SELECT date_trunc('week', day)::DATE AS week_start, track_id, count(DISTINCT user_id) AS listeners,
           count(*) AS starts,
           row_number() OVER (PARTITION BY week_start ORDER BY listeners DESC, count(*) DESC, track_id)::INT AS position
    FROM starts GROUP BY week_start, track_id QUALIFY position <= 50)
SELECT chart.week_start, chart.position, track_id, track_name, chart.listeners, chart.starts,
       min(past.position) FILTER (past.week_start = chart.week_start - 7) AS previous_position,
       count(*)::INT AS weeks_on_chart, min(past.position) AS peak_position
FROM chart JOIN chart past USING (track_id) LEFT JOIN tracks USING (track_id)
WHERE past.week_start <= chart.week_start GROUP BY 1, 2, 3, 4, 5, 6"""


def weekly_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 50 tracks with last week's position, peak position and weeks on the chart."""
    return music.build_weekly_chart(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


GENRE_CALENDAR_ROLLUP_SQL = f"""
WITH {LISTENS_CTE}, {TRACKS_CTE}
SELECT CASE grouping(year, month, genre) WHEN 0 THEN 'genre' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
            ELSE 'total' END AS level,
       year, month, genre, count(*) AS listens, sum(ms)::BIGINT AS listen_ms,
       count(DISTINCT user_id) AS listeners, count(DISTINCT track_id) AS tracks
FROM (SELECT *, month(day)::INT AS month, track_genre AS genre FROM listens JOIN tracks USING (track_id)
      WHERE day BETWEEN '{CALENDAR_START_DATE}' AND '{CALENDAR_END_DATE}')
GROUP BY ROLLUP (year, month, genre) HAVING count(*) > 0"""


def genre_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up listens by year, month and genre, with subtotals and exact distinct listener counts."""
    return music.compute_genre_rollup(
        read_listens(spark, data_dir),
        read_catalog(spark, data_dir),
        build_date_dimension(spark),
    )


AUDIENCE_DEMOGRAPHICS_SQL = f"""
WITH {LISTENS_CTE}, {TRACKS_CTE}, heard AS (
    SELECT *, year(day) - year(birthdate) - (strftime(day, '%m%d') < strftime(birthdate, '%m%d'))::INT AS age
    FROM listens JOIN tracks USING (track_id) LEFT JOIN user_profiles USING (user_id) WHERE track_genre IS NOT NULL)
SELECT track_genre AS genre, sex, if(age >= 0, age // 10 * 10, NULL)::INT AS age_decade,
       count(DISTINCT user_id) AS listeners, sum(ms)::BIGINT AS listen_ms,
       listen_ms / sum(listen_ms) OVER (PARTITION BY track_genre) AS share
FROM heard GROUP BY track_genre, sex, age_decade"""


def audience_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each genre's audience by sex and age bucket at the time of listening."""
    profiles = read_input(spark, data_dir, "user_profiles")
    return music.compute_genre_demographics(
        read_listens(spark, data_dir), read_catalog(spark, data_dir), profiles
    )


TRACK_COMPLETION_SQL = f"""
WITH {LISTENS_CTE}, {TRACKS_CTE}
SELECT track_id, duration_ms, count(*) AS listens, count(*) FILTER (ms < 30000) AS skips,
       if(duration_ms > 0, count(*) FILTER (10 * ms >= 9 * duration_ms::HUGEINT), NULL) AS completions,
       if(duration_ms > 0, avg(least(ms / greatest(duration_ms, 1), 1)), NULL) AS mean_completion
FROM listens JOIN tracks USING (track_id) GROUP BY track_id, duration_ms"""


def track_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skip and completion metrics for each track."""
    return music.compute_completion_rates(
        read_listens(spark, data_dir), read_catalog(spark, data_dir)
    )
