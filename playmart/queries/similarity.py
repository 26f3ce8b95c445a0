"""Similarity and graph queries over tracks, listeners, artists and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.models.colistening import (
    find_audience_neighbours,
    find_frequent_track_sets,
    find_similar_users,
)
from playmart.models.graphs import (
    find_artist_components,
    find_households,
    compute_track_pagerank,
)
from playmart.models.sound import find_audio_neighbours
from playmart.queries.sql_terms import CREDITS_CTE, STARTS_CTE
from playmart.sources.inputs import read_catalog, read_events, read_input

SIMILAR_TRACKS_SQL = f"""
WITH {STARTS_CTE}, audiences AS (
    SELECT user_id, track_id, count(*) OVER (PARTITION BY track_id) AS size FROM starts GROUP BY user_id, track_id)
SELECT a.track_id,
       row_number() OVER (PARTITION BY a.track_id ORDER BY count(*) ** 2 / b.size DESC, b.track_id)::INT AS position,
       b.track_id AS similar_track_id, count(*) AS shared_listeners, count(*) / sqrt(a.size * b.size) AS similarity
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.track_id != b.track_id
GROUP BY a.track_id, a.size, b.track_id, b.size HAVING count(*) >= 2 QUALIFY position <= 10"""


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's ten nearest neighbours by cosine similarity of their listener sets."""
    return find_audience_neighbours(read_events(spark, data_dir))


FREQUENT_TRACK_SETS_SQL = f"""
WITH {STARTS_CTE}, items AS (
    SELECT user_id, day, track_id, (SELECT count(DISTINCT (user_id, day)) FROM starts) AS total,
           count(*) OVER (PARTITION BY track_id) AS size
    FROM starts GROUP BY user_id, day, track_id)
SELECT a.track_id AS track_a, b.track_id AS track_b, NULL::VARCHAR AS track_c, count(*) AS baskets,
       count(*) * any_value(a.total / a.size / b.size) AS lift
FROM items a JOIN items b USING (user_id, day) WHERE a.track_id < b.track_id GROUP BY 1, 2 HAVING count(*) >= 5
UNION ALL
SELECT a.track_id, b.track_id, c.track_id, count(*), count(*) * any_value(a.total ** 2 / a.size / b.size / c.size)
FROM items a JOIN items b USING (user_id, day) JOIN items c USING (user_id, day)
WHERE a.track_id < b.track_id AND b.track_id < c.track_id GROUP BY 1, 2, 3 HAVING count(*) >= 5"""


def frequent_track_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three tracks in user-day baskets, for use as playlist seeds."""
    return find_frequent_track_sets(read_events(spark, data_dir))


APPROX_SIMILAR_LISTENERS_SQL = f"""
WITH {STARTS_CTE}, libraries AS (
    SELECT user_id, track_id, count(*) OVER (PARTITION BY user_id) AS size FROM starts GROUP BY user_id, track_id
    QUALIFY size >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_tracks,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM libraries a JOIN libraries b ON a.track_id = b.track_id AND a.user_id < b.user_id
GROUP BY a.user_id, a.size, b.user_id, b.size HAVING jaccard >= 0.5"""


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair listeners by Jaccard similarity of their track sets, for taste matching or duplicate account detection."""
    return find_similar_users(read_events(spark, data_dir))


def approx_sound_alikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours by audio features for each track, including unplayed tracks."""
    return find_audio_neighbours(read_catalog(spark, data_dir))


_GROUPS = """reach USING KEY (member) AS (
    SELECT member, member AS group_id FROM members
    UNION ALL
    SELECT links.b, min(reach.group_id) FROM reach JOIN links ON links.a = reach.member
    JOIN recurring.reach known ON known.member = links.b WHERE reach.group_id < known.group_id GROUP BY links.b)"""

ARTIST_COLLABORATION_GROUPS_SQL = f"""
WITH RECURSIVE {CREDITS_CTE}, members AS (SELECT DISTINCT artist AS member FROM credits),
links AS (SELECT DISTINCT x.artist AS a, y.artist AS b FROM credits x JOIN credits y USING (track_id)), {_GROUPS}
SELECT member AS artist, (SELECT count(*) - 1 FROM links WHERE a = member) AS collaborators, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size
FROM reach"""


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of artists linked by shared track credits."""
    return find_artist_components(read_catalog(spark, data_dir))


LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE members AS (SELECT user_id AS member FROM user_profiles), contacts AS (
    SELECT user_id, unnest(['mail', 'address']) AS field,
           translate(trim(unnest([mail, address]), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value
    FROM user_profiles
), links AS (
    SELECT x.user_id AS a, y.user_id AS b FROM contacts x JOIN contacts y USING (field, value) WHERE value != ''
), {_GROUPS}
SELECT member AS user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM reach"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts transitively linked by shared email or postal addresses into households or individuals."""
    return find_households(read_input(spark, data_dir, "user_profiles"))


def track_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's PageRank over the graph of track-to-track transitions."""
    return compute_track_pagerank(read_events(spark, data_dir))
