from __future__ import annotations

from datetime import date, timedelta

import pytest

from playmart.operators.dimensions import (
    build_date_dimension,
    build_track_dimension,
    track_pool,
)
from playmart.queries import dimensions as queries
from playmart.queries.sql_terms import PROFILE_FIELDS, USER_KEYS_CTE
from playmart.sources.inputs import read_catalog
from tests.awkward import make_edge_case_tables
from tests.support import assert_matches_sql, make_input_df, collect_tuples


def test_date_dimension_matches_python_calendar(spark):
    days = [date(2018, 1, 1) + timedelta(days=offset) for offset in range(3653)]
    assert collect_tuples(build_date_dimension(spark)) == [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            day.month,
            day.day,
            day.isocalendar().week,
            day.isoweekday() % 7 + 1,
        )
        for day in days
    ]


def test_date_dimension_rejects_reversed_range(spark):
    with pytest.raises(ValueError):
        build_date_dimension(spark, date(2024, 1, 2), date(2024, 1, 1))


def test_first_catalog_column_is_row_index_regardless_of_name(spark, tmp_path):
    artists = {0: "A;B", 5: "", 6: "A; B;", 9: None}
    catalog_df = make_input_df(
        spark,
        "track_catalog",
        [{"row_index": index, "artists": text} for index, text in artists.items()],
    )
    catalog_df.withColumnRenamed("row_index", "Unnamed: 0").write.parquet(
        str(tmp_path / "track_catalog.parquet")
    )
    actual_df = build_track_dimension(read_catalog(spark, str(tmp_path))).select(
        "track_dim_id", "artists"
    )
    assert dict(collect_tuples(actual_df)) == {
        1: ("A", "B"),
        6: ("",),
        7: ("A", " B", ""),
        10: None,
    }


@pytest.fixture
def many_tracks(spark):
    return spark.range(400_000).selectExpr(
        "id AS track_dim_id", "string(id) AS track_id"
    )


def test_track_pool_sampling_is_deterministic(many_tracks):
    pool = track_pool(many_tracks).first().track_ids
    assert 130 <= len(set(pool)) == len(pool) <= 270
    assert track_pool(many_tracks.repartition(5)).first().track_ids == pool
    assert track_pool(many_tracks, seed=1).first().track_ids != pool


def test_track_pool_size_is_not_capped(spark):
    tracks_df = spark.range(1_000_001).selectExpr(
        "id AS track_dim_id", "string(id) AS track_id"
    )
    assert (
        track_pool(tracks_df, fraction=1).selectExpr("size(track_ids)").first()[0]
        == 1_000_001
    )


@pytest.mark.parametrize("query", [queries.dim_users, queries.load_dim_users])
def test_user_profiles_are_preserved_when_track_pool_is_empty(
    spark, awkward_dir, query
):
    users_df = query(spark, awkward_dir)
    sql = f"WITH {USER_KEYS_CTE} SELECT user_dim_id, user_id, {PROFILE_FIELDS} FROM user_keys"
    assert_matches_sql(users_df.drop("track_ids"), sql, awkward_dir)
    assert set(collect_tuples(users_df.select("track_ids"))) == {((),)}


@pytest.mark.parametrize("query", [queries.attach_track_pool, queries.load_dim_users])
def test_all_users_get_the_same_pool(spark, large_sample_dir, query):
    ((pool,),) = collect_tuples(queries.sample_track_pool(spark, large_sample_dir))
    assert pool and set(
        collect_tuples(query(spark, large_sample_dir).select("track_ids"))
    ) == {(pool,)}


def test_star_schema_metadata_matches_stored_tables(spark, awkward_dir):
    rows = queries.create_star_schema(spark, awkward_dir).collect()
    column_metadata = {(row.table_name, row.column_name): row for row in rows}
    profiles = make_edge_case_tables()["user_profiles"]
    non_null_email_count = sum(profile["mail"] is not None for profile in profiles)
    assert len(column_metadata) == 7 + 9 + 7 + 4
    assert column_metadata["dim_users", "email"][1:] == (
        7,
        "email",
        "string",
        False,
        len(profiles),
        non_null_email_count,
    )
    assert column_metadata["dim_dates", "year"][3:] == ("smallint", False, 3653, 3653)
    assert column_metadata["fct_trackplays", "play_start_date_dim_id"][3:] == (
        "int",
        True,
        0,
        0,
    )
