"""Jobs that load and refresh the dimension tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.functions.dice import DEFAULT_SEED
from playmart.operators.catalog import build_artist_dimension, get_track_credits
from playmart.operators.dimensions import (
    POOL_FRACTION,
    build_date_dimension,
    merge_track_records,
    build_track_dimension,
    track_pool,
    build_user_dimension,
)
from playmart.operators.responses import get_latest_track_records
from playmart.operators.skew import skew_join
from playmart.schemas import (
    BIGINT,
    DIM_DATES,
    DIM_TRACKS,
    DIM_USERS,
    INT,
    STRING,
    Table,
    columns,
)
from playmart.session import run_concurrently
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import Warehouse

DIM_ARTISTS = Table(
    "dim_artists", columns(artist_dim_id=BIGINT, artist=STRING, artist_tracks=BIGINT)
)
TRACK_ARTISTS = Table(
    "bridge_track_artists",
    columns(track_id=STRING, artist_dim_id=BIGINT, credit_position=INT),
)


def load_tracks(warehouse: Warehouse, catalog: DataFrame) -> None:
    """Overwrite the track dimension from a catalog export."""
    warehouse.replace(DIM_TRACKS, build_track_dimension(catalog))


def load_users(
    warehouse: Warehouse, profiles: DataFrame, pool: DataFrame | None = None
) -> None:
    """Overwrite the user dimension. The track ``pool`` is only needed for synthetic events and defaults to empty.

    Surrogate keys are reassigned, so facts must be reloaded if the set of users has changed.
    """
    with scratch_scope():
        warehouse.replace(DIM_USERS, build_user_dimension(profiles, pool))


def build_warehouse(
    warehouse: Warehouse,
    catalog: DataFrame,
    profiles: DataFrame,
    pool_fraction: float = POOL_FRACTION,
    seed: int = DEFAULT_SEED,
) -> None:
    """Reset the warehouse and load the track, user and date dimensions. The fact table starts empty."""
    pool = track_pool(build_track_dimension(catalog), pool_fraction, seed)
    warehouse.reset()
    run_concurrently(
        warehouse.spark,
        lambda: load_tracks(warehouse, catalog),
        lambda: load_users(warehouse, profiles, pool),
        lambda: warehouse.replace(DIM_DATES, build_date_dimension(warehouse.spark)),
    )


def describe_tables(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Build a data dictionary listing each stored column with its type and non-null row count."""

    def describe_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        column_stats_sql = ", ".join(
            f"named_struct('position', {position}, 'column_name', '{name}', 'data_type', '{data_type}',"
            f" 'is_partition', {name == table.partition}, 'table_rows', count(*), 'filled_rows', count({name}))"
            for position, (name, data_type) in enumerate(df.dtypes, 1)
        )
        column_stats = df.selectExpr(f"array({column_stats_sql}) AS entries")
        return column_stats.selectExpr(
            f"'{table.name}' AS table_name", "inline(entries)"
        )

    return reduce(DataFrame.union, map(describe_table, tables))


def refresh_tracks(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert the latest landed track records into the dimension and return its rows with their ``action``."""
    records = get_latest_track_records(responses).withColumn(
        "duration_ms", col("duration_ms").try_cast("int")
    )
    merged = materialize(
        merge_track_records(warehouse.read(DIM_TRACKS), materialize(records))
    )
    warehouse.replace(DIM_TRACKS, merged)
    return merged


def load_artists(warehouse: Warehouse, catalog: DataFrame) -> None:
    """Overwrite the artist dimension and the track-artist bridge table."""
    with scratch_scope():
        credits = materialize(get_track_credits(catalog))
        warehouse.replace(DIM_ARTISTS, build_artist_dimension(credits))
        warehouse.replace(
            TRACK_ARTISTS, skew_join(credits, warehouse.read(DIM_ARTISTS), "artist")
        )
