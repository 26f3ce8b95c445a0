"""Helpers for comparing results and building small inputs."""

from __future__ import annotations

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playmart.schemas import (
    BIGINT,
    DOUBLE,
    INPUT_SCHEMAS,
    SOUND_FEATURES,
    STRING,
    columns,
)

LANDED_SCHEMAS = {
    **INPUT_SCHEMAS,
    "track_catalog": columns(
        row_index=BIGINT,
        track_id=STRING,
        artists=STRING,
        album_name=STRING,
        track_name=STRING,
        popularity=BIGINT,
        duration_ms=BIGINT,
        **dict.fromkeys(SOUND_FEATURES, DOUBLE),
        track_genre=STRING,
    ),
}

SQL_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "SMALLINT": "smallint",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "TINYINT": "tinyint",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def at(text: str) -> datetime:
    """Parse an ISO string as a UTC datetime, defaulting the date to 2024-12-31."""
    return datetime.fromisoformat(
        text if "-" in text else f"2024-12-31 {text}"
    ).replace(tzinfo=UTC)


def make_event(
    name: str | None,
    time: str | None,
    user: str | None = "u",
    track: str | None = "t",
    **overrides,
) -> dict:
    """Build a raw event record. ``landed_at`` defaults to the event timestamp, if there is one."""
    event_ts = time and at(time)
    return {
        "event_id": f"{name}/{time}/{user}/{track}",
        "event_ts": event_ts,
        "event_name": name,
        "ipv4": "10.0.0.1",
        "user_id": user,
        "user_agent": "Player/1.0",
        "track_id": track,
        "landed_at": event_ts or at("12:00"),
        **overrides,
    }


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(LANDED_SCHEMAS[table]))


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), LANDED_SCHEMAS[table])


def make_df_from_columns(spark: SparkSession, **column_values: list) -> DataFrame:
    """Build a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(column_values))


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), output_dir / f"{table}.parquet")
    return str(output_dir)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query against the input tables in DuckDB and return its rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, list):
        return tuple(value)
    return value


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples with UTC timestamps."""
    return [tuple(map(_normalize_value, row)) for row in df.collect()]


def to_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of rows for order-independent comparison."""
    return Counter(collect_tuples(df))


def _row_sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a reference SQL query."""
    relation = connect_duckdb(data_dir).sql(sql)
    assert actual_df.dtypes == [
        (name, SQL_TYPES[str(sql_type)])
        for name, sql_type in zip(relation.columns, relation.types)
    ]
    expected = sorted(
        (tuple(map(_normalize_value, row)) for row in relation.fetchall()),
        key=_row_sort_key,
    )
    actual = sorted(collect_tuples(actual_df), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def sum_plan_metric(df: DataFrame, metric: str, operator_prefix: str = "") -> int:
    """Run a query and sum a Spark metric over the operators whose name starts with ``operator_prefix``."""

    def sum_subtree(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        is_counted = name.startswith(operator_prefix) and node.metrics().contains(
            metric
        )
        node_value = node.metrics().apply(metric).value() if is_counted else 0
        return node_value + sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
