"""Parse landed catalog API responses into tables. A separate program fetches the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    map_values,
    posexplode,
    size,
    transform,
    when,
)

from playmart.functions.json_values import (
    json_array,
    json_integer,
    json_member,
    json_members,
    json_string,
    json_text,
    preserve_number_precision,
    with_json_object,
)
from playmart.operators.ordered import (
    detect_hot_groups,
    with_lookback_columns,
    sum_before,
)
from playmart.operators.ranking import top_k
from playmart.operators.skew import skew_join
from playmart.sources.scratch import materialize

# The HTTP error status range, the only supported content type, and the default page limit for a search.
ERROR_STATUSES = (400, 599)
JSON_CONTENT_TYPE = "application/json"
DEFAULT_MAX_PAGES = 5

_IS_READABLE = "verdict IN ('ok', 'no_genres')"


def judge_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed body as ``document``, and a ``verdict``: 'ok' or the first validation failure."""
    is_missing_genres = (col("endpoint") == "genres") & json_member(
        "document", "$.genres"
    ).isNull()
    verdict = (
        when(col("status").isNull(), "no_status")
        .when(col("status").between(*ERROR_STATUSES), "http_error")
        .when(
            ~coalesce("content_type", lit("")).contains(JSON_CONTENT_TYPE), "not_json"
        )
        .when(col("document").isNull(), "bad_body")
        .when(is_missing_genres, "no_genres")
        .otherwise("ok")
    )
    return with_json_object(responses, "body", "document").withColumn(
        "verdict", verdict
    )


def _filter_valid_responses(responses: DataFrame) -> DataFrame:
    return judge_responses(responses).filter(_IS_READABLE)


def validate_genre_responses(responses: DataFrame) -> DataFrame:
    """Validate genre responses, treating a non-array ``genres`` field as missing."""
    validated = judge_responses(responses.filter("endpoint = 'genres'"))
    validated = validated.withColumn("genres", json_array("document", "$.genres"))
    return validated.withColumn(
        "verdict", expr("if(verdict = 'ok' AND genres IS NULL, 'no_genres', verdict)")
    )


def extract_genres(responses: DataFrame) -> DataFrame:
    """Explode the genre array of each valid response into one row per element."""
    return (
        validate_genre_responses(responses)
        .filter("verdict = 'ok'")
        .select(
            "response_id", "request_id", posexplode("genres").alias("index", "element")
        )
        .select(
            "response_id",
            (col("index") + 1).alias("position"),
            "request_id",
            json_string("element").alias("genre"),
        )
    )


def _select_search_requests(requests: DataFrame) -> DataFrame:
    page_limit = (
        f"if(follow_next, coalesce(max_pages, {DEFAULT_MAX_PAGES}), 1) AS page_limit"
    )
    return requests.filter("endpoint = 'search'").selectExpr(
        "request_id", "follow_next", page_limit
    )


def extract_search_items(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the items of each search, numbered across pages for each item type.

    Uses the latest valid response for each page, up to the request's page limit. Duplicate and null items are kept.
    """
    within_page_limit = skew_join(
        responses, _select_search_requests(requests), "request_id"
    ).filter("page_no BETWEEN 1 AND page_limit")
    document = preserve_number_precision("document", "body").alias("document")
    valid_attempts = _filter_valid_responses(within_page_limit).select(
        "request_id", "page_no", "response_id", document
    )
    page_items = (
        top_k(valid_attempts, ["request_id", "page_no"], [desc("response_id")], 1)
        .select(
            "request_id",
            "page_no",
            explode(json_members("document")).alias("item_type", "section"),
        )
        .select(
            "request_id",
            "item_type",
            "page_no",
            json_array("section", "$.items").alias("items"),
        )
        .filter("items IS NOT NULL")
        .withColumn("length", size("items"))
    )
    groups = detect_hot_groups(responses, "request_id").split_by("item_type")
    return (
        with_lookback_columns(
            page_items, groups, ["page_no"], earlier_items=sum_before("length")
        )
        .select("*", posexplode("items").alias("index", "item"))
        .select(
            "request_id",
            "item_type",
            expr("int(earlier_items + index + 1)").alias("position"),
            "page_no",
            json_string("item", "$.id").alias("item_id"),
            json_string("item", "$.name").alias("item_name"),
            json_text("item").alias("item_json"),
        )
    )


def get_latest_track_records(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each track id, from lookup or search responses."""
    items = when(
        col("endpoint") == "tracks", json_array("document", "$.tracks")
    ).otherwise(json_array("document", "$.tracks.items"))
    records = (
        _filter_valid_responses(responses.filter("endpoint IN ('tracks', 'search')"))
        .select("fetched_at", "response_id", posexplode(items).alias("index", "item"))
        .withColumn("track_id", json_string("item", "$.id"))
        .filter("track_id IS NOT NULL")
    )
    latest_records = top_k(
        records,
        ["track_id"],
        [desc("fetched_at"), desc("response_id"), desc("index")],
        1,
    )
    artist_names = transform(
        json_array("item", "$.artists"), lambda artist: json_string(artist, "$.name")
    )
    return latest_records.select(
        "track_id",
        "response_id",
        json_string("item", "$.name").alias("track_name"),
        json_string("item", "$.album.name").alias("album_name"),
        json_string("item", "$.artists[0].name").alias("first_artist"),
        array_compact(artist_names).alias("artists"),
        json_integer("item", "$.duration_ms").alias("duration_ms"),
    )


def extract_requested_tracks(requests: DataFrame) -> DataFrame:
    """Return one row per lookup request and distinct requested track id."""
    lookups = requests.filter("endpoint = 'tracks'")
    requested_tracks = lookups.select(
        "request_id", explode(array_distinct("track_ids")).alias("track_id")
    )
    return requested_tracks.filter("track_id IS NOT NULL")


def resolve_lookups(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each requested track id to its latest record, regardless of which request fetched it."""
    return skew_join(
        extract_requested_tracks(requests),
        get_latest_track_records(responses),
        "track_id",
    ).select(
        "request_id",
        "track_id",
        "response_id",
        "track_name",
        "album_name",
        "first_artist",
        "duration_ms",
    )


def find_pending_page_links(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return next-page links not yet fetched successfully, for searches still below their page limit."""
    next_links = transform(
        map_values(json_members("document")),
        lambda section: json_string(section, "$.next"),
    )
    is_accepted = expr(_IS_READABLE)
    attempts = materialize(
        judge_responses(
            skew_join(
                responses,
                _select_search_requests(requests).filter("follow_next"),
                "request_id",
            )
        ).select(
            "request_id",
            "page_limit",
            "page_no",
            "url",
            is_accepted.alias("is_accepted"),
            when(is_accepted, next_links).alias("links"),
        )
    )
    discovered_urls = attempts.select(
        "request_id", explode("links").alias("next_url")
    ).filter("next_url != ''")
    attempted_urls = attempts.selectExpr("request_id", "url AS next_url", "is_accepted")
    pending_links = (
        attempted_urls.unionByName(
            discovered_urls.withColumn("is_offered", lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("request_id", "next_url")
        .agg(
            expr("bool_or(is_offered) AND count_if(is_accepted) = 0").alias(
                "is_pending"
            ),
            expr("int(count_if(NOT is_accepted))").alias("failed_attempts"),
        )
        .filter("is_pending")
    )
    incomplete_searches = (
        attempts.filter("is_accepted")
        .groupBy("request_id", "page_limit")
        .agg(count_distinct("page_no").cast("int").alias("pages_done"))
        .filter("page_limit > pages_done")
    )
    return skew_join(pending_links, incomplete_searches, "request_id").selectExpr(
        "request_id",
        "next_url",
        "pages_done",
        "page_limit - pages_done AS pages_left",
        "failed_attempts",
    )
