"""Queries over ingested catalog API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.responses import (
    resolve_lookups,
    validate_genre_responses,
    judge_responses,
    extract_genres,
    find_pending_page_links,
    extract_search_items,
)
from playmart.plans.responses import QUARANTINE_RESPONSES, quarantine_responses
from playmart.queries.sql_terms import (
    CLASSIFIED_RESPONSES_CTE,
    TRACK_RECORDS_CTE,
    json_string_sql,
)
from playmart.queries.trial import configure_json_parsing, create_scratch_warehouse
from playmart.schemas import conform_to_schema
from playmart.sources.inputs import read_input
from playmart.sources.scratch import materialize

VALIDATE_RESPONSES_SQL = f"""
WITH {CLASSIFIED_RESPONSES_CTE}
SELECT response_id, request_id, endpoint, page_no,
       CASE WHEN status IS NULL THEN 'no_status'
            WHEN status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN contains(content_type, 'application/json') IS NOT TRUE THEN 'not_json'
            WHEN document IS NULL THEN 'bad_body'
            WHEN endpoint = 'genres' AND NOT list_contains(json_keys(document), 'genres') THEN 'no_genres'
            ELSE 'ok' END AS verdict
FROM judged"""


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each response and quarantine invalid responses."""
    classified_responses = judge_responses(
        read_input(configure_json_parsing(spark), data_dir, "api_responses")
    )
    validation_results = materialize(
        conform_to_schema(classified_responses, QUARANTINE_RESPONSES.schema)
    )
    quarantine_responses(validation_results, create_scratch_warehouse(spark))
    return validation_results.drop("url")


CATALOG_GENRES_SQL = f"""
WITH {CLASSIFIED_RESPONSES_CTE}
SELECT response_id, position::INT AS position, request_id, {json_string_sql("element", "$")} AS genre
FROM judged, unnest(json_extract(document, '$.genres[*]')) WITH ORDINALITY elements(element, position)
WHERE endpoint = 'genres' AND accepted"""


def catalog_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the genres from each genre response and quarantine responses without a genre list."""
    responses = read_input(configure_json_parsing(spark), data_dir, "api_responses")
    quarantine_responses(
        validate_genre_responses(responses), create_scratch_warehouse(spark)
    )
    return extract_genres(responses)


CATALOG_SEARCH_ITEMS_SQL = f"""
WITH {CLASSIFIED_RESPONSES_CTE}, fetched AS (
    SELECT request_id, page_no, document FROM judged JOIN api_requests USING (request_id, endpoint)
    WHERE endpoint = 'search' AND accepted AND page_no BETWEEN 1 AND if(follow_next, coalesce(max_pages, 5), 1)
    QUALIFY response_id = max(response_id) OVER (PARTITION BY request_id, page_no)
), sections AS (
    SELECT request_id, page_no, unnest(json_keys(document)) AS item_type,
           unnest(json_extract(document, '$.*')) AS section FROM fetched)
SELECT request_id, item_type,
       row_number() OVER (PARTITION BY request_id, item_type ORDER BY page_no, place)::INT AS position, page_no,
       {json_string_sql("item", "$.id")} AS item_id, {json_string_sql("item", "$.name")} AS item_name,
       nullif(json_normalize(item)::VARCHAR, 'null') AS item_json
FROM sections, unnest(json_extract(section, '$.items[*]')) WITH ORDINALITY items(item, place)"""


def catalog_search_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten paginated search results into an ordered list per request and item type; quarantine invalid pages."""
    responses = read_input(configure_json_parsing(spark), data_dir, "api_responses")
    quarantine_responses(
        judge_responses(responses.filter("endpoint = 'search'")),
        create_scratch_warehouse(spark),
    )
    return extract_search_items(read_input(spark, data_dir, "api_requests"), responses)


CATALOG_TRACKS_BY_ID_SQL = f"""
WITH {TRACK_RECORDS_CTE}
SELECT request_id, track_id, response_id, track_name, album_name,
       {json_string_sql("item", "$.artists[0].name")} AS first_artist, duration_ms
FROM (SELECT DISTINCT request_id, unnest(track_ids) AS track_id FROM api_requests WHERE endpoint = 'tracks')
JOIN records USING (track_id)"""


def catalog_tracks_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetched record for each track ID in each lookup request."""
    responses = read_input(configure_json_parsing(spark), data_dir, "api_responses")
    return resolve_lookups(read_input(spark, data_dir, "api_requests"), responses)


SEARCH_RESUME_LINKS_SQL = f"""
WITH {CLASSIFIED_RESPONSES_CTE}, links AS (
    SELECT DISTINCT request_id, {json_string_sql("section", "$.next")} AS next_url
    FROM judged, unnest(json_extract(document, '$.*')) sections(section) WHERE accepted
), progress AS (
    SELECT request_id, count(DISTINCT page_no)::INT AS pages_done FROM judged WHERE accepted GROUP BY ALL)
SELECT request_id, next_url, pages_done, coalesce(max_pages, 5) - pages_done AS pages_left,
       (SELECT count(*) FROM judged j WHERE j.request_id = links.request_id AND url = next_url)::INT AS failed_attempts
FROM links JOIN progress USING (request_id) JOIN api_requests USING (request_id)
WHERE endpoint = 'search' AND follow_next AND pages_left > 0 AND next_url != ''
  AND NOT EXISTS (FROM judged j WHERE j.request_id = links.request_id AND url = next_url AND accepted)"""


def search_resume_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-page URLs needed to resume interrupted searches."""
    responses = read_input(configure_json_parsing(spark), data_dir, "api_responses")
    return find_pending_page_links(
        read_input(spark, data_dir, "api_requests"), responses
    )
