"""DuckDB CTEs and expression builders for the warehouse's core definitions, shared by the queries' SQL statements."""

EVENT_FIELDS = "event_id, event_ts, event_name, ipv4, user_id, user_agent, track_id"
PROFILE_FIELDS = "username, name, sex, address, mail AS email, birthdate AS birth_date"
EVENT_TIEBREAK_ORDER = (
    "CASE event_name WHEN 'play' THEN 0 WHEN 'stop' THEN 2 ELSE 1 END"
)


def epoch_millis_sql(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds, rounded down."""
    return f"floor(epoch_us({timestamp_expr}) / 1000)::BIGINT"


def iso_timestamp_sql(text_expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a timestamp, or yields null if it is invalid."""
    hour_minute_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    iso_pattern = rf"\d{{4}}-\d\d-\d\d([T ]{hour_minute_pattern}(:[0-5]\d(\.\d+)?)?(Z|[+-]{hour_minute_pattern})?)?"
    with_seconds = rf"regexp_replace({text_expr}, '^(.{{16}})([Z+-]|$)', '\1:00\2')"
    return f"CASE WHEN regexp_full_match({text_expr}, '{iso_pattern}') THEN try_cast({with_seconds} AS TIMESTAMPTZ) END"


def json_object_sql(text_expr: str) -> str:
    """Return SQL that parses a string as a single JSON object, or yields null if it is not one.

    Trailing commas are rejected explicitly because DuckDB's parser accepts them.
    """
    without_strings = rf"""regexp_replace({text_expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    no_trailing_comma = rf"NOT regexp_matches({without_strings}, ',\s*[\]}}]')"
    return f"if(json_type(try_cast({text_expr} AS JSON)) = 'OBJECT' AND {no_trailing_comma}, try_cast({text_expr} AS JSON), NULL)"


def json_string_sql(json_expr: str, path: str) -> str:
    """Return SQL that extracts the string at a JSON path, or yields null if it is missing or not a string."""
    return f"CASE WHEN json_type({json_expr}, '{path}') = 'VARCHAR' THEN json_extract_string({json_expr}, '{path}') END"


SPANS_CTE = f"""spans AS (
    SELECT *, if(event_name = 'play', event_ts, prev_event_ts) AS play_start_ts,
           if(event_name = 'stop', {epoch_millis_sql("event_ts")} - {epoch_millis_sql("prev_event_ts")}, 0) AS play_duration_ms
    FROM (SELECT *, event_ts::DATE AS event_date, lag(event_ts) OVER (
                        PARTITION BY event_ts::DATE, user_id, track_id
                        ORDER BY event_ts, {EVENT_TIEBREAK_ORDER}, event_id, event_name NULLS FIRST) AS prev_event_ts
          FROM user_events WHERE event_ts IS NOT NULL))"""

PLAYS_CTE = f"""{SPANS_CTE}, plays AS (
    SELECT event_date, user_id, track_id, play_start_ts, sum(play_duration_ms)::BIGINT AS play_duration_ms
    FROM spans GROUP BY ALL)"""

USER_KEYS_CTE = """user_keys AS (
    SELECT *, row_number() OVER (ORDER BY name NULLS FIRST, user_id) AS user_dim_id FROM user_profiles)"""

FACTS_CTE = f"""{PLAYS_CTE}, {USER_KEYS_CTE}, facts AS (
    SELECT event_date AS run_date, user_dim_id, row_index + 1 AS track_dim_id,
           play_duration_ms::INT AS play_duration_ms,
           strftime(play_start_ts, '%Y%m%d')::INT AS play_start_date_dim_id
    FROM plays JOIN track_catalog USING (track_id) LEFT JOIN user_keys USING (user_id))"""

LISTENS_CTE = f"""listens AS (
    SELECT user_id, track_id, event_ts::DATE AS day, year(event_ts)::INT AS year, start_ts, event_ts AS end_ts,
           {epoch_millis_sql("start_ts")} AS from_ms, {epoch_millis_sql("event_ts")} AS to_ms, to_ms - from_ms AS ms
    FROM (SELECT *, lag(event_ts) OVER (PARTITION BY user_id, track_id, event_ts::DATE
                                        ORDER BY event_ts, event_name IS NOT DISTINCT FROM 'stop') AS start_ts
          FROM user_events WHERE user_id IS NOT NULL AND track_id IS NOT NULL)
    WHERE event_name = 'stop' AND ms > 0)"""

STARTS_CTE = """starts AS (
    SELECT DISTINCT user_id, track_id, event_ts, event_ts::DATE AS day FROM user_events
    WHERE event_name = 'play' AND user_id IS NOT NULL AND track_id IS NOT NULL AND event_ts IS NOT NULL)"""

TRACKS_CTE = """tracks AS (
    SELECT * FROM track_catalog QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_index) = 1)"""

CREDITS_CTE = f"""{TRACKS_CTE}, credits AS (
    SELECT track_id, trim(piece, ' ') AS artist, min(place) AS place
    FROM (SELECT track_id, unnest(string_split(artists, ';')) AS piece,
                 generate_subscripts(string_split(artists, ';'), 1) AS place FROM tracks)
    WHERE artist != '' GROUP BY ALL)"""

MESSAGES_CTE = f"""messages AS (
    SELECT record_id, message IS NOT NULL AS parsed, {json_string_sql("message", "$.event_id")} AS event_id,
           {iso_timestamp_sql(json_string_sql("message", "$.event_ts"))} AS event_ts,
           {json_string_sql("message", "$.event_name")} AS event_name, {json_string_sql("message", "$.ipv4")} AS ipv4,
           {json_string_sql("message", "$.user_id")} AS user_id, {json_string_sql("message", "$.user_agent")} AS user_agent,
           {json_string_sql("message", "$.track_id")} AS track_id
    FROM (SELECT record_id, {json_object_sql("payload")} AS message FROM event_records))"""

VALID_MESSAGES_CTE = f"""{MESSAGES_CTE}, valid_messages AS (
    SELECT * FROM messages
    WHERE COLUMNS(*) IS NOT NULL AND event_name IN ('play', 'stop')
      AND regexp_full_match(user_id, '[0-9a-fA-F]{{22}}'))"""

CLASSIFIED_RESPONSES_CTE = f"""judged AS (
    SELECT *, {json_object_sql("body")} AS document,
           coalesce(status NOT BETWEEN 400 AND 599 AND contains(content_type, 'application/json')
                    AND document IS NOT NULL, false) AS accepted
    FROM api_responses)"""

TRACK_RECORDS_CTE = f"""{CLASSIFIED_RESPONSES_CTE}, records AS (
    SELECT {json_string_sql("item", "$.id")} AS track_id, response_id, {json_string_sql("item", "$.name")} AS track_name,
           {json_string_sql("item", "$.album.name")} AS album_name, item,
           CASE WHEN json_type(item, '$.duration_ms') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(item ->> '$.duration_ms' AS BIGINT) END AS duration_ms
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
          FROM (SELECT fetched_at, response_id,
                       CASE endpoint WHEN 'tracks' THEN json_extract(document, '$.tracks[*]')
                                     WHEN 'search' THEN json_extract(document, '$.tracks.items[*]') END AS items
                FROM judged WHERE accepted))
    WHERE track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1)"""
