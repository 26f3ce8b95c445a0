"""Generators for small landed tables with a high proportion of edge cases.

All data is synthetic, including the names, addresses and deliberately malformed JSON.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta

from playmart.schemas import EVENT_SCHEMA, SOUND_FEATURES
from tests.support import at, make_event

USERS = [f"{number:022x}" for number in range(10, 22)]
TRACKS = [
    "a",
    "B",
    "b",
    "c",
    "d",
    "e",
    "f",
    "é",
    "～",
    "\U0001f3b5",
    "",
    "unlisted",
    "missing",
]
EVENT_NAMES = ["play"] * 7 + ["stop"] * 7 + ["pause", "PLAY", "stop ", "", None]
DAYS = [
    "2010-01-01",
    "2024-02-29",
    "2024-12-24",
    "2024-12-30",
    "2024-12-31",
    "2025-01-01",
    "2025-02-28",
]
USER_AGENTS = [
    "(Linux; ANDROID 9)",
    "iPad",
    "İPHONE",
    "Windows",
    "Macintosh",
    "linux",
    "radio",
    "",
    None,
    "x" * 251,
]
TIMESTAMP_STRINGS = [
    "2024-12-31",
    "2024-12-31T10:00",
    "2024-12-31 10:00Z",
    "2024-12-31T10:00:05.1234567-00:30",
    "2025-01-01T01:30:00+05:45",
    "2024-12-31T23:59:59.999999",
    "2024-12-31T24:00",
    "2024-12-31T10:00:60",
    "2024-12-31T10",
    "2024-12-31Z",
    "2024-12-32",
    "2024-13-01",
    "2023-02-29",
    " 2024-12-31",
    "2024-12-31\n",
    "2024",
    "",
    None,
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    requests = _make_requests(rng)
    return {
        "user_events": _make_events(rng),
        "event_records": _make_records(rng),
        "track_catalog": _make_catalog(rng),
        "user_profiles": [
            {"user_id": user, **_make_profile(rng)} for user in USERS[:-2]
        ],
        "profile_updates": _make_updates(rng),
        "user_pools": [
            {"user_id": f"{number:022x}", "track_ids": _make_pool(rng)}
            for number in range(80)
        ],
        "synth_windows": _make_windows(rng),
        "api_requests": requests,
        "api_responses": _make_responses(rng, requests),
        **_make_star_export(rng),
    }


def _make_star_export(rng: random.Random) -> dict[str, list[dict]]:
    def make_rows(count: int, **options: list) -> list[dict]:
        return [
            {
                "row_no": n,
                **{name: rng.choice(values) for name, values in options.items()},
            }
            for n in range(count)
        ]

    dim_keys = [*range(1, 30), None]
    genres = [track["track_genre"] for track in _make_catalog(rng)]
    return {
        "stored_users": make_rows(
            45, user_dim_id=dim_keys, user_id=[*USERS, USERS[0].upper(), None, None]
        ),
        "stored_tracks": [
            *make_rows(
                80,
                track_dim_id=dim_keys,
                track_id=TRACKS + [None] * 12,
                track_genre=[*genres, None],
            ),
            {"row_no": 80, "track_dim_id": 98, "track_id": "withdrawn"},
        ],
        "stored_trackplays": make_rows(
            300,
            user_dim_id=dim_keys,
            track_dim_id=[*dim_keys, 98, 99],
            play_duration_ms=[0, 1000, None],
            play_start_date_dim_id=[20240701, 20240702, 20240231, 19000101, None],
        ),
    }


def _make_events(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(2500):
        # A coarse grid with tiny offsets produces tied timestamps, and gaps of exactly 30 and 60 minutes.
        minute = rng.choice(
            [0, 1, 30, 60, 61, 90, 600, 610, 630, 660, 1380, 1410, 1439]
        )
        offset = timedelta(
            minutes=minute,
            microseconds=rng.choice([0, 0, 0, 0, 1, 900, 1100, 30_000_000]),
        )
        event_ts = at(rng.choices(DAYS, [1, 1, 2, 4, 6, 4, 1])[0]) + offset
        delay = timedelta(
            hours=rng.choice([0, 0, 1, 30, 72, 73, -1, -72, -73]),
            microseconds=rng.choice([0, 0, 1]),
        )
        rows.append(
            {
                "event_id": f"id{rng.randrange(2000)}",
                "event_ts": None if rng.random() < 0.02 else event_ts,
                "event_name": rng.choice(EVENT_NAMES),
                "ipv4": rng.choice(
                    ["10.0.0.1", "10.0.0.2", "10.100.100.100.1", "", None]
                ),
                "user_id": rng.choice(
                    [*USERS, *[USERS[0]] * 6, USERS[1].upper(), USERS[2] + "\n", None]
                ),
                "user_agent": rng.choice(USER_AGENTS),
                "track_id": rng.choice([*TRACKS, *["a"] * 5, None]),
                "landed_at": event_ts + delay,
            }
        )
    repeat_play_times = (
        at("23:20") + timedelta(minutes=3 * step) for step in range(24)
    )
    rows += [
        make_event("play", event_ts.isoformat(), USERS[3], "c")
        for event_ts in repeat_play_times
    ]
    return (
        rows
        + rng.choices(rows, k=150)
        + [make_event("stop", "10:10", USERS[0], "a")] * 40
    )


def _make_records(rng: random.Random) -> list[dict]:
    payloads = [
        None,
        "",
        " ",
        "{}",
        "[]",
        "null",
        "7",
        '"{}"',
        "{'event_id': 'x'}",
        '{"event_id": "x",}',
    ]
    for _ in range(200):
        message = {
            "event_id": f"id{rng.randrange(1960, 2040)}",
            "event_ts": rng.choice(TIMESTAMP_STRINGS[:6] * 5 + TIMESTAMP_STRINGS),
            "event_name": rng.choice(EVENT_NAMES),
            "ipv4": "10.0.0.1",
            "user_id": rng.choice([*USERS[:3], USERS[1].upper(), USERS[2] + "\n"]),
            "user_agent": 'tab\t "quote" é',
            "track_id": "a",
        }
        if rng.random() < 0.2:
            message[rng.choice(EVENT_SCHEMA.names)] = rng.choice(
                [None, 5, True, ["play"], {"event_name": "play"}]
            )
        if rng.random() < 0.1:
            message = {"inner": dict(message), "IPV4": message.pop("ipv4"), **message}
        text = json.dumps(
            message, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        payloads.append(
            rng.choice(
                [text] * 20
                + [f" {text}\n", text[:-1], f"[{text}]", text + text, text + "]"]
            )
        )
    payloads += rng.choices(payloads, k=30)
    return [
        {"record_id": 3 * n, "received_at": at("12:00"), "payload": text}
        for n, text in enumerate(payloads)
    ]


def _make_catalog(rng: random.Random) -> list[dict]:
    artists = [
        "Ann",
        "Ann;Bo",
        " Bo ; Cy;;Bo",
        "ann",
        "Di;Ed;Flo",
        "Flo;\tGus",
        "Émile;\U0001f3b5",
        ";",
        "",
        None,
    ]
    track_ids = (
        TRACKS[:-2]
        + rng.choices(TRACKS[:5], k=8)
        + [f"unplayed{number}" for number in range(12)]
    )
    rng.shuffle(track_ids)
    return [
        {
            "row_index": 2 * number,
            "track_id": track_id,
            "artists": rng.choice(artists),
            "album_name": rng.choice(["One", "One", None]),
            "track_name": rng.choice([f"Song {track_id}"] * 4 + [None]),
            "popularity": 50,
            "duration_ms": rng.choice(
                [60_000, 666_666, 666_667, 2_000_000, 0, -1, 2**31, 2**62, None]
            ),
            **{
                name: rng.choice([rng.random()] * 40 + [0.0, 1.0, 1.5, math.nan, None])
                for name in SOUND_FEATURES
            },
            "track_genre": rng.choice(["folk", "folk", "Folk", "jazz", "", None]),
        }
        for number, track_id in enumerate(track_ids)
    ]


def _make_profile(rng: random.Random) -> dict:
    return {
        "username": rng.choice(["kit", None]),
        "name": rng.choice(["Kit", "Kit", " Kit", "kit", "～", "\U0001f3b5", "", None]),
        "sex": rng.choice(["F", "M", "", None]),
        "address": rng.choice(
            [
                "1 Elm Row",
                " 1 ELM ROW",
                "1  Elm Row",
                "É",
                "é",
                "a@example.com",
                " ",
                None,
            ]
        ),
        "mail": rng.choice(
            [
                "a@example.com",
                "A@example.com ",
                f"{rng.random()}@example.com",
                "",
                None,
                None,
            ]
        ),
        "birthdate": rng.choice(
            [
                date(2000, 2, 29),
                date(1995, 1, 1),
                date(2024, 12, 31),
                date(1900, 1, 1),
                None,
            ]
        ),
    }


def _make_updates(rng: random.Random) -> list[dict]:
    profiles = [_make_profile(rng), _make_profile(rng), {}]
    rows = [
        {
            "update_id": update_id,
            "user_id": rng.choice(
                [*USERS[2:], *[USERS[2]] * 8, "newcomer", "Newcomer"]
            ),
            "changed_at": at("2024-12-01") + timedelta(days=rng.randrange(25)),
            "change_type": rng.choice(["set", "set", "CLOSE", "close", "close"]),
            **rng.choice(profiles),
        }
        for update_id in range(90)
    ]
    rows.append(
        {
            "update_id": 90,
            "user_id": "never open",
            "changed_at": at("2024-12-01"),
            "change_type": "close",
        }
    )
    return rows + rng.choices(rows, k=10)


def _make_pool(rng: random.Random) -> list | None:
    long_pool = [f"unplayed{number}" for number in range(60)]
    return rng.choice(
        [None, [], [None], ["a", "a", None], TRACKS[:3], TRACKS, TRACKS, long_pool]
    )


def _make_windows(rng: random.Random) -> list[dict]:
    return [
        {
            "window_id": window_id,
            "user_id": rng.choice([USERS[0], "_", "", None]),
            "start_dt": rng.choice(TIMESTAMP_STRINGS[:4] * 8 + TIMESTAMP_STRINGS),
            "end_dt": rng.choice(TIMESTAMP_STRINGS[2:6] * 8 + TIMESTAMP_STRINGS),
            "max_events": rng.choice([None, None, -4, 0, 1, 2, 7, 100, 2**31 - 1]),
            "min_tracks": rng.choice([None, -1, 0, 0, 2, 2, 5, 25]),
            "max_tracks": rng.choice([None, -1, 0, 2, 30, 30, 30]),
            "track_ids": _make_pool(rng),
        }
        for window_id in range(150)
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "endpoint": rng.choice(["search", "search", "tracks", "genres"]),
            "requested_at": at("09:00"),
            "follow_next": rng.choice([True, True, True, False, None]),
            "max_pages": rng.choice([None, None, 0, 2, 40]),
            "track_ids": rng.choice(
                [None, [], ["a", "a", None, "B", "new1", "unlisted"], TRACKS[:6]]
            ),
        }
        for request_id in range(1, 40)
    ]
    return [
        {
            **rows[0],
            "request_id": 0,
            "endpoint": "search",
            "follow_next": True,
            "max_pages": 40,
        },
        *rows,
    ]


def _make_responses(rng: random.Random, requests: list[dict]) -> list[dict]:
    def make_item() -> object:
        fields = {
            "id": rng.choice([*TRACKS[:6], "new1", "New2", "new\U0001f3b5", 7]),
            "name": rng.choice(["Song a", "Renamed", None, 3]),
            "artists": rng.choice(
                [[{"name": "Ann"}], [{}, {"name": "Bo"}, None], [], None, "Ann"]
            ),
            "album": rng.choice([{"name": "One"}, {"name": 1}, {}, None, "One"]),
            "duration_ms": rng.choice([60_000, 2**31, "60000", 0.5, None]),
        }
        return rng.choice(
            [{k: v for k, v in fields.items() if rng.random() < 0.9}] * 8
            + [None, "text", [1]]
        )

    def make_items() -> list:
        return [make_item() for _ in range(rng.randrange(4))]

    def make_response_body(endpoint: str) -> dict:
        if endpoint == "genres":
            genres = rng.choice(
                [["folk", "é\n", None, 5, "folk"], ["jazz"], [], None, "x"]
            )
            return {rng.choice(["genres"] * 5 + ["Genres"]): genres}
        if endpoint == "tracks":
            return {
                "tracks": rng.choice(
                    [make_items(), make_items(), {"items": make_items()}]
                )
            }
        next_links = [
            f"page{rng.randrange(1, 9)}",
            f"page{rng.randrange(1, 9)}",
            "",
            None,
            2,
        ]
        kinds = rng.sample(["tracks", "albums", "odd.name"], 2)
        sections = {
            kind: {
                "items": rng.choice([make_items()] * 5 + [None]),
                "next": rng.choice(next_links),
            }
            for kind in kinds
        }
        return {"total": 3, **sections}

    rows = []
    for response_id, request in enumerate(
        rng.choices(requests + [requests[0]] * 8, k=260)
    ):
        body = json.dumps(make_response_body(request["endpoint"]))
        page = rng.randint(1, 30 if request is requests[0] else 6)
        rows.append(
            {
                "response_id": response_id,
                "request_id": request["request_id"],
                "endpoint": request["endpoint"],
                "page_no": page,
                "fetched_at": at(rng.choice(["09:00", "09:05"])),
                "url": f"page{page}",
                "status": rng.choice([200] * 20 + [399, 400, 599, 600, None]),
                "content_type": rng.choice(
                    ["application/json; charset=utf-8"] * 20
                    + ["Application/JSON", None]
                ),
                "body": rng.choice(
                    [body] * 25 + [body[:-2], f"[{body}]", body + " x", "", None]
                ),
            }
        )
    return rows
