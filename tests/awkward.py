"""A small synthetic dataset with a high density of edge cases.

The data is skewed: one stream, one user and one game each account for a third of the rows. It covers
polls on period boundaries and across both DST transitions, tied counts and nulls in all nullable columns.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.support import parse_utc

STARTED_AT_STRINGS = [
    *["2024-03-01T10:00:00Z"] * 30,
    "2024-03-12T23:59:59Z",
    "2024-02-29T23:30:00.250Z",
    "2024-03-01T01:00:00+02:00",
    " 2024-03-02 10:00:00\t",
    "2024-03-03",
    "2024-02-30T10:00:00Z",
    "2024-03-05T25:61:00Z",
    "2024",
    "10:30:00",
    "soon",
    "",
    None,
]
USER_NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "Änne",
    "andy",
    "A_n",
    "A%",
    "O'Neil",
    "Bo",
    "ボブ",
    "😀",
    "",
    None,
]
GAMES = {"1": "Chess", "10": "Go", "9": "Go", "2": "Other", "": "", None: None} | {
    str(game_id): f"Game {game_id}" for game_id in range(20, 30)
}
VIEWER_COUNTS = [None, -2, -1, 0, 2, 6, 10, 900]
TAGS = [
    None,
    [],
    ["Fun", " fun ", None],
    ["", "Ünï"],
    ["chill", "FUN"],
    ["a b", "\ttab"],
]
TITLES = [
    None,
    "",
    "Go go GO!",
    'day 2\t"ranked"',
    "çà et là 🎮",
    "!!!",
    "word " * 500 + "end",
]
ARRIVAL_DELAYS = [
    *[timedelta(minutes=4)] * 12,
    *(timedelta(hours=h) for h in (0.25, 0.3, 7, 100, 220, -2)),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    poll_times = _generate_poll_times()
    snapshots = [_generate_snapshot(rng, poll_times) for _ in range(1500)]
    archived_poll_times = [parse_utc("2024-02-25 12:00"), poll_times[0]]
    return {
        "stream_snapshots": snapshots + rng.sample(snapshots, 100),
        "archived_snapshots": [
            _generate_snapshot(rng, archived_poll_times) for _ in range(60)
        ],
        "api_pages": _generate_api_pages(rng),
        "dashboard_requests": [
            {
                "request_id": request_id,
                "requested_at": poll_times[-1],
                "kind": kind,
                "term": term,
            }
            for request_id, (kind, term) in enumerate(
                (kind, term)
                for kind in ("search", "series")
                for term in [
                    *USER_NAMES,
                    *USER_NAMES,
                    "A",
                    "AN",
                    "ä",
                    "a_",
                    "%",
                    "\\",
                    "andy2",
                    "x" * 300,
                ]
            )
        ],
        "game_catalog": [
            {
                "game_id": "1",
                "genres": ["Mind", "Board", "Mind"],
                "released_on": date(2024, 3, 12),
            },
            {
                "game_id": "10",
                "genres": [None, "Board"],
                "released_on": date(2023, 12, 13),
            },
            {"game_id": "9", "genres": [], "released_on": date(2023, 12, 12)},
            {"game_id": "2", "genres": None, "released_on": None},
            {
                "game_id": "20",
                "genres": ["Unknown", "board"],
                "released_on": date(2025, 1, 1),
            },
            {"game_id": "21", "genres": [None], "released_on": date(2024, 3, 1)},
        ],
        "poll_log": [
            {"poll_ts": poll_ts, "status_code": rng.choice([200, 200, 200, 500, None])}
            for poll_ts in [*poll_times[2:-3], parse_utc("2024-03-07 07:07")]
        ],
        "refresh_runs": [
            {"run_id": run_id, "run_at": parse_utc(run_at), "succeeded": succeeded}
            for run_id, run_at, succeeded in [
                (9, "2024-02-27 23:49", True),
                (1, "2024-03-05 23:45", True),
                (2, "2024-03-06 00:00", False),
                (4, "2024-03-10 08:04", True),
                (3, "2024-03-10 08:04", True),
                (5, "2024-03-12 23:45", True),
                (6, "2024-03-13 00:10", True),
            ]
        ],
    }


def _generate_poll_times() -> list[datetime]:
    boundaries = [
        "2024-02-27 23:45",
        "2024-03-05",
        "2024-03-05 23:45",
        "2024-03-10 02:30",
    ]
    boundaries += [
        "2024-03-10 08:00",
        "2024-03-11 23:45",
        "2024-03-12 22:45",
        "2024-03-12 23:45",
    ]
    offsets = [
        timedelta(microseconds=-1),
        *(timedelta(minutes=m) for m in (0, 0.5, 15, 55)),
    ]
    return sorted(
        parse_utc(boundary) + offset for boundary in boundaries for offset in offsets
    )


def _generate_snapshot(rng: Random, poll_times: list[datetime]) -> dict:
    def sample_skewed_key(hot_key: str, other_keys: list) -> str | None:
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    user_id = sample_skewed_key("7", [*map(str, range(5, 45)), "", None])
    game_id = sample_skewed_key("1", list(GAMES))
    login_no = int(user_id or 0) + (rng.random() < 0.04)
    default_name = USER_NAMES[login_no % len(USER_NAMES)]
    return {
        "stream_id": sample_skewed_key("100", [*map(str, range(85, 125)), "", None]),
        "user_id": user_id,
        "user_login": rng.choice([f"login{login_no}"] * 8 + ["", None]),
        "user_name": rng.choice(USER_NAMES) if rng.random() < 0.3 else default_name,
        "game_id": game_id,
        "game_name": rng.choice([GAMES[game_id]] * 9 + ["Renamed", None]),
        "title": rng.choice(TITLES),
        "viewer_count": None if game_id == "29" else rng.choice(VIEWER_COUNTS),
        "started_at": rng.choice(STARTED_AT_STRINGS),
        "language": rng.choice(["en", "en", "EN", "de", "", None]),
        "tags": rng.choice(TAGS),
        "tag_ids": rng.choice(TAGS),
        "is_mature": rng.choice([True, False, None]),
        "timestamp": (poll_ts := rng.choice([*poll_times, None])),
        "landed_at": (poll_ts or poll_times[-1]) + rng.choice(ARRIVAL_DELAYS),
    }


def _generate_api_pages(rng: Random) -> list[dict]:
    def make_records() -> list[dict | None]:
        rows = [
            _generate_snapshot(rng, [parse_utc("2024-03-01")])
            for _ in range(rng.randint(1, 4))
        ]
        excluded_fields = {
            "stream_id",
            "timestamp",
            "landed_at",
            rng.choice(list(rows[0])),
        }
        extra_fields = [{}, {"rating": 1.5}, {"rating": {"level": 2}}, {"Rating": "3"}]
        records = [
            {
                "id": row["stream_id"],
                **{name: row[name] for name in row if name not in excluded_fields},
            }
            | rng.choice(extra_fields)
            for row in rows
        ]
        return [*records, records[0]]

    def make_page(**pagination: object) -> str:
        body = {"data": make_records(), "pagination": pagination}
        return json.dumps(body, ensure_ascii=rng.random() < 0.5)

    # These response bodies are intentionally malformed.
    malformed_pages = [None, "", "<html>", "[]", "null", make_page(cursor="c")[:-9]]
    malformed_pages += [make_page() + "}", make_page() + make_page()]
    malformed_pages += [
        json.dumps({"data": make_records(), "pagination": value})
        for value in (None, "c", [])
    ]
    malformed_pages += [json.dumps({"data": make_records()}), "{'data': []}"]
    empty_pages = [
        "{}",
        '{"data": null}',
        '{"data": "x"}',
        '{"data": {"id": "1"}, "pagination": {}}',
    ]
    empty_pages += [' {"data": [], "pagination": {"cursor": "c"}}\n']
    final_pages = [make_page(), make_page(cursor=None), make_page(cursor="")]
    final_pages += [json.dumps({"data": [None, 5, *make_records()], "pagination": {}})]

    sequences = [
        {1: body, 2: make_page()} for body in (*malformed_pages[:2], *empty_pages[:2])
    ]
    sequences += [
        {1: make_page(cursor="c"), 2: body, 3: "stray"}
        for body in (*malformed_pages, *empty_pages, *final_pages)
    ]
    sequences += [
        {2: make_page()},
        {1: make_page(cursor="c")},
        {1: make_page(cursor="c"), 3: make_page()},
    ]
    sequences += [
        {0: "stray", 1: make_page()},
        {0: make_page()},
        {1: make_page(cursor="c"), 3: None},
    ]
    rng.shuffle(sequences)
    pages = [
        {"poll_ts": poll_ts, "page_no": page_no, "body": body}
        for poll_ts, sequence in zip(
            _generate_poll_times()[-len(sequences) :], sequences, strict=True
        )
        for page_no, body in sequence.items()
    ]
    return rng.sample(pages, len(pages)) + rng.sample(pages, 20)
