"""Eleven golden rows with hand-computed results, covering boundaries, ties, rounding and nulls."""

from tests.support import make_snapshot, parse_utc

AS_OF = parse_utc("2024-01-30 12:00")

_COLUMNS = ("stream_id", "user_id", "user_name", "game_id", "game_name", "viewer_count")


def _make_row(*values: object, at: str | None, **overrides: object) -> dict:
    return make_snapshot(
        **dict(zip(_COLUMNS, values, strict=True)),
        timestamp=at and parse_utc(at),
        **overrides
    )


LATE_ROW = _make_row("s2", "u2", "andy", "g1", "Chess", 4, at="2024-01-30 11:45")
ON_TIME_ROWS = [
    _make_row("s1", "u1", "Ann", "g1", "Chess", 10, at="2024-01-30 11:00"),
    _make_row("s1", "u1", "Ann", "g1", "Chess", 20, at="2024-01-30 11:45"),
    _make_row("s3", "u3", "Bo", "g2", "Go", 34, at="2024-01-30 11:45"),
    _make_row("s4", None, "Cy", "g3", "Art", 2, at="2024-01-30 11:45"),
    _make_row(
        "s5",
        "u5",
        "Di",
        "g2",
        "Go",
        100,
        at="2024-01-30 11:45",
        started_at="not a time",
    ),
    _make_row("s6", "u6", "Ed", "g2", "Go", 100, at=None),
    _make_row("s3", "u3", "Bo", "g2", "Go", 6, at="2024-01-30 10:45"),
    _make_row("s7", "u1", "Ann_tv", "g1", "Chess", 40, at="2024-01-25 09:00"),
    _make_row("s8", "u8", "Flo", "g1", "Chess", 8, at="2024-01-23 00:00"),
    _make_row("s9", "u9", "Gus", "g1", "Chess", 8, at="2024-01-22 23:45"),
]
ROWS = [*ON_TIME_ROWS, LATE_ROW]
