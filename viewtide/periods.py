"""Trailing periods for leaderboards and totals, and the as-of time they are measured from."""

from datetime import UTC, datetime, timedelta
from enum import Enum


def as_utc(timestamp: datetime | None = None) -> datetime:
    """Return `timestamp` in UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


class Period(Enum):
    """A fixed-length lookback window from the as-of time, unaffected by daylight saving time."""

    HOUR = timedelta(hours=1)
    DAY = timedelta(hours=24)
    WEEK = timedelta(hours=168)

    @classmethod
    def parse(cls, timescale: "str | Period") -> "Period":
        """Parse a case-insensitive timescale, such as 'Hour' or 'week', into a period."""
        if isinstance(timescale, cls):
            return timescale
        try:
            return cls[str(timescale).upper()]
        except KeyError:
            raise ValueError(
                f"Unknown timescale {timescale!r}: use Hour, Day or Week"
            ) from None

    @property
    def label(self) -> str:
        """The period's name in results and table names."""
        return self.name.lower()

    def start(self, as_of: datetime) -> datetime:
        """Return the inclusive start of the period ending at `as_of`."""
        return as_utc(as_of) - self.value
