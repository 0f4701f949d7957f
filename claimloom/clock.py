"""System clock helpers for jobs only. Transformations take dates as arguments instead."""

from datetime import UTC, date, datetime


def now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def today() -> date:
    """Return the current UTC date."""
    return now().date()
