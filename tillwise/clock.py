"""Current UTC time. Jobs take their row timestamp as an argument so that runs are reproducible."""

from datetime import UTC, datetime


def now() -> datetime:
    return datetime.now(UTC)
