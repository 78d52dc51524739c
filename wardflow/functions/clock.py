"""Timestamp helpers. Tables store UTC as ``timestamp_ntz``, so results do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a literal to compare with, or store in, a ``timestamp_ntz`` column."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def to_zoned_timestamp(column: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` column to a time-zone-aware timestamp."""
    return F.concat(F.col(column).cast("string"), F.lit("Z")).cast("timestamp")
