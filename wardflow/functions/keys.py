"""Identifiers derived from column values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.columns import DEMOGRAPHIC_COLUMNS


def stable_id(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the column values, which is deterministic across runs.

    The values are hashed as a JSON array, which distinguishes null from the empty string and keeps
    column boundaries unambiguous.
    """
    casts_sql = ", ".join(f"cast({quoted(column)} AS string)" for column in columns)
    return F.expr(f"sha2(to_json(array({casts_sql})), 256)")


def fingerprint(columns: Sequence[str]) -> Column:
    """Return ``stable_id`` as 32 bytes, to avoid shuffling wide rows that are only compared."""
    return F.unhex(stable_id(columns))


def short_fingerprint(columns: Sequence[str]) -> Column:
    """Truncate ``fingerprint`` to 16 bytes. The collision probability is about 1e-15 for a trillion distinct rows."""
    # Mark the result as non-nullable. Otherwise a join on it recomputes the hash to null-check every scanned row.
    return F.coalesce(F.substring(fingerprint(columns), 1, 16), F.lit(b""))


def fast_hash(columns: Sequence[str]) -> Column:
    """Return a cheap 64-bit hash of the columns. Collisions are possible, so it can only rule out matches."""
    return F.xxhash64(*map(quoted, columns))


def patient_id() -> Column:
    """Build a human-readable id for a demographic group. Nulls are skipped, so ids can collide."""
    return F.concat_ws("_", *DEMOGRAPHIC_COLUMNS)


def quoted(name: str) -> str:
    """Quote and escape a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Quote and escape a string as an SQL literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )
