"""Normalise headers into column names, either as Column expressions or by renaming a DataFrame's columns."""

import re
import string
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each match of these patterns is replaced with a single underscore.
_STRICT_PATTERN = "[^A-Za-z0-9]+"
_LENIENT_PATTERN = "[ ,;{}()\n\t=_]+"


def strict_name(header: Column) -> Column:
    """Lower-case letters, digits and underscores: 'Zip Code - 3 digits' is 'zip_code_3_digits'."""
    return F.translate(
        _replace_with_underscores(header, _STRICT_PATTERN),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def lenient_name(header: Column) -> Column:
    """Replace only what table formats forbid: 'Zip Code - 3 digits' is 'Zip_Code_-_3_digits'."""
    return _replace_with_underscores(header, _LENIENT_PATTERN)


def to_name_array(names: Sequence[str]) -> Column:
    """Build an array literal from already cleaned column names."""
    return F.expr(f"cast(array({', '.join(map(repr, names))}) AS array<string>)")


def clean_column_names(df: DataFrame, strict: bool = True) -> DataFrame:
    """Rename all columns using the strict or lenient rule. Raise ``ValueError`` if the new names collide."""
    names = [
        re.sub(_STRICT_PATTERN if strict else _LENIENT_PATTERN, "_", column).strip("_")
        for column in df.columns
    ]
    lowercase_names = [name.lower() for name in names]
    duplicates = sorted(
        name for name, count in Counter(lowercase_names).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"several columns would be named {duplicates}")
    return df.toDF(*(lowercase_names if strict else names))


def _replace_with_underscores(header: Column, pattern: str) -> Column:
    return F.btrim(F.regexp_replace(header, pattern, "_"), F.lit("_"))
