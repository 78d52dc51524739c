"""Deterministic sums and ratios that do not depend on partitioning."""

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TYPE = "decimal(28,6)"
_MAX_EXACT_INTEGER = float(2**53)


class Amount(NamedTuple):
    """A fixed-point number with six decimal places, stored as two doubles: ``units`` and ``millionths``.

    Both hold integer values, which sum exactly in any order up to about 9e15. Sums are therefore as
    exact as decimal sums, without the cost of casting every row to decimal. Larger sums fall back to
    double precision instead of overflowing.
    """

    units: Column
    millionths: Column

    @classmethod
    def of(cls, value: Column | str) -> "Amount":
        units = F.rint(value)
        return cls(
            units, F.nanvl(F.rint((_to_column(value) - units) * 1e6), F.lit(0.0))
        )

    def summed(self, sum_func: Callable[[Column], Column] = F.sum) -> "Amount":
        """Return the sum over a group, or null if it has no non-null values."""
        return Amount(*map(sum_func, self))

    def minus(self, other: "Amount") -> "Amount":
        return Amount(self.units - other.units, self.millionths - other.millionths)

    def times(self, count: Column) -> "Amount":
        return Amount(self.units * count, self.millionths * count)

    def as_double(self) -> Column:
        return F.coalesce(self._as_decimal().cast("double"), self.units)

    def to_cents(self) -> Column:
        """Round to two decimal places (half away from zero) and return a double."""
        cents = F.round(self.units * 100 + self.millionths / 1e4)
        return F.when(F.abs(self.units) < _MAX_EXACT_INTEGER, cents / 100).otherwise(
            self.units
        )

    def per(self, count: Column) -> Column:
        """Divide by ``count`` and round like ``to_cents``. Return null if ``count`` is zero."""
        return F.coalesce(
            divide_and_round(self._as_decimal(), count), safe_divide(self.units, count)
        )

    def _as_decimal(self) -> Column:
        """Cast to decimal. Return null at 23 or more integer digits, where a double has no fractional precision."""
        return self.units.try_cast(_DECIMAL_TYPE) + self.millionths.try_cast(
            "decimal(20,0)"
        ) * Decimal("0.000001")


def total(value: Column | str) -> Column:
    """Return the sum of a group's amounts as a double, or zero if it has none."""
    return F.zeroifnull(Amount.of(value).summed().as_double())


def mean(value: Column | str) -> Column:
    """Return the mean of a group's amounts, or null if it has none."""
    return safe_divide(total(value), F.count(value))


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float | None = None
) -> Column:
    """Return ``numerator / denominator`` as a double, or ``default`` if the result is undefined."""
    quotient = F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
    return quotient if default is None else F.coalesce(quotient, F.lit(default))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or zero if the denominator is zero."""
    return safe_divide(_to_column(numerator) * 100, denominator, default=0.0)


def divide_and_round(
    numerator: Column | str, count: Column | str, scale: int = 2
) -> Column:
    """Divide an integer or decimal by ``count`` and round to ``scale`` places, half away from zero.

    Floating-point error can push a quotient across a rounding boundary, so this uses decimal division
    to sixteen places. The result is null if ``count`` is zero.
    """
    return F.round(
        F.try_divide(_to_column(numerator).try_cast(_DECIMAL_TYPE), count), scale
    ).cast("double")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
