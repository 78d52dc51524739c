"""Predicates and mappings for coded discharge values. Matching is case-sensitive, and null never matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.columns import SEVERITY_LABELS, UNKNOWN


def went_home(disposition: str) -> Column:
    return F.col(disposition) == "Home or Self Care"


def went_to_nursing(disposition: str) -> Column:
    return F.col(disposition).contains("Skilled Nursing")


def went_to_hospital(disposition: str) -> Column:
    return F.col(disposition).contains("Hospital")


def died(disposition: str) -> Column:
    return F.col(disposition) == "Expired"


def is_emergency(admission_type: str) -> Column:
    return F.col(admission_type) == "Emergency"


def is_urgent(admission_type: str) -> Column:
    return F.col(admission_type) == "Urgent"


def is_elective(admission_type: str) -> Column:
    return F.col(admission_type) == "Elective"


def came_through_ed(indicator: str) -> Column:
    return F.col(indicator) == "Y"


def is_extreme(severity_column: str) -> Column:
    return F.col(severity_column) == SEVERITY_LABELS[-1]


def severity_to_rank(severity_column: str) -> Column:
    """Map a severity label to a rank from 1 (Minor) to 4 (Extreme), or 0 if it is null or unrecognised."""
    return F.coalesce(
        F.array_position(F.lit(list(SEVERITY_LABELS)), F.col(severity_column)), F.lit(0)
    ).cast("int")


def rank_to_severity(rank: Column) -> Column:
    """Map a rank to its severity label, treating 0 as the lowest severity."""
    return F.element_at(F.lit(list(SEVERITY_LABELS)), F.greatest(rank, F.lit(1)))


def coalesce_unknown(column: str) -> Column:
    return F.coalesce(column, F.lit(UNKNOWN))
