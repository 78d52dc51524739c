"""Parse typed values from raw strings. Unparseable input becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.keys import quoted

# Hospitals report every stay of 120 days or more with this value.
CAPPED_STAY_TEXT = "120 +"
CAPPED_STAY_DAYS = 120

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def whole_number(column: str) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces."""
    return F.expr(_parse_integer_sql(quoted(column)))


def amount(column: str) -> Column:
    """Parse a monetary amount, keeping only digits, '.' and '-': '(45.00)' becomes 45, '1e5' becomes 15."""
    return F.expr(_number(f"regexp_replace({quoted(column)}, '[^0-9.-]', '')"))


def strict_amount(column: str) -> Column:
    """Parse a monetary amount, stripping only '$' and ',': '(45.00)' becomes null, '1e5' becomes 100000."""
    cleaned_sql = f"regexp_replace({quoted(column)}, '[$,]', '')"
    return F.expr(
        f"CASE WHEN {cleaned_sql} RLIKE r'{_DECIMAL_PATTERN}' THEN {_number(cleaned_sql)} END"
    )


def stay_days(column: str) -> Column:
    """Parse the length of stay in days, mapping the capped value '120 +' to its lower bound."""
    column_sql = quoted(column)
    return F.expr(
        f"if(trim({column_sql}) = '{CAPPED_STAY_TEXT}', {CAPPED_STAY_DAYS}, {_parse_integer_sql(column_sql)})"
    )


def gender_word(column: str) -> Column:
    """Map the codes M and F to Male and Female, leaving other values unchanged."""
    raw_value = F.col(quoted(column))
    code = F.trim(raw_value)
    return (
        F.when(code.isin("M", "m"), "Male")
        .when(code.isin("F", "f"), "Female")
        .otherwise(raw_value)
    )


def gender_code(column: str) -> Column:
    """Normalise a gender code or word to M or F, ignoring case. All other values, including null, become U."""
    is_male, is_female = (
        F.col(quoted(column)).rlike(rf"(?i)\A *{pattern} *\z")
        for pattern in ("m(ale)?", "f(emale)?")
    )
    return F.when(is_male, "M").when(is_female, "F").otherwise("U")


def _parse_integer_sql(value_sql: str) -> str:
    return f"CASE WHEN {value_sql} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({value_sql} AS int) END"


def _number(value_sql: str) -> str:
    # Adding zero normalises -0.0 to 0.0, so that equal amounts also have equal fingerprints.
    return f"try_cast({value_sql} AS double) + 0D"
