"""Cast and standardize raw discharge records. Columns missing from a batch are skipped."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.columns import AMOUNT_COLUMNS, RECORD_ID
from wardflow.functions.parsing import (
    amount,
    gender_code,
    gender_word,
    stay_days,
    strict_amount,
    whole_number,
)
from wardflow.operators.reshape import alias_columns, get_existing_columns
from wardflow.settings import CleanseRules

INTEGER_COLUMNS = (
    "discharge_year",
    "operating_certificate_number",
    "birth_weight",
    "ccs_diagnosis_code",
    "ccs_procedure_code",
    "apr_drg_code",
    "apr_mdc_code",
    "apr_severity_of_illness_code",
)


def build_cleansing_exprs(rules: CleanseRules) -> dict[str, Column]:
    """Build the expressions that parse the raw amount, length of stay and gender columns."""
    parse_amount = strict_amount if rules.strict_amounts else amount
    parse_stay = stay_days if rules.read_open_stay else whole_number
    parse_gender = gender_code if rules.gender_as_code else gender_word
    return {
        **{column: parse_amount(column) for column in AMOUNT_COLUMNS},
        "length_of_stay": parse_stay("length_of_stay"),
        "gender": parse_gender("gender"),
    }


def cleanse(
    bronze_df: DataFrame,
    rules: CleanseRules = CleanseRules(),
    only: Collection[str] | None = None,
) -> DataFrame:
    """Parse amounts, length of stay and gender, optionally restricted to ``only``. Other columns are unchanged."""
    exprs = build_cleansing_exprs(rules)
    selected_cols = [column for column in exprs if only is None or column in only]
    return bronze_df.withColumns(
        {
            column: exprs[column]
            for column in get_existing_columns(bronze_df, selected_cols)
        }
    )


def cast_integer_columns(df: DataFrame) -> DataFrame:
    """Parse the year, certificate number, birth weight and code columns as integers."""
    return df.withColumns(
        {
            column: whole_number(column)
            for column in get_existing_columns(df, INTEGER_COLUMNS)
        }
    )


def compare_rules(
    bronze_df: DataFrame, proposed: CleanseRules, current: CleanseRules = CleanseRules()
) -> DataFrame:
    """Return each record's values under the proposed rules, flagging changes to amounts or length of stay."""
    new_exprs = build_cleansing_exprs(proposed)
    old_exprs = build_cleansing_exprs(current)
    new_amounts, old_amounts = (
        F.array(*[exprs[column] for column in AMOUNT_COLUMNS])
        for exprs in (new_exprs, old_exprs)
    )
    return bronze_df.select(
        RECORD_ID,
        *alias_columns(new_exprs),
        (new_amounts != old_amounts).alias("amounts_differ"),
        (~new_exprs["length_of_stay"].eqNullSafe(old_exprs["length_of_stay"])).alias(
            "stay_differs"
        ),
    ).distinct()
