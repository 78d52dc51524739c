"""Feature engineering for the encounter models."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.parsing import whole_number

# Map feature names to their Silver source columns, for numeric codes and text categories respectively.
_CODE_COLUMNS = {
    "case_group": "apr_drg_code",
    "diagnosis": "ccs_diagnosis_code",
    "procedure": "ccs_procedure_code",
    "severity": "apr_severity_of_illness_code",
    "year": "discharge_year",
}
_CATEGORY_COLUMNS = {
    "admission": "type_of_admission",
    "age": "age_group",
    "emergency_department": "emergency_department_indicator",
    "facility": "facility_id",
    "mortality_risk": "apr_risk_of_mortality",
    "sex": "gender",
}

_NUM_HASHED_FEATURES = 2**15


def build_feature_columns(feature_names: Sequence[str]) -> list[Column]:
    """Build the named features from Silver columns. All are categorical strings except the log-scaled ``stay``."""
    return [_build_feature_column(name).alias(name) for name in feature_names]


def get_source_columns(feature_names: Sequence[str]) -> list[str]:
    """Return the Silver columns that the given features are derived from."""
    return sorted(
        {
            (_CODE_COLUMNS | _CATEGORY_COLUMNS).get(name, "length_of_stay")
            for name in feature_names
        }
    )


def with_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Hash the feature columns into a single ``features`` vector.

    The vector has a fixed size, so no category vocabulary is collected. Nulls are ignored, and an
    unseen category almost always hashes to a feature with zero weight.
    """
    return FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(feature_names),
        outputCol="features",
    ).transform(df)


def _build_feature_column(name: str) -> Column:
    if name in _CODE_COLUMNS:
        return whole_number(_CODE_COLUMNS[name]).cast("string")
    if name in _CATEGORY_COLUMNS:
        return F.lower(F.trim(_CATEGORY_COLUMNS[name]))
    stay = F.col("length_of_stay")
    stay_features = {
        "stay": F.when(stay >= 0, F.log(F.greatest(stay, F.lit(1)))),
        "stay_unknown": F.when(stay.isNull() | (stay < 0), "yes"),
    }
    return stay_features[name]
