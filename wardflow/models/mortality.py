"""Predict in-hospital mortality with a logistic regression on features of the patient's condition."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.columns import RECORD_ID
from wardflow.functions.arithmetic import safe_divide
from wardflow.functions.clinical import died
from wardflow.models.features import build_feature_columns, with_features
from wardflow.sources.scratch import pin

# Disposition, length of stay and amounts depend on the outcome, so they are excluded to avoid target leakage.
INPUTS = (
    "age",
    "sex",
    "admission",
    "emergency_department",
    "diagnosis",
    "procedure",
    "case_group",
    "severity",
    "mortality_risk",
)

# Prior variance of a category's log odds. Regularizes rare codes so that one death does not inflate their risk.
_PRIOR_VARIANCE = 0.1


@dataclass(frozen=True)
class MortalityModel:
    """A fitted regression, or None unless training saw both classes, in which case every risk is ``base_rate``."""

    regression: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def fit(
        cls, silver_df: DataFrame, max_iter: int = 100, tolerance: float = 1e-4
    ) -> "MortalityModel":
        """Train on encounters with a known disposition, aggregating identical examples into one weighted row.

        Training stops when the loss converges within ``tolerance``, or after ``max_iter`` iterations.
        """
        labeled_df = silver_df.select(
            *build_feature_columns(INPUTS),
            died("patient_disposition").cast("int").alias("label")
        )
        train_df = pin(
            labeled_df.dropna(subset="label").groupBy(*INPUTS, "label").count()
        )
        row_count, death_count = train_df.selectExpr(
            "zeroifnull(sum(count))", "zeroifnull(sum(count * label))"
        ).first()
        base_rate = (death_count + 1) / (row_count + 2)
        if death_count in (0, row_count):
            return cls(None, base_rate)
        penalty = 1 / (row_count * _PRIOR_VARIANCE)
        estimator = LogisticRegression(
            weightCol="count",
            regParam=penalty,
            standardization=False,
            maxIter=max_iter,
            tol=tolerance,
        )
        return cls(estimator.fit(with_features(train_df, INPUTS)), base_rate)

    def score(self, silver_df: DataFrame) -> DataFrame:
        """Return each encounter's predicted mortality ``risk`` and observed outcome (``expired``)."""
        expired = F.coalesce(died("patient_disposition"), F.lit(False)).alias("expired")
        if self.regression is None:
            return silver_df.select(
                RECORD_ID, expired, F.lit(self.base_rate).alias("risk")
            )
        scored_df = self.regression.transform(
            with_features(
                silver_df.select(RECORD_ID, expired, *build_feature_columns(INPUTS)),
                INPUTS,
            )
        )
        return scored_df.select(
            RECORD_ID, "expired", vector_to_array("probability")[1].alias("risk")
        )


def report(scored_df: DataFrame, decimals: int = 6) -> DataFrame:
    """Return one row with the ROC AUC, the mean predicted risk and the observed death rate.

    The AUC is computed from a histogram of risks, whose size is bounded regardless of the row count.
    Risks that are equal when rounded to ``decimals`` places count as ties.
    """
    histogram_df = scored_df.groupBy(F.round("risk", decimals).alias("level")).agg(
        F.count_if("expired").cast("double").alias("deaths"),
        F.count_if(~F.col("expired")).cast("double").alias("survivors"),
        F.sum("risk").alias("risk"),
    )
    survivors_below = (
        F.sum("survivors").over(Window.orderBy("level")) - F.col("survivors") / 2
    )
    deaths = F.sum("deaths")
    survivors = F.sum("survivors")
    return histogram_df.withColumn("outranked", survivors_below).agg(
        safe_divide(
            F.sum(F.col("deaths") * F.col("outranked")), deaths * survivors
        ).alias("area_under_curve"),
        safe_divide(F.sum("risk"), deaths + survivors).alias("mean_risk"),
        safe_divide(deaths, deaths + survivors).alias("death_rate"),
    )
