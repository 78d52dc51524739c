"""Model the cost drivers of an encounter with a ridge regression on log costs."""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.columns import RECORD_ID
from wardflow.models.features import build_feature_columns, with_features
from wardflow.sources.scratch import pin

INPUT_FEATURES = (
    "case_group",
    "severity",
    "stay",
    "stay_unknown",
    "admission",
    "facility",
    "year",
)

_RIDGE_PENALTY = 1e-3
_ALL_INPUTS = "all"


@dataclass(frozen=True)
class CostModel:
    """A fitted regression (None without training data) and the min, mean and max of its log-cost labels."""

    regression: LinearRegressionModel | None
    lowest: float | None
    mean: float | None
    highest: float | None
    extrapolate: bool = False

    @classmethod
    def fit(cls, silver_df: DataFrame, extrapolate: bool = False) -> "CostModel":
        """Train on encounters with positive costs.

        Encounters with identical features are aggregated into one weighted row. This preserves the
        least-squares solution and lets the solver iterate over far fewer rows on a large table.

        extrapolate: allow predictions outside the training range, such as from a mistyped length of stay.
        """
        labeled_df = silver_df.select(
            *build_feature_columns(INPUT_FEATURES), _log_costs().alias("label")
        ).dropna(subset="label")
        train_df = pin(
            labeled_df.groupBy(*INPUT_FEATURES).agg(
                F.avg("label").alias("label"), F.count("*").alias("weight")
            )
        )
        label_stats = train_df.selectExpr(
            "min(label)", "sum(label * weight) / sum(weight)", "max(label)"
        ).first()
        if label_stats[0] is None:
            return cls(None, *label_stats)
        estimator = LinearRegression(
            weightCol="weight", regParam=_RIDGE_PENALTY, solver="l-bfgs", tol=1e-4
        )
        return cls(
            estimator.fit(with_features(train_df, INPUT_FEATURES)),
            *label_stats,
            extrapolate
        )

    def predict(self, silver_df: DataFrame) -> DataFrame:
        """Return ``actual_costs`` and ``predicted_costs`` for each encounter."""
        scored_df = self._scored(
            silver_df.select(
                RECORD_ID, "total_costs", *build_feature_columns(INPUT_FEATURES)
            )
        )
        return scored_df.selectExpr(
            RECORD_ID,
            "total_costs AS actual_costs",
            "exp(prediction) AS predicted_costs",
        )

    def report(self, silver_df: DataFrame) -> DataFrame:
        """Evaluate the model on held-out encounters, on the log-cost scale.

        Returns one row per ``input`` feature and one for 'all'. ``influence`` is the standard deviation
        of the feature's contribution to the predictions. The 'all' row also has the model's RMSE
        (``error``) and the RMSE of always predicting the training mean (``baseline_error``).
        """
        eval_df = silver_df.select(
            *build_feature_columns(INPUT_FEATURES), _log_costs().alias("label")
        )
        active_input = F.col("input")
        is_all_inputs = F.col("input") == _ALL_INPUTS
        masked_df = eval_df.withColumn(
            "input", F.explode(F.lit([_ALL_INPUTS, *INPUT_FEATURES]))
        ).withColumns(
            {
                name: F.when(is_all_inputs | (active_input == name), F.col(name))
                for name in INPUT_FEATURES
            }
        )

        def rmse(prediction: Column) -> Column:
            return F.sqrt(
                F.avg(F.when(is_all_inputs, (prediction - F.col("label")) ** 2))
            )

        return (
            self._scored(masked_df)
            .groupBy("input")
            .agg(
                F.stddev_pop("unbounded").alias("influence"),
                rmse(F.col("prediction")).alias("error"),
                rmse(F.lit(self.mean)).alias("baseline_error"),
            )
        )

    def _scored(self, df: DataFrame) -> DataFrame:
        """Add the raw log-cost estimate (``unbounded``) and the ``prediction``, clipped unless extrapolating."""
        if self.regression is None:
            return df.withColumns(
                dict.fromkeys(["unbounded", "prediction"], F.lit(None).cast("double"))
            )
        scored_df = self.regression.transform(
            with_features(df, INPUT_FEATURES)
        ).withColumnRenamed("prediction", "unbounded")
        clipped = F.least(
            F.greatest("unbounded", F.lit(self.lowest)), F.lit(self.highest)
        )
        return scored_df.withColumn(
            "prediction", F.col("unbounded") if self.extrapolate else clipped
        )


def _log_costs() -> Column:
    """Return the log of total costs, or null unless they are positive and finite."""
    return F.when(F.col("total_costs") < float("inf"), F.log("total_costs"))
