"""Predict segment membership from the sites and assets a user views.

Labelled users determine a membership rate for every site and asset. These rates are aggregated into a few
features per user, and a logistic regression maps the features to a probability. The model is a table with
one row per asset plus a few coefficients, so its size is independent of the number of users.

The input is `visits`: distinct rows of `user_id`, `site` and `asset_id`, with the user's `known` label
(1 or 0) if it can be used for training, and null otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.versioned import VersionedTable

FEATURES = ("site_leaning", "site_evidence", "asset_evidence")

# Weight, in users, of the prior that smooths an asset's rate toward its site's rate.
ASSET_PRIOR_USERS = 50

# Floating-point sums depend on row order. Rounding keeps probabilities reproducible across runs.
PROBABILITY_DIGITS = 6

# Number of score bins used to compute the area under the ROC curve.
SCORE_STEPS = 100_000


def count_labels(visits: DataFrame) -> DataFrame:
    """Count labelled `users` and the `members` among them, per site (null `asset_id`) and per asset."""
    asset_labels = visits.filter("known IS NOT NULL").select(
        "user_id", "known", "site", "asset_id"
    )
    site_labels = asset_labels.drop("asset_id").distinct()
    return (
        asset_labels.unionByName(site_labels, allowMissingColumns=True)
        .groupBy("site", "asset_id")
        .agg(count("*").alias("users"), F.sum("known").alias("members"))
    )


def build_user_features(visits: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Return one row per user with the user-level columns, the `FEATURES` and the mean site rate as `baseline`.

    Uses leave-one-out encoding: a user's own label is excluded from the counts to prevent target leakage.
    """
    user_cols = [name for name in visits.columns if name not in ("site", "asset_id")]
    site_counts = label_counts.filter("asset_id IS NULL").selectExpr(
        "site", "users AS site_users", "members AS site_members"
    )
    prior = ASSET_PRIOR_USERS
    visit_rates = (
        visits.join(site_counts, "site", "left")
        .join(label_counts, ["site", "asset_id"], "left")
        .fillna(0, ["site_users", "site_members", "users", "members"])
        .withColumns(
            {
                "own": expr("coalesce(known, 0)"),
                "counted": expr("int(known IS NOT NULL)"),
            }
        )
        .withColumn(
            "site_rate", expr("(site_members - own + 1) / (site_users - counted + 2)")
        )
        .withColumn(
            "asset_rate",
            expr(
                f"(members - own + {prior} * site_rate) / (users - counted + {prior})"
            ),
        )
    )
    user_site_stats = visit_rates.groupBy(*user_cols, "site").agg(
        expr("max(site_rate) AS site_rate"),
        expr("count(*) AS assets"),
        expr("sum(asset_rate - site_rate) AS asset_lift"),
    )
    return (
        user_site_stats.withColumn("log_odds", expr("ln(site_rate / (1 - site_rate))"))
        .groupBy(*user_cols)
        .agg(
            expr("avg(site_rate) AS baseline"),
            expr("avg(log_odds) AS site_leaning"),
            expr("sum(assets * log_odds) / sqrt(sum(assets)) AS site_evidence"),
            expr("sum(asset_lift) / sqrt(sum(assets)) AS asset_evidence"),
        )
    )


class MembershipModel:
    """Label counts and a regression model, stored in one version so they are replaced together."""

    def __init__(self, table: VersionedTable) -> None:
        self._table = table

    def fit(self, visits: DataFrame) -> DataFrame:
        """Train on the known labels, save the model and return the features of all users."""
        model_name = f"regression-{uuid4().hex[:12]}"
        version = self._table.stage(
            count_labels(visits), notes={"regression": model_name}
        )
        features = materialize(
            build_user_features(visits, self._table.read(version=version))
        )
        # Add one all-zero example per class so the fit is defined even when a class is missing.
        pseudo_examples = visits.sparkSession.range(2, numPartitions=1).selectExpr(
            "id", *["0D" for _ in FEATURES]
        )
        training_df = (
            features.filter("known IS NOT NULL")
            .select("known", *FEATURES)
            .union(pseudo_examples)
        )
        # With so few features, IRLS converges in a few passes, whereas a gradient-based solver needs dozens.
        regression = GeneralizedLinearRegression(
            family="binomial",
            labelCol="known",
            predictionCol="probability",
            regParam=1e-3,
            tol=1e-3,
        )
        regression.fit(_with_feature_vector(training_df)).save(
            f"{self._table.path}/{model_name}"
        )
        self._table.publish(version)
        return features

    def features(self, visits: DataFrame) -> DataFrame:
        """Build features for users who were not in the saved model's training set."""
        return build_user_features(
            visits.withColumn("known", lit(None).cast("int")), self._table.read()
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add each user's membership `probability`, as predicted by the saved model."""
        model = GeneralizedLinearRegressionModel.load(
            f"{self._table.path}/{self._table.notes()['regression']}"
        )
        predictions = model.transform(_with_feature_vector(features)).drop("features")
        return predictions.withColumn(
            "probability", F.round("probability", PROBABILITY_DIGITS)
        )


def evaluate_predictions(
    predictions: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Compute `users`, `mean_squared_error` and the area under the ROC curve (`auc`) for each score column."""
    score_bins = (
        predictions.unpivot(label_col, list(score_cols), "scorer", "score")
        .groupBy("scorer", F.round(col("score") * SCORE_STEPS).alias("step"))
        .agg(
            expr(f"sum({label_col}) AS members"),
            expr(f"sum(1 - {label_col}) AS others"),
            expr(f"sum(pow(score - {label_col}, 2)) AS squared_error"),
        )
    )
    negatives_below = (
        F.sum("others").over(Window.partitionBy("scorer").orderBy("step"))
        - col("others") / 2
    )
    return (
        score_bins.withColumn("outranked", negatives_below)
        .groupBy("scorer")
        .agg(
            expr("sum(members + others) AS users"),
            expr("sum(squared_error) / sum(members + others) AS mean_squared_error"),
            expr(
                "try_divide(sum(members * outranked), double(sum(members)) * sum(others)) AS auc"
            ),
        )
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn("features", array_to_vector(array(*FEATURES)))
