"""Campaign planning jobs: reach optimization and segment membership prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from crowdgauge.functions import sketches
from crowdgauge.functions.segments import DEFAULT_SEGMENTS
from crowdgauge.operators import reach_plans
from crowdgauge.operators.membership_model import MembershipModel, evaluate_predictions
from crowdgauge.sources.scratch import materialize, resolve_output_folder
from crowdgauge.sources.tables import read_site_views, read_table
from crowdgauge.sources.versioned import VersionedTable, overwrite_table


def greedy_reach_plan(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Greedily select the asset with the highest incremental reach at each step."""
    plan = reach_plans.build_greedy_plan(
        read_table(spark, data_dir, "page_views"), "asset_id", steps
    )
    return plan.withColumnRenamed("users", "asset_users")


def approx_greedy_reach_plan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    steps: int = 10,
    target: str = DEFAULT_SEGMENTS["age_18_34"],
) -> DataFrame:
    """Greedily select sites to maximize reach in the target audience, using only sketches.

    Writes one user sketch per site to `sketches`, built from the views that match the `target` predicate.
    """
    views_by_site = read_site_views(spark, data_dir).filter(target).groupBy("site")
    site_sketches = overwrite_table(
        views_by_site.agg(sketches.sketch("user_id").alias("sketch")),
        f"{resolve_output_folder(spark, output)}/sketches",
    )
    return reach_plans.estimate_greedy_plan(site_sketches, "site", steps)


def predict_segment_membership(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each viewer's probability of being male, using a model trained on the views of profiled users.

    One in five labelled users is held out for testing. Writes the fitted model to `model` and its test error to
    `quality`, alongside that of a baseline: the mean share of males on a user's sites.
    """
    folder = resolve_output_folder(spark, output)
    labels = read_table(spark, data_dir, "user_profiles").selectExpr(
        "user_id", "CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS label"
    )
    fold = (
        when(isnull("label"), "score")
        .when(col("user_id") % 5 == 0, "test")
        .otherwise("train")
    )
    visits = (
        read_site_views(spark, data_dir)
        .select("user_id", "site", "asset_id")
        .distinct()
        .join(labels, "user_id", "left")
        .withColumn("fold", fold)
        .withColumn("known", when(col("fold") == "train", col("label")))
    )
    model = MembershipModel(VersionedTable(spark, f"{folder}/model"))
    predictions = model.score(model.fit(materialize(visits)))
    overwrite_table(
        evaluate_predictions(
            predictions.filter("fold = 'test'"), "label", ["probability", "baseline"]
        ),
        f"{folder}/quality",
    )
    return predictions.select("user_id", "fold", "label", "probability")
