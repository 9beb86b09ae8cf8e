from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from crowdgauge.operators.membership_model import MembershipModel
from crowdgauge.plans.common_sql import SITE_VIEWS
from crowdgauge.plans.planning import predict_segment_membership
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.versioned import VersionedTable, load
from tests.awkward_tables import generate_edge_case_tables
from tests.warehouse import collect_dicts, write_tables

VIEWERS = f"""
    SELECT user_id, CASE p.gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS label, list(DISTINCT site) AS sites,
           CASE WHEN label IS NULL THEN 'score' WHEN user_id % 5 = 0 THEN 'test' ELSE 'train' END AS fold
    FROM {SITE_VIEWS} LEFT JOIN user_profiles p USING (user_id) GROUP BY user_id, label"""


def compute_auc_and_mse(scores, labels):
    """Return the area under the ROC curve and the mean squared error."""
    scores = np.array(scores)
    labels = np.array(labels)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives), ((scores - labels) ** 2).mean()


def test_model_performs_as_well_as_site_baseline_on_holdout(spark, warehouse, output):
    viewers = warehouse.rows(VIEWERS)
    predictions = {
        row["user_id"]: row
        for row in collect_dicts(
            predict_segment_membership(spark, warehouse.path, output)
        )
    }
    assert {user: (row["fold"], row["label"]) for user, row in predictions.items()} == {
        row["user_id"]: (row["fold"], row["label"]) for row in viewers
    }
    assert all(0 <= row["probability"] <= 1 for row in predictions.values())

    holdout = [row for row in viewers if row["fold"] == "test"]
    labels = [row["label"] for row in holdout]
    if min(labels.count(0), labels.count(1)) < 200:
        return
    counts = Counter(
        (site, row["label"])
        for row in viewers
        if row["fold"] == "train"
        for site in row["sites"]
    )
    baseline_scores = [
        fmean(
            (counts[s, 1] + 1) / (counts[s, 0] + counts[s, 1] + 2) for s in row["sites"]
        )
        for row in holdout
    ]
    baseline_metrics = compute_auc_and_mse(baseline_scores, labels)
    model_metrics = compute_auc_and_mse(
        [predictions[row["user_id"]]["probability"] for row in holdout], labels
    )
    assert model_metrics[0] >= baseline_metrics[0] - 0.03
    assert model_metrics[1] <= baseline_metrics[1] + 0.01
    stored_metrics = {
        row.scorer: (row.auc, row.mean_squared_error)
        for row in load(spark, f"{output}/quality").collect()
    }
    assert stored_metrics == {
        "probability": pytest.approx(model_metrics, abs=1e-3),
        "baseline": pytest.approx(baseline_metrics, abs=1e-3),
    }


def test_holdout_labels_and_declared_genders_do_not_leak_into_model(
    spark, awkward, tmp_path
):
    tables = generate_edge_case_tables()
    flipped = {"M": "F", "F": "M"}
    tables["user_profiles"] = [
        (user, age, flipped.get(gender) if user % 5 == 0 else gender)
        for user, age, gender in tables["user_profiles"]
    ]
    tables["page_views"] = [
        (asset, user, None, None, *times)
        for asset, user, _, _, *times in tables["page_views"]
    ]

    before, after = (
        dict(
            predict_segment_membership(spark, dataset.path)
            .select("user_id", "probability")
            .collect()
        )
        for dataset in (awkward, write_tables(tmp_path, **tables))
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_stored_model_scores_unseen_sites_and_assets(spark, awkward, output):
    predict_segment_membership(spark, awkward.path, output)
    model = MembershipModel(VersionedTable(spark, f"{output}/model"))
    rows = [(1, "site1", 12345), (2, "new site", 54321)]
    visits = constant_table(spark, rows, "user_id bigint, site string, asset_id bigint")
    assert (
        model.score(model.features(visits))
        .filter("probability BETWEEN 0.01 AND 0.99")
        .count()
        == 2
    )
