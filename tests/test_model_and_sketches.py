"""The learned churn model and the approximate aggregates meet their bounds."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from churnwise.operators import analytics as an
from churnwise.operators import model as ml
from churnwise.plans import analytics, nightly
from churnwise.plans.nightly import conform_feeds
from churnwise.sources.feeds import load_feeds
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_model_ranks_churn_at_least_as_well_as_the_rule(spark, folder):
    path = data_dir(folder)
    train = analytics.label_snapshot_training_set(spark, path).cache()
    model = ml.fit_churn_model(train)
    scored = ml.churn_probability(model, train).join(
        train.select("customer_id", "label", "churn_risk_score"), "customer_id"
    )
    model_auc = ml.auc(scored, "churn_probability")
    rule_auc = ml.auc(scored, "churn_risk_score")
    assert model_auc >= rule_auc, (model_auc, rule_auc)
    # Held out: fit on customers whose id hashes into 70 of 100 buckets,
    # compare on the other 30.
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(100))
    held_model = ml.fit_churn_model(train.where(bucket < 70))
    held = ml.churn_probability(held_model, train.where(bucket >= 70)).join(
        train.select("customer_id", "label", "churn_risk_score"), "customer_id"
    )
    assert ml.auc(held, "churn_probability") >= ml.auc(held, "churn_risk_score")
    out = analytics.churn_probability_model(spark, path)
    stats = out.agg(F.min("churn_probability"), F.max("churn_probability"), F.count("*")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] == nightly.executive_dashboard(spark, path).agg(F.sum("customer_count")).first()[0]


def test_active_customers_estimate_within_bounds(spark):
    path = data_dir("sf0.1")
    sessions = conform_feeds(load_feeds(spark, path)).sessions
    estimate = {r["month"]: r for r in an.active_customers_by_month(sessions).collect()}
    exact = {
        r["month"]: r["n"]
        for r in sessions.where(F.col("customer_id").isNotNull() & F.col("activity_date").isNotNull())
        .groupBy(F.trunc("activity_date", "month").alias("month"))
        .agg(F.countDistinct(F.lower("customer_id")).alias("n"))
        .collect()
    }
    assert set(estimate) == set(exact)
    errors = [abs(estimate[m]["active_customers"] - n) / n for m, n in exact.items()]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_spend_quantiles_rank_within_one_percent(spark):
    path = data_dir("sf0.1")
    features = nightly.nightly_features(load_feeds(spark, path)).cache()
    got = {r["risk_level"]: r for r in an.spend_quantiles_by_band(features).collect()}
    for band, row in got.items():
        values = sorted(
            r[0] for r in features.where(F.col("risk_level") == band).select("avg_monthly_spend").collect()
        )
        n = len(values)
        assert row["customers"] == n
        for q, col in ((0.5, "p50_spend"), (0.9, "p90_spend")):
            lo, hi = bisect.bisect_left(values, row[col]), bisect.bisect_right(values, row[col])
            target = q * n
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n, (band, q)


def test_calibration_bands_cover_every_labelled_customer(spark):
    path = data_dir("sf0.01")
    bands = analytics.churn_model_calibration(spark, path).collect()
    labelled = analytics.label_snapshot_training_set(spark, path).count()
    assert sum(r["customers"] for r in bands) == labelled
    for r in bands:
        assert 0 <= r["band"] <= 9
        assert r["band"] / 10 <= r["mean_probability"] <= (r["band"] + 1) / 10
        assert 0.0 <= r["observed_churn_rate"] <= 1.0
