"""Plan properties: no Python evaluation in relational plans, and results
that do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from churnwise.plans import analytics, nightly
from churnwise.sources.feeds import Feeds, load_feeds
from tests.compare import rows_of
from tests.conftest import data_dir

JOBS = [
    nightly.executive_dashboard, nightly.customer_risk_summary, nightly.new_interventions,
    nightly.at_risk_customers, analytics.backfill_risk_trend, analytics.risk_by_segment,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_features_do_not_depend_on_partitioning(spark):
    feeds = load_feeds(spark, data_dir("sf0.01"))

    def shuffled(n: int) -> Feeds:
        return Feeds(
            customers=feeds.customers.repartition(n), transactions=feeds.transactions.repartition(n),
            activity=feeds.activity.repartition(n), tickets=feeds.tickets.repartition(n),
        )

    one = nightly.nightly_features(shuffled(1)).collect()
    many = nightly.nightly_features(shuffled(13)).collect()
    assert rows_of(one) == rows_of(many)


def test_surrogate_ids_are_dense_and_partition_independent(spark):
    from churnwise.plans import ingest

    ids = ingest.assign_surrogate_keys(spark, data_dir("sf0.01"))
    rows = {r["activity_id"]: r["activity_sk"] for r in ids.collect()}
    assert sorted(rows.values()) == list(range(1001, 1001 + len(rows)))

    from churnwise.operators.keys import assign_surrogate_keys

    keys = spark.createDataFrame([(f"k{i}",) for i in range(500)], "k string")
    one = {r["k"]: r["sk"] for r in assign_surrogate_keys(keys.repartition(1), ["k"], "sk").collect()}
    many = {r["k"]: r["sk"] for r in assign_surrogate_keys(keys.repartition(9), ["k"], "sk").collect()}
    assert one == many and sorted(one.values()) == list(range(1, 501))


def test_at_risk_limit_keeps_the_top_of_the_order(spark):
    from churnwise.operators import reports

    features = nightly.nightly_features(load_feeds(spark, data_dir("sf0.01")))
    full = reports.at_risk_customers(features).orderBy("position").collect()
    top = reports.at_risk_customers(features, limit=25).orderBy("position").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in full[:25]]
    scores = [r["churn_risk_score"] for r in full]
    assert scores == sorted(scores, reverse=True)
