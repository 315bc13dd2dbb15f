"""Shape of the physical plans: the work stays JVM-side and no card is
processed by one task."""

import re

from cardsentry.plans import evaluation, features


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_specs(plan: str) -> list[str]:
    return re.findall(r"Window \[.*?\], \[(.*?)\], \[(.*?)\]", plan)


def test_feature_plan_has_no_python_and_no_cartesian_product(spark, sf001):
    plan = physical_plan(features.feature_rows(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_feature_windows_never_partition_by_card_alone(spark, sf001):
    specs = window_specs(physical_plan(features.feature_rows(spark, sf001)))
    assert specs
    for partition, order in specs:
        # Row-level windows are per (card, hour bucket); per-card windows run
        # only over the per-bucket summary, ordered by the bucket.
        assert "_bucket" in partition or "_bucket" in order, (partition, order)
        assert "customer_id" not in partition


def test_threshold_sweep_does_not_expand_rows(spark, sf001):
    plan = physical_plan(evaluation.threshold_sweep(spark, sf001))
    assert "Expand" not in plan and "Generate" not in plan
