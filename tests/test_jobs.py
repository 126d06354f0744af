"""The model jobs from training to the merged fact table, on a fresh warehouse."""

from __future__ import annotations

import pytest

from sitescope import jobs
from sitescope.ml.models import PROB_COLUMNS


def test_train_predict_score_and_merge(spark, small_dir):
    metrics = jobs.train_success_model(spark, small_dir).first()
    held_out = jobs.fit_gradient_boosting(spark, small_dir).collect()
    assert len(held_out) == metrics.test_rows and metrics.train_rows > metrics.test_rows
    right = sum(r.success_label == r.predicted_label for r in held_out)
    assert metrics.accuracy == pytest.approx(right / len(held_out))

    properties = jobs.predict_properties(spark, small_dir).collect()
    for r in properties:
        assert sum(r[c] for c in PROB_COLUMNS) == pytest.approx(1, abs=1e-9)

    merged = jobs.merge_rescored_fact(spark, small_dir).collect()
    assert {r.property_id for r in merged} == {r.property_id for r in properties}
    rescored = {r.property_id for r in jobs.rescore_no_competitor_clipped(spark, small_dir).collect()}
    assert rescored
    for r in merged:
        assert (r.updated_at > r.created_at) == (r.property_id in rescored)
