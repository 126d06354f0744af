"""Models on a small learnable table, evaluation against brute force, and
the persistence round trip."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark import Broadcast, SparkContext

from sitescope.functions.rules import CLASSES
from sitescope.ml import evaluation, models
from sitescope.ml.forest_votes import DepthVotes
from sitescope.ml.models import (PROB_COLUMNS, BoostedSuccessModel, ForestSuccessModel,
                                 stratified_folds, tune_forest)

FEATURES = ("f1", "f2", "f3")


@pytest.fixture(scope="module")
def learnable(spark):
    """Labels are a function of f1 and f2 (f3 is noise); some inputs missing."""
    rng = random.Random(1)
    rows = []
    for i in range(900):
        f1, f2, f3 = rng.random(), rng.random(), rng.random()
        label = CLASSES[2] if f1 + f2 > 1.3 else CLASSES[1] if f1 > 0.5 else CLASSES[0]
        if i % 50 == 0:
            f3 = None
        rows.append((i, f1, f2, f3, label, "test" if i % 5 == 0 else "train"))
    return spark.createDataFrame(rows, "competitor_id long, f1 double, f2 double, f3 double, "
                                       "success_label string, split string")


def _majority_share(df):
    counts = Counter(r.success_label for r in df.select("success_label").collect())
    return max(counts.values()) / sum(counts.values())


def test_boosted_model_learns_and_round_trips(spark, learnable, tmp_path):
    train = learnable.where("split = 'train'")
    test = learnable.where("split = 'test'")
    model = BoostedSuccessModel.fit(train, FEATURES, rounds=15, depth=3)
    preds = model.predict(test).collect()
    for r in preds:
        probs = [r[c] for c in PROB_COLUMNS]
        assert all(0 <= p <= 1 for p in probs)
        assert sum(probs) == pytest.approx(1.0, abs=1e-9)
        best = max(range(3), key=lambda k: (probs[k], -k))
        assert r.predicted_label == CLASSES[best]
    acc = sum(r.predicted_label == r.success_label for r in preds) / len(preds)
    assert acc > _majority_share(test)

    codes = spark.createDataFrame([(1, 0), (7, 1)], "business_type_id long, business_type_encoded int")
    model.save(spark, str(tmp_path / "boosted"), {"category_codes": codes})
    again = BoostedSuccessModel.load(spark, str(tmp_path / "boosted"))
    assert spark.read.parquet(str(tmp_path / "boosted" / "category_codes")).count() == 2
    a = {r.competitor_id: (r.predicted_label, r.successful_prob) for r in preds}
    b = {r.competitor_id: (r.predicted_label, r.successful_prob) for r in again.predict(test).collect()}
    assert a == b
    imp = model.feature_importances()
    assert set(imp) == set(FEATURES) and all(v >= 0 for v in imp.values())
    assert imp["f1"] > imp["f3"]


def test_forest_learns(spark, learnable, tmp_path):
    train = learnable.where("split = 'train'")
    test = learnable.where("split = 'test'")
    model = ForestSuccessModel.fit(train, FEATURES, trees=20, depth=6)
    preds = model.predict(test).collect()
    for r in preds:
        assert sum(r[c] for c in PROB_COLUMNS) == pytest.approx(1.0, abs=1e-9)
    acc = sum(r.predicted_label == r.success_label for r in preds) / len(preds)
    assert acc > _majority_share(test)
    model.save(spark, str(tmp_path / "forest"))
    again = ForestSuccessModel.load(spark, str(tmp_path / "forest"))
    assert [r.successful_prob for r in again.predict(test).orderBy("competitor_id").collect()] == \
        [r.successful_prob for r in model.predict(test).orderBy("competitor_id").collect()]


def test_assemble_names_missing_features(spark, learnable):
    model = BoostedSuccessModel(("f1", "absent"), {"f1": 0.0, "absent": 0.0}, [], {})
    with pytest.raises(ValueError, match="absent"):
        model.predict(learnable)


def test_stratified_folds_are_balanced(spark, learnable):
    folds = stratified_folds(learnable, "success_label", "competitor_id", 3).collect()
    per = Counter((r.success_label, r.fold) for r in folds)
    for label in CLASSES:
        sizes = [per[(label, f)] for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_tuning_marks_one_winner(spark, learnable):
    train = learnable.where("split = 'train'")
    grid = [(10, 3, 1), (10, 6, 1), (20, None, 4)]
    rows, model = tune_forest(train, FEATURES, grid=grid, parallelism=2)
    assert len(rows) == 3 and sum(r[4] for r in rows) == 1
    best = max(rows, key=lambda r: r[3])
    assert [r for r in rows if r[4]][0][3] == best[3]
    assert model.model.getNumTrees == [r for r in rows if r[4]][0][0]


def test_tuning_holds_few_nodes_at_a_time(spark, learnable, monkeypatch):
    """Trees pass through the driver in small steps, and the steps change no score."""
    held = []

    def voters(nodes, depths):
        held.append(nodes["tree"].nunique())
        return DepthVotes(nodes, depths)

    monkeypatch.setattr(models, "DepthVotes", voters)
    found = []
    for nodes in (models.HELD_NODES, 1000):
        monkeypatch.setattr(models, "HELD_NODES", nodes)
        held.clear()
        found.append(tune_forest(learnable, FEATURES, grid=[(4, 3, 1)], folds=2)[0])
    assert found[0] == found[1] and held == [2] * 4


def test_tuning_shares_out_the_nodes_of_one_step_at_a_time(spark, learnable, monkeypatch):
    """Steps that grow side by side take turns to hold their nodes on the driver."""
    held, most = set(), []
    share, destroy = SparkContext.broadcast, Broadcast.destroy

    def shared(context, value):
        out = share(context, value)
        if isinstance(value, DepthVotes):
            held.add(id(out))
            most.append(len(held))
        return out

    def destroyed(variable, blocking=False):
        held.discard(id(variable))
        destroy(variable, blocking)

    monkeypatch.setattr(SparkContext, "broadcast", shared)
    monkeypatch.setattr(Broadcast, "destroy", destroyed)
    monkeypatch.setattr(models, "HELD_NODES", 1000)
    tune_forest(learnable, FEATURES, grid=[(4, 3, 1)], folds=2, parallelism=2)
    assert len(most) == 4 and max(most) == 2 and not held


def test_classification_report_matches_brute_force(spark):
    rng = random.Random(3)
    pairs = [(rng.choice(CLASSES), rng.choice(CLASSES[:2])) for _ in range(300)]
    df = spark.createDataFrame(pairs, "t string, p string")
    got = {r.label: r for r in evaluation.classification_report(df, "t", "p").collect()}
    for c in CLASSES:
        tp = sum(1 for t, p in pairs if t == c and p == c)
        pred = sum(1 for _, p in pairs if p == c)
        sup = sum(1 for t, _ in pairs if t == c)
        prec = tp / pred if pred else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        assert (got[c].precision, got[c].recall, got[c].f1, got[c].support) == \
            pytest.approx((prec, rec, f1, sup))
    assert got["macro avg"].support == 300
    assert got["macro avg"].f1 == pytest.approx(sum(got[c].f1 for c in CLASSES) / 3)
    acc = evaluation.accuracy(df, "t", "p").first()
    assert acc.pairs == 300 and acc.correct == sum(t == p for t, p in pairs)


def test_accuracy_of_no_pairs_is_null(spark):
    df = spark.createDataFrame([], "t string, p string")
    row = evaluation.accuracy(df, "t", "p").first()
    assert row.pairs == 0 and row.accuracy is None


def test_label_counts_shares_sum_to_one(spark, learnable):
    from sitescope.plans.features import label_counts

    rows = label_counts(learnable, "success_label", "n").collect()
    assert sum(r.share for r in rows) == pytest.approx(1.0)
    assert sum(r.n for r in rows) == 900
