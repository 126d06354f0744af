"""Job entry points: each takes a session and a raw-feed folder.

A job reads the raw feeds with their declared schemas, builds or reuses the
warehouse tables it depends on, and returns its result as a DataFrame. Build
jobs replace their table on every run; other jobs build a missing upstream
table once and reuse the committed copy afterwards. Outputs live under the
session's warehouse folder (see :mod:`sitescope.sources.store`).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.ml import evaluation, site_features
from sitescope.ml.models import PROB_COLUMNS, BoostedSuccessModel, ForestSuccessModel, tune_forest
from sitescope.ml.site_features import SiteFeatures
from sitescope.operators.joins import sized_broadcast
from sitescope.operators.smote import smote
from sitescope.operators.merge import upsert_newest
from sitescope.operators.ranking import dense_codes, top_k_per_group
from sitescope.operators.sampling import TEST, TRAIN, with_holdout
from sitescope.plans import features as feats
from sitescope.plans import listings as listing_plans
from sitescope.plans import market, places, profiling, quality, scenarios, scoring, views
from sitescope.sources.feeds import FEEDS, feed_path
from sitescope.streaming import feeds as streams
from sitescope.plans import warehouse as wh_plans
from sitescope.sources.store import Warehouse

WAREHOUSE_TABLES = ("categories", "business_types", "dim_demographics", "dim_traffic",
                    "dim_properties", "competitors")


# builders ------------------------------------------------------------------
def _categories(wh: Warehouse) -> DataFrame:
    return wh_plans.build_categories(wh.feed("listings"))


def _business_types(wh: Warehouse) -> DataFrame:
    return wh_plans.build_business_types(wh.feed("competitor_places"),
                                         wh.feed("place_type_taxonomy"), wh.table("categories"))


def _dim_demographics(wh: Warehouse) -> DataFrame:
    return wh_plans.build_demographics(wh.feed("tract_demographics"), wh.feed("tract_areas"))


def _dim_traffic(wh: Warehouse) -> DataFrame:
    return wh_plans.build_traffic(wh.feed("traffic_counts"))


def _dim_properties(wh: Warehouse) -> DataFrame:
    return wh_plans.build_properties(wh.feed("listings"), wh.feed("tract_demographics"),
                                     wh.table("categories"), wh.table("dim_demographics"),
                                     wh.table("dim_traffic"))


def _competitors(wh: Warehouse) -> DataFrame:
    return wh_plans.build_competitors(wh.feed("competitor_places"), wh.feed("tract_areas"),
                                      wh.table("business_types"))


BUILDERS = {
    "categories": _categories,
    "business_types": _business_types,
    "dim_demographics": _dim_demographics,
    "dim_traffic": _dim_traffic,
    "dim_properties": _dim_properties,
    "competitors": _competitors,
}


def open_warehouse(spark: SparkSession, raw_dir: str, root: str | None = None,
                   feeds: Mapping[str, DataFrame] | None = None) -> Warehouse:
    wh = Warehouse(spark, raw_dir, root, feeds)
    for name, builder in BUILDERS.items():
        wh.register(name, builder)
    wh.checkpoint_dir()
    return wh


def _rebuild(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    wh = open_warehouse(spark, raw_dir)
    return wh.write(name, BUILDERS[name](wh))


# warehouse -----------------------------------------------------------------
def build_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category dimension from the listings; replaces the categories table."""
    return _rebuild(spark, raw_dir, "categories")


def build_business_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Business-type dimension from competitor place types and the taxonomy."""
    return _rebuild(spark, raw_dir, "business_types")


def build_demographics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Census-tract dimension; replaces dim_demographics."""
    return _rebuild(spark, raw_dir, "dim_demographics")


def build_traffic(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Traffic dimension; replaces dim_traffic."""
    return _rebuild(spark, raw_dir, "dim_traffic")


def build_properties(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Property dimension; replaces dim_properties."""
    return _rebuild(spark, raw_dir, "dim_properties")


def build_competitors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Competitor table; replaces competitors."""
    return _rebuild(spark, raw_dir, "competitors")


def warehouse_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild all six warehouse tables in dependency order; one row per table
    with its row count. Every table is replaced, so reruns and restarts after
    a stop end in the same state."""
    wh = open_warehouse(spark, raw_dir)
    counts = []
    for name in WAREHOUSE_TABLES:
        written = wh.write(name, BUILDERS[name](wh))
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# views ---------------------------------------------------------------------
def _rollup(wh: Warehouse) -> DataFrame:
    return views.competitor_rollup(wh.table("competitors"))


def _property_view(wh: Warehouse) -> DataFrame:
    return views.property_view(wh.table("dim_properties"), wh.table("dim_traffic"),
                               wh.table("dim_demographics"), _rollup(wh),
                               wh.table("categories"))


def _competitor_view(wh: Warehouse) -> DataFrame:
    return views.competitor_view(wh.table("competitors"), wh.table("business_types"),
                                 wh.table("categories"))


def competitor_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-property competitor count and mean rating, sentiment, age and
    weighted rating."""
    return _rollup(open_warehouse(spark, raw_dir))


def competitor_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Training view: competitors with a known, categorised business type."""
    return _competitor_view(open_warehouse(spark, raw_dir))


def property_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scoring view: every property with traffic, demographics, category and
    competitor summary."""
    return _property_view(open_warehouse(spark, raw_dir))


def property_cost_and_competition(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per property: price per square foot, size class, competitor count and
    their mean weighted rating."""
    wh = open_warehouse(spark, raw_dir)
    return views.property_cost_and_competition(wh.table("dim_properties"), _rollup(wh))




# features ------------------------------------------------------------------
def _competitor_features(wh: Warehouse) -> DataFrame:
    return feats.competitor_features(_competitor_view(wh), wh.feed("tract_areas"))


def _property_features(wh: Warehouse) -> DataFrame:
    return feats.property_features(_property_view(wh))


BUILDERS["competitor_features"] = _competitor_features
BUILDERS["property_features"] = _property_features


def success_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Three-class success label of every competitor in the training view."""
    return feats.success_labels(_competitor_view(open_warehouse(spark, raw_dir)))


def success_label_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Class balance of the success label."""
    labels = success_labels(spark, raw_dir)
    return feats.label_counts(labels, "success_label", "competitor_count")


def competitor_spending(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spending measure matching each training competitor's category."""
    return feats.competitor_spending(_competitor_view(open_warehouse(spark, raw_dir)))


def property_spending(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tract spending measure matching each property's category."""
    return feats.property_spending(_property_view(open_warehouse(spark, raw_dir)))


def label_encode_business_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dense 0-based code of every business type id in the training view."""
    return feats.business_type_codes(_competitor_view(open_warehouse(spark, raw_dir)))


def fill_density_median(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Training-side density per competitor, gaps set to the exact median."""
    wh = open_warehouse(spark, raw_dir)
    return feats.fill_density_median(_competitor_view(wh), wh.feed("tract_areas"))


def fill_station_distance_uniform(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing station distances drawn uniformly in [1, 5) km, keyed by id."""
    return feats.fill_station_distance_uniform(_competitor_view(open_warehouse(spark, raw_dir)))


def competitor_count_per_row(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Competitors of the same property in the training view, on every row."""
    return feats.competitor_count_per_row(_competitor_view(open_warehouse(spark, raw_dir)))


def competitor_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Labelled training features; replaces the competitor_features table."""
    return _rebuild(spark, raw_dir, "competitor_features")


def property_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scoring features; replaces the property_features table."""
    return _rebuild(spark, raw_dir, "property_features")


def holdout_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    """80/20 train/test side of every training competitor, keyed by its id."""
    view = _competitor_view(open_warehouse(spark, raw_dir))
    return with_holdout(view.select("competitor_id"))


# training ------------------------------------------------------------------
SUCCESS_MODEL = "gradient_boosting_site9"


def _labelled(wh: Warehouse) -> DataFrame:
    return with_holdout(wh.table("competitor_features"))


def _model_ready(wh: Warehouse, name: str) -> bool:
    return wh.has_model(name)


def _fit_success_model(wh: Warehouse) -> BoostedSuccessModel:
    train = _labelled(wh).where(F.col("split") == TRAIN)
    model = BoostedSuccessModel.fit(train, feats.SITE9)
    codes = feats.business_type_codes(_competitor_view(wh))
    model.save(wh.spark, wh.new_model_path(SUCCESS_MODEL), {"category_codes": codes})
    wh.models[SUCCESS_MODEL] = model
    return model


def success_model(wh: Warehouse) -> BoostedSuccessModel:
    """The saved success model (loaded once per job), trained and saved first
    if there is none."""
    if SUCCESS_MODEL not in wh.models:
        if _model_ready(wh, SUCCESS_MODEL):
            wh.models[SUCCESS_MODEL] = BoostedSuccessModel.load(wh.spark, wh.model_path(SUCCESS_MODEL))
        else:
            _fit_success_model(wh)
    return wh.models[SUCCESS_MODEL]


ALIGNED_MODEL = "gradient_boosting_aligned"


def _categorised(wh: Warehouse) -> DataFrame:
    return views.categorised_competitors(wh.table("competitors"), wh.table("business_types"), wh.table("categories"))


def aligned_model(wh: Warehouse) -> tuple[SiteFeatures, BoostedSuccessModel]:
    """The saved model on shared site features with the fitted features, trained and
    saved first if there is none."""
    if not _model_ready(wh, ALIGNED_MODEL):
        rows = feats.with_success_label(site_features.competitor_inputs(_categorised(wh), _rollup(wh)))
        train = with_holdout(rows).where(F.col("split") == TRAIN).checkpoint()
        prepared = SiteFeatures.fit(train)
        BoostedSuccessModel.fit(prepared.apply(train), feats.SITE9).save(
            wh.spark, wh.new_model_path(ALIGNED_MODEL), prepared.tables(wh.spark))
    path = wh.model_path(ALIGNED_MODEL)
    return SiteFeatures.load(wh.spark, path), BoostedSuccessModel.load(wh.spark, path)


def aligned_site_predictions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted success class of every property from a model whose features are
    defined alike for competitors and properties."""
    wh = open_warehouse(spark, raw_dir)
    prepared, model = aligned_model(wh)
    return _predicted(model, prepared.apply(site_features.property_inputs(_property_view(wh))))


def out_of_area_predictions(spark: SparkSession, raw_dir: str, folds: int = 5) -> DataFrame:
    """Predicted success class of every competitor from a model that never saw its census
    tract. Tracts are dealt to ``folds`` in ascending order; codes, medians and ranges of
    the features are fitted on the other folds too."""
    wh = open_warehouse(spark, raw_dir)
    rows = feats.with_success_label(site_features.competitor_inputs(_categorised(wh), _rollup(wh)))
    dealt = dense_codes(rows, "census_tract", "position", start=1)
    rows = (rows.join(sized_broadcast(dealt), "census_tract", "left")
            .withColumn("fold", F.coalesce(F.col("position") % folds, F.lit(0))).drop("position").checkpoint())

    def predicted(fold: int) -> DataFrame:
        train = rows.where(F.col("fold") != fold)
        prepared = SiteFeatures.fit(train)
        model = BoostedSuccessModel.fit(prepared.apply(train), feats.SITE9)
        return model.predict(prepared.apply(rows.where(F.col("fold") == fold)))

    present = [r["fold"] for r in rows.select("fold").distinct().orderBy("fold").collect()]
    if len(present) < 2:
        raise ValueError("competitors of at least two folds are needed")
    with ThreadPoolExecutor(len(present)) as pool:   # each model is fitted in one task
        parts = list(pool.map(predicted, present))
    return reduce(DataFrame.unionByName, parts).select(
        "competitor_id", "census_tract", "fold", "success_label", "predicted_label", *PROB_COLUMNS)


def _test_predictions(wh: Warehouse, model) -> DataFrame:
    test = _labelled(wh).where(F.col("split") == TEST)
    return model.predict(test).select("competitor_id", "success_label", "predicted_label",
                                      *PROB_COLUMNS)


def train_success_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whole training job: features, split, boosted model on the nine site
    features, saved for scoring; returns held-out metrics."""
    wh = open_warehouse(spark, raw_dir)
    model = _fit_success_model(wh)
    labelled = _labelled(wh)
    sides = {r["split"]: r["n"] for r in labelled.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    preds = _test_predictions(wh, model).select("success_label", "predicted_label").checkpoint()   # read several times
    acc = evaluation.accuracy_value(preds, "success_label", "predicted_label")
    f1 = evaluation.macro_f1(evaluation.classification_report(preds, "success_label",
                                                              "predicted_label"))
    return evaluation.metrics_row(spark, SUCCESS_MODEL, sides.get(TRAIN, 0), sides.get(TEST, 0),
                                  acc, f1)


def fit_gradient_boosting(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Held-out predictions of the boosted success model with class
    probabilities (the saved model when present, else fitted now)."""
    wh = open_warehouse(spark, raw_dir)
    return _test_predictions(wh, success_model(wh))


def _forest(wh: Warehouse, name: str, features: tuple[str, ...], refit: bool = False) -> ForestSuccessModel:
    """A 100-tree forest on ``features`` fitted on the training side, saved
    under ``name`` and reused while the warehouse is current."""
    if not refit and _model_ready(wh, name):
        return ForestSuccessModel.load(wh.spark, wh.model_path(name))
    train = _labelled(wh).where(F.col("split") == TRAIN)
    model = ForestSuccessModel.fit(train, features)
    model.save(wh.spark, wh.new_model_path(name))
    return model


def fit_random_forest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Held-out predictions of a 100-tree forest on the review-based features."""
    wh = open_warehouse(spark, raw_dir)
    return _test_predictions(wh, _forest(wh, "forest_review10", feats.REVIEW10, refit=True))


TUNED_FOREST = "forest_tuned_site7"


def _tuned_forest(wh: Warehouse, refit: bool = False) -> ForestSuccessModel:
    if not refit and _model_ready(wh, TUNED_FOREST) and wh.has("forest_tuning"):
        return ForestSuccessModel.load(wh.spark, wh.model_path(TUNED_FOREST))
    train = _labelled(wh).where(F.col("split") == TRAIN)
    rows, model = tune_forest(train, feats.SITE7)
    wh.write("forest_tuning", wh.spark.createDataFrame(
        rows, "num_trees int, max_depth int, min_leaf int, mean_accuracy double, is_best boolean"))
    model.save(wh.spark, wh.new_model_path(TUNED_FOREST))
    return model


def tune_random_forest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Grid search of forest size, depth and leaf size by stratified
    three-fold accuracy on the site features; the winner is refit and saved."""
    wh = open_warehouse(spark, raw_dir)
    _tuned_forest(wh, refit=True)
    return wh.read("forest_tuning")


SMOTE_FEATURES = ("weighted_rating", "aggregate_sentiment", "foot_traffic_proxy", "total_aadt")


def oversample(rows: DataFrame, features: tuple[str, ...] = SMOTE_FEATURES, k: int = 5,
               seed: int = 42) -> DataFrame:
    """Grow every smaller success class of ``rows`` (competitor_id,
    success_label and ``features``, all present) to the largest one with
    synthetic points between same-class nearest neighbours."""
    return smote(rows, "competitor_id", "success_label", features, k=k, seed=seed)


def _smote_grown_model(wh: Warehouse, name: str) -> BoostedSuccessModel:
    """The boosted model of training rows grown to equal classes, saved under ``name``."""
    if _model_ready(wh, name):
        return BoostedSuccessModel.load(wh.spark, wh.model_path(name))
    train = _labelled(wh).where(F.col("split") == TRAIN)
    grown = smote(train, "competitor_id", "success_label", feats.SITE9, k=5, seed=42).checkpoint()   # read several times
    model = BoostedSuccessModel.fit(grown, feats.SITE9)
    model.save(wh.spark, wh.new_model_path(name))
    return model


def compare_models(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Held-out accuracy of the forests and boosted models, each with
    its own feature set, on the same test rows."""
    wh = open_warehouse(spark, raw_dir)
    test_rows = _labelled(wh).where(F.col("split") == TEST).count()
    models = [
        ("boosting_smote_site9", "site9", lambda: _smote_grown_model(wh, "boosting_smote_site9")),
        ("boosting_site9", "site9", lambda: success_model(wh)),
        ("forest_review10", "review10", lambda: _forest(wh, "forest_review10", feats.REVIEW10)),
        ("forest_site7", "site7", lambda: _forest(wh, "forest_site7", feats.SITE7)),
        ("forest_tuned_site7", "site7", lambda: _tuned_forest(wh)),
    ]

    def row(entry: tuple) -> tuple:
        name, feature_set, fitted = entry
        return name, feature_set, test_rows, evaluation.accuracy_value(
            _test_predictions(wh, fitted()), "success_label", "predicted_label")

    with ThreadPoolExecutor(len(models)) as pool:   # boosted models are fitted in one task each
        rows = list(pool.map(row, models))
    return spark.createDataFrame(rows, "model string, feature_set string, test_rows bigint, "
                                       "accuracy double")


def competitor_predictions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted label and its probability for each held-out competitor, from
    the saved model; replaces the competitor_predictions table."""
    wh = open_warehouse(spark, raw_dir)
    preds = _test_predictions(wh, success_model(wh))
    out = preds.select("competitor_id", F.col("predicted_label").alias("success_label"),
                       F.greatest(*PROB_COLUMNS).alias("success_label_prob"))
    return wh.write("competitor_predictions", out)


def feature_importance_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Impurity importance, weight and rank of each feature of the saved model."""
    wh = open_warehouse(spark, raw_dir)
    return _importance_table(spark, success_model(wh))


def _importance_table(spark: SparkSession, model: BoostedSuccessModel) -> DataFrame:
    imp = model.feature_importances()
    total = sum(imp.values())
    if total <= 0:
        raise ValueError("the model has no feature importances")
    ordered = sorted(imp.items(), key=lambda kv: (-kv[1], kv[0]))
    rows = [(f, float(v), float(v) / total, i + 1) for i, (f, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature string, importance double, weight double, rank int")


def model_round_trip(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Save the success model to a new folder, reload it and predict the
    held-out rows with both; the two must agree exactly."""
    wh = open_warehouse(spark, raw_dir)
    original = success_model(wh)
    folder = wh.scratch_path(f"round_trip/{uuid.uuid4().hex}")
    original.save(spark, folder)
    reloaded = BoostedSuccessModel.load(spark, folder)
    test = _labelled(wh).where(F.col("split") == TEST).select("competitor_id", *feats.SITE9)
    a = original.predict(test).select("competitor_id", "predicted_label", "successful_prob")
    b = reloaded.predict(test).select("competitor_id",
                                      F.col("predicted_label").alias("reloaded_label"),
                                      F.col("successful_prob").alias("reloaded_successful_prob"))
    return a.join(b, "competitor_id").select("competitor_id", "predicted_label", "reloaded_label",
                                             "successful_prob", "reloaded_successful_prob")


def classification_report_of(pairs: DataFrame, label: str = "success_label",
                             prediction: str = "predicted_label") -> DataFrame:
    """Per-class precision, recall, F-score and support of predicted against
    true labels, with macro and weighted averages."""
    return evaluation.classification_report(pairs, label, prediction)


def accuracy_of(pairs: DataFrame, label: str = "success_label",
                prediction: str = "predicted_label") -> DataFrame:
    """Pairs, correct pairs and accuracy of predicted against true labels."""
    return evaluation.accuracy(pairs, label, prediction)


def labelled_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The training view with each competitor's success label."""
    return feats.with_success_label(_competitor_view(open_warehouse(spark, raw_dir)))


# scoring -------------------------------------------------------------------
def _predicted(model: BoostedSuccessModel, features: DataFrame) -> DataFrame:
    return model.predict(features, "success_prediction").select(
        "property_id", "success_prediction", *PROB_COLUMNS,
        F.greatest(*PROB_COLUMNS).alias("prob_of_predicted_label"))


def _property_predictions(wh: Warehouse) -> DataFrame:
    return _predicted(success_model(wh), wh.table("property_features"))


def _type_weight(wh: Warehouse) -> float:
    imp = success_model(wh).feature_importances()
    total = sum(imp.values())
    return imp["business_type_encoded"] / total if total > 0 else 0.0


def _property_scores(wh: Warehouse) -> DataFrame:
    return scoring.score_properties(wh.table("property_features"),
                                    wh.table("property_predictions"), _type_weight(wh))


BUILDERS["property_predictions"] = _property_predictions
BUILDERS["property_scores"] = _property_scores


def _scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return open_warehouse(spark, raw_dir).table("property_scores")


def predict_properties(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted success class and class probabilities of every property."""
    return open_warehouse(spark, raw_dir).table("property_predictions")


def competitor_density_per_property(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated tract area and competitors per thousand of it, per property."""
    pf = open_warehouse(spark, raw_dir).table("property_features")
    return scoring.with_competitor_density(pf).select("property_id", "estimated_area",
                                                      "competitor_density")


def market_saturation_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Saturation 0-10 from scaled competitor density and scaled sentiment."""
    pf = open_warehouse(spark, raw_dir).table("property_features")
    return scoring.score_properties(pf, None, None).select(
        "property_id", "competitor_density_scaled", "sentiment_scaled", "market_saturation_index")


def transformed_traffic(spark: SparkSession, raw_dir: str) -> DataFrame:
    """ln(1 + scaled traffic) × foot-traffic proxy, per property."""
    pf = open_warehouse(spark, raw_dir).table("property_features")
    return scoring.score_properties(pf, None, None).select("property_id", "transformed_traffic")


def expected_foot_traffic(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected foot-traffic score 1-100 per property."""
    pf = open_warehouse(spark, raw_dir).table("property_features")
    return scoring.score_properties(pf, None, None).select(
        "property_id", "raw_expected_foot_traffic", "expected_foot_traffic_score")


def business_suitability(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Model-weighted suitability score 1-100 per property."""
    return _scores(spark, raw_dir).select("property_id", "successful_prob", "business_score",
                                          "business_suitability_score")


def longevity_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Model-weighted longevity score 1-10 per property."""
    return _scores(spark, raw_dir).select("property_id", "successful_prob", "longevity_score_raw",
                                          "longevity_score")


def category_fit_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fit score 1-10 of each property's own category."""
    return _scores(spark, raw_dir).select("property_id", "type_weight", "raw_category_fit_score",
                                          "category_fit_score")


def build_property_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whole scoring job: score every property with the saved model and
    replace the property_fact table (a copy as built stays in
    property_fact_scored for reports on the model-based scores)."""
    started = datetime.now(timezone.utc)
    wh = open_warehouse(spark, raw_dir)
    wh.write("property_predictions", _property_predictions(wh))
    scores = wh.write("property_scores", _property_scores(wh))
    built = wh.write("property_fact_scored",
                     scoring.property_fact(scores, wh.table("dim_properties"), started))
    return wh.write("property_fact", built)


def _fact(wh: Warehouse) -> DataFrame:
    """The fact table as the scoring job built it (before any merge)."""
    if not wh.has("property_fact_scored"):
        started = datetime.now(timezone.utc)
        built = wh.write("property_fact_scored", scoring.property_fact(
            wh.table("property_scores"), wh.table("dim_properties"), started))
        wh.write("property_fact", built)
    return wh.read("property_fact_scored")


def _current_fact(wh: Warehouse) -> DataFrame:
    if not wh.has("property_fact"):
        built = _fact(wh)
        if not wh.has("property_fact"):   # a stopped job wrote only the copy as built
            wh.write("property_fact", built)
    return wh.read("property_fact")


def score_what_if(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scores and ranks of all properties under other spending rates, spending
    maps and score weights, from the saved model."""
    wh = open_warehouse(spark, raw_dir)
    model = success_model(wh)
    return scenarios.score_scenarios(_property_view(wh), lambda features: _predicted(model, features), _type_weight(wh))


def record_fact_run(spark: SparkSession, raw_dir: str, history: str, feeds: Mapping[str, DataFrame]) -> int:
    """Score every property from the given feeds (the others are read whole) with the
    saved model and add the facts to ``history`` as a run of its own, a new folder
    beside the earlier ones. Returns the run's number."""
    started = datetime.now(timezone.utc)
    saved = open_warehouse(spark, raw_dir)
    run = open_warehouse(spark, raw_dir, saved.scratch_path(f"runs/{uuid.uuid4().hex}"), feeds)
    run.models[SUCCESS_MODEL] = success_model(saved)
    facts = scoring.property_fact(run.table("property_scores"), run.table("dim_properties"), started)
    number = 1 + len(saved.folders(history, "run_number=*"))
    (facts.withColumnRenamed("created_at", "run_time").drop("updated_at")
     .write.parquet(f"{history}/run_number={number}"))
    return number


def fact_history(spark: SparkSession, history: str) -> DataFrame:
    """Facts of every recorded run, with the change of each property's suitability
    and longevity since the run before."""
    return scoring.with_changes(spark.read.parquet(history))


def new_fact_history(spark: SparkSession, raw_dir: str) -> str:
    """Folder for a new, empty history."""
    wh = open_warehouse(spark, raw_dir)
    return wh.new_version(wh.path("property_fact_history"))


def rescore_no_competitor_clipped(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clipped price-, income- and traffic-based scores of competitor-free
    properties."""
    return scoring.rescore_no_competitor_clipped(
        open_warehouse(spark, raw_dir).table("property_features"))


def rescore_no_competitor_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unclipped alternative scores of competitor-free properties."""
    return scoring.rescore_no_competitor_raw(
        open_warehouse(spark, raw_dir).table("property_features"))


def merge_rescored_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the clipped rescores into property_fact, stamping updated_at."""
    wh = open_warehouse(spark, raw_dir)
    fact = _current_fact(wh)
    rescore = scoring.rescore_no_competitor_clipped(wh.table("property_features"))
    merged_at = datetime.now(timezone.utc)   # later than a fact table built just now
    return wh.write("property_fact", scoring.merge_rescored(fact, rescore, merged_at))


def no_competitor_shortlist(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten best competitor-free properties per category by unclipped score."""
    wh = open_warehouse(spark, raw_dir)
    pf = wh.table("property_features")
    raw = scoring.rescore_no_competitor_raw(pf).where(
        F.col("raw_business_suitability_score").isNotNull())
    rows = raw.join(pf.select("property_id", "property_category"), "property_id") \
              .where(F.col("property_category").isNotNull())
    top = top_k_per_group(rows, ["property_category"],
                          [F.col("raw_business_suitability_score").desc(),
                           F.col("property_id").asc()], 10)
    return top.select("property_category", F.col("rank").cast("int"), "property_id",
                      "raw_business_suitability_score")


def top_sites_by_suitability(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten most suitable properties per category with their predicted class."""
    wh = open_warehouse(spark, raw_dir)
    fact = _fact(wh).where(F.col("business_suitability_score").isNotNull())
    rows = fact.join(wh.table("property_features").select("property_id", "property_category"),
                     "property_id").where(F.col("property_category").isNotNull())
    top = top_k_per_group(rows, ["property_category"],
                          [F.col("business_suitability_score").desc(), F.col("property_id").asc()],
                          10)
    return top.select("property_category", F.col("rank").cast("int"), "property_id",
                      "business_suitability_score", "success_prediction")


def score_summary_by_label(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean suitability, longevity and saturation per predicted class."""
    fact = _fact(open_warehouse(spark, raw_dir))
    return fact.groupBy("success_prediction").agg(
        F.count(F.lit(1)).alias("properties"),
        F.avg("business_suitability_score").alias("mean_suitability"),
        F.avg("longevity_score").alias("mean_longevity"),
        F.avg("market_saturation_index").alias("mean_saturation"))


def prediction_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Properties per predicted success class, with shares."""
    preds = predict_properties(spark, raw_dir)
    return feats.label_counts(preds, "success_prediction", "properties")


def competitor_presence_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Properties with and without competitors nearby."""
    pf = open_warehouse(spark, raw_dir).table("property_features")
    return pf.groupBy("has_competitors").agg(F.count(F.lit(1)).alias("properties"))


def site_scoring_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole chain: warehouse refresh, training with a saved model,
    competitor predictions, property fact table and merged rescores; one row
    per written output with its row count."""
    counts = {r["table_name"]: r["row_count"] for r in warehouse_refresh(spark, raw_dir).collect()}
    wh = open_warehouse(spark, raw_dir)
    wh.write("competitor_features", _competitor_features(wh))
    wh.write("property_features", _property_features(wh))
    train_success_model(spark, raw_dir)
    counts["competitor_predictions"] = competitor_predictions(spark, raw_dir).count()
    build_property_fact(spark, raw_dir)
    counts["property_fact"] = merge_rescored_fact(spark, raw_dir).count()
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


# profiles ------------------------------------------------------------------
def _labelled_view(wh: Warehouse) -> DataFrame:
    return feats.with_success_label(_competitor_view(wh))


def describe_competitor_measures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of
    the competitor review measures."""
    return profiling.describe(_competitor_view(open_warehouse(spark, raw_dir)))


def approx_competitor_quartiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate quartiles of the review measures per category."""
    return profiling.approx_quartiles(_competitor_view(open_warehouse(spark, raw_dir)),
                                      "category_name")


def _age_as_zero(df: DataFrame) -> DataFrame:
    return df.withColumn("business_age", F.coalesce(F.col("business_age"), F.lit(0.0)))


def success_group_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean, sample deviation and median of review measures per success label."""
    view = _age_as_zero(_labelled_view(open_warehouse(spark, raw_dir)))
    return profiling.group_stats(view, "success_label")


def review_correlations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pearson correlations of rating, sentiment, review count and age."""
    view = _age_as_zero(_competitor_view(open_warehouse(spark, raw_dir)))
    return profiling.correlation_matrix(view)


def rating_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Competitor star ratings in 20 equal-width bins."""
    return profiling.histogram(_competitor_view(open_warehouse(spark, raw_dir)), "rating", 20)


def sentiment_density_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gaussian kernel density of aggregate sentiment at 200 points."""
    return profiling.density_curve(_competitor_view(open_warehouse(spark, raw_dir)),
                                   "aggregate_sentiment", 200)


def suitability_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Properties and summed business score per 0.01-degree grid cell."""
    scores = _scores(spark, raw_dir).where(F.col("business_score").isNotNull())
    return profiling.grid_cells(scores.select("latitude", "longitude", "business_score"),
                                "business_score", 0.01)


def suitability_map_centre(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean location of the properties whose business score is defined."""
    pf = open_warehouse(spark, raw_dir).table("property_features")
    scored = pf.where((F.col("price_per_sqft") > 0) & (F.col("competitor_count") > 0)
                      & F.col("total_aadt").isNotNull() & F.col("foot_traffic_proxy").isNotNull())
    return profiling.map_centre(scored)


def score_vs_competition_bins(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Business score against scaled competitor density, 20 × 20 bins, with
    mean category fit per bin."""
    return profiling.binned_2d(_scores(spark, raw_dir), "competitor_density_scaled",
                               "business_score", "category_fit_score", 20)


def competitors_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Competitors, properties, ratings and successful share per category."""
    return profiling.competitors_by_category(_labelled_view(open_warehouse(spark, raw_dir)))


def category_market_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per property category: properties, those without competitors, and mean
    price per square foot, expected foot traffic and market saturation."""
    pf = open_warehouse(spark, raw_dir).table("property_features")
    return profiling.category_market_summary(scoring.score_properties(pf, None, None))


def tract_market_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per tract: properties, prices, nearby competitors, income and density."""
    wh = open_warehouse(spark, raw_dir)
    return profiling.tract_market_summary(wh.table("dim_properties"),
                                          wh.table("dim_demographics"), wh.table("competitors"))


# markets -------------------------------------------------------------------
def trade_area_competition(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Competitors and rivals within one kilometre of each property, and the
    distance to its nearest rival."""
    wh = open_warehouse(spark, raw_dir)
    return market.trade_area_competition(wh.table("dim_properties"), wh.table("competitors"),
                                         wh.table("business_types"), wh.table("categories"))


def tract_category_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Residents' spending per competitor for each tract and category, ranked."""
    wh = open_warehouse(spark, raw_dir)
    return market.tract_category_gap(wh.table("dim_demographics"), _competitor_view(wh))


def estimate_missing_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Price per square foot of unpriced properties, from comparable ones."""
    return market.estimate_missing_prices(open_warehouse(spark, raw_dir).table("dim_properties"))


def category_recommendation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fit score and rank of every business category for each property."""
    wh = open_warehouse(spark, raw_dir)
    return market.category_recommendation(_property_view(wh), _competitor_view(wh), _type_weight(wh))


def spending_capture(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spending of the tracts around each property that a new business there would win."""
    wh = open_warehouse(spark, raw_dir)
    return market.spending_capture(wh.table("dim_properties"), _categorised(wh), wh.table("dim_demographics"),
                                   wh.table("categories"))


def comparable_businesses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten businesses in surroundings like each property's, and how they fare."""
    wh = open_warehouse(spark, raw_dir)
    return market.comparable_businesses(_property_view(wh), _labelled_view(wh))


def match_duplicate_places(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The business each collected place belongs to, and how many places it has."""
    return places.match_duplicate_places(open_warehouse(spark, raw_dir).feed("competitor_places"))


# listings over time --------------------------------------------------------
def listing_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every listing of a property as a dated version, with how it ended."""
    wh = open_warehouse(spark, raw_dir)
    return listing_plans.listing_history(wh.feed("listings"), wh.feed("listing_removals"))


def refresh_listing_status(wh: Warehouse) -> DataFrame:
    """Merge the property table into the stored listing_status table; a listing
    newer than the stored one replaces it and is active."""
    stored = wh.read("listing_status") if wh.has("listing_status") else None
    return wh.write("listing_status", listing_plans.merge_listings(stored, wh.table("dim_properties")))


def merge_listing_removals(wh: Warehouse, notices: DataFrame) -> DataFrame:
    """Merge removal notices into the stored listing_status table."""
    return wh.write("listing_status", listing_plans.merge_removals(wh.read("listing_status"), notices))


def retire_removed_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current listing of every property and whether it has left the market:
    new listings, then all removal notices, are merged into listing_status."""
    wh = open_warehouse(spark, raw_dir)
    refresh_listing_status(wh)
    return merge_listing_removals(wh, wh.feed("listing_removals"))


# feed quality --------------------------------------------------------------
def validate_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check raw listings; write passing rows to listings_clean and failing
    rows with their reasons to listings_quarantine; return the quarantine
    summary per (property_id, listed_at)."""
    wh = open_warehouse(spark, raw_dir)
    valid, failing = quality.split_valid(wh.feed("listings"), quality.listing_rules())
    wh.write("listings_clean", valid)
    stored = wh.write("listings_quarantine", failing)
    return quality.quarantine_summary(stored, ["property_id", "listed_at"])


def validate_competitor_places(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check raw competitor scrapes; write passing rows to
    competitor_places_clean and failing rows with reasons to
    competitor_places_quarantine; return the quarantine summary."""
    wh = open_warehouse(spark, raw_dir)
    valid, failing = quality.split_valid(wh.feed("competitor_places"),
                                         quality.competitor_place_rules())
    wh.write("competitor_places_clean", valid)
    stored = wh.write("competitor_places_quarantine", failing)
    return quality.quarantine_summary(stored, ["competitor_id", "scraped_at"])


def taxonomy_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Place types missing from the taxonomy, with place counts and shares."""
    wh = open_warehouse(spark, raw_dir)
    return quality.taxonomy_coverage(wh.feed("competitor_places"), wh.feed("place_type_taxonomy"))


def tract_area_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per tract in demographics and competitor scrapes, and whether a
    usable land area exists for it."""
    wh = open_warehouse(spark, raw_dir)
    return quality.tract_area_coverage(wh.feed("tract_demographics"), wh.feed("competitor_places"),
                                       wh.feed("tract_areas"))


def null_counts_per_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and nulls of every column of every raw feed (NaN is not null)."""
    wh = open_warehouse(spark, raw_dir)
    out = None
    for name in FEEDS:
        part = quality.null_counts(wh.feed(name, keep_nan=True), name)
        out = part if out is None else out.unionByName(part)
    return out


# incremental loads ---------------------------------------------------------
UPSERT_PROPERTY_COLUMNS = ("property_id", "price", "square_foot", "price_per_sqft", "category_id",
                           "size_category", "listed_at")
UPSERT_COMPETITOR_COLUMNS = ("competitor_id", "property_id", "rating", "user_ratings_total",
                             "weighted_rating", "aggregate_sentiment", "census_tract", "scraped_at")


def _clean_listing_batch(wh: Warehouse, batch: DataFrame) -> DataFrame:
    return wh_plans.clean_listings(batch, wh.table("categories")).select(*UPSERT_PROPERTY_COLUMNS)


def _competitor_batch(wh: Warehouse, batch: DataFrame) -> DataFrame:
    return wh_plans.derive_competitor_rows(batch, wh.feed("tract_areas"),
                                           wh.table("business_types")).select(*UPSERT_COMPETITOR_COLUMNS)


def _load(wh: Warehouse, table: str, rows: DataFrame, key: str, ts: str) -> DataFrame:
    return wh.write(table, upsert_newest(rows.limit(0), rows, key, ts))


def _merge(wh: Warehouse, table: str, rows: DataFrame, key: str, ts: str) -> DataFrame:
    return wh.write(table, upsert_newest(wh.read(table), rows, key, ts))


def load_properties(spark: SparkSession, raw_dir: str, batch: DataFrame) -> DataFrame:
    """Replace the property_upserts table with a batch of raw listing rows,
    cleaned as the property table cleans them, newest listing per property."""
    wh = open_warehouse(spark, raw_dir)
    return _load(wh, "property_upserts", _clean_listing_batch(wh, batch), "property_id", "listed_at")


def merge_properties(spark: SparkSession, raw_dir: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw listing rows into property_upserts by property id;
    a row replaces the stored one only if it is newer."""
    wh = open_warehouse(spark, raw_dir)
    return _merge(wh, "property_upserts", _clean_listing_batch(wh, batch), "property_id", "listed_at")


def load_competitors(spark: SparkSession, raw_dir: str, batch: DataFrame) -> DataFrame:
    """Replace the competitor_upserts table with a batch of raw scrapes,
    derived as the competitor table derives them, newest scrape per place."""
    wh = open_warehouse(spark, raw_dir)
    return _load(wh, "competitor_upserts", _competitor_batch(wh, batch), "competitor_id", "scraped_at")


def merge_competitors(spark: SparkSession, raw_dir: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw scrapes into competitor_upserts by competitor id;
    a row replaces the stored one only if it is newer."""
    wh = open_warehouse(spark, raw_dir)
    return _merge(wh, "competitor_upserts", _competitor_batch(wh, batch), "competitor_id", "scraped_at")


def raw_feed(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw feed read with its declared schema."""
    return open_warehouse(spark, raw_dir).feed(name)


# streams -------------------------------------------------------------------
def competitor_stream_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read competitor scrapes as a stream and keep the per-property rollup
    table current; runs until the available input is consumed and returns
    the rollup. Progress and state are checkpointed, so a rerun resumes."""
    wh = open_warehouse(spark, raw_dir)
    streams.start_competitor_rollup(
        spark, feed_path(raw_dir, "competitor_places"), lambda rollup: wh.write("competitor_rollup_stream", rollup),
        wh.stream_path("competitor_rollup")).awaitTermination()
    return wh.read("competitor_rollup_stream")


def listing_stream_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read listings as a stream: quarantine invalid rows, upsert valid rows
    into current_listings (newest wins); returns the current listings."""
    wh = open_warehouse(spark, raw_dir)
    queries = streams.start_listing_ingest(
        spark, feed_path(raw_dir, "listings"), lambda listings: wh.write("current_listings", listings),
        wh.path("listings_stream_quarantine"), wh.stream_path("listing_ingest"))
    for q in queries:
        q.awaitTermination()
    return wh.read("current_listings")


LISTING_PREDICTION_COLUMNS = ("property_id", "listed_at", "success_prediction", *PROB_COLUMNS, "prob_of_predicted_label")


def predict_arrived_listings(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Predict the properties of a batch of raw listings with the saved aligned model
    and merge them into listing_predictions, where the newest listing of a property
    counts. Merging a batch twice changes nothing."""
    arrived = wh.write("arrived_listings", batch)
    categories = wh_plans.build_categories(arrived)
    properties = wh_plans.build_properties(arrived, wh.feed("tract_demographics"), categories,
                                           wh.table("dim_demographics"), wh.table("dim_traffic")).checkpoint()
    view = views.property_view(properties, wh.table("dim_traffic"), wh.table("dim_demographics"), _rollup(wh), categories)
    prepared, model = aligned_model(wh)
    rows = (_predicted(model, prepared.apply(site_features.property_inputs(view)))
            .join(properties.select("property_id", "listed_at"), "property_id").select(*LISTING_PREDICTION_COLUMNS))
    stored = wh.read("listing_predictions") if wh.has("listing_predictions") else rows.limit(0)
    return wh.write("listing_predictions", upsert_newest(stored, rows, "property_id", "listed_at"))


def listing_stream_predictions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read listings as a stream and predict each property as its listing arrives,
    with the saved model; returns the newest prediction of every property."""
    wh = open_warehouse(spark, raw_dir)
    aligned_model(wh)   # trained beforehand if there is none, never by the stream
    streams.start_listing_stream(spark, feed_path(raw_dir, "listings"), lambda batch: predict_arrived_listings(wh, batch),
                                 wh.stream_path("listing_predictions")).awaitTermination()
    return wh.read("listing_predictions")
