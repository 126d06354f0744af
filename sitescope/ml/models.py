"""Success models: three-class boosted trees and a random forest.

Spark's own boosted trees know two classes only and start over a dozen jobs per
tree. :class:`BoostedSuccessModel` therefore fits softmax boosting in one task,
on a table whose size is bounded by a parameter, and scores rows of any number
in parallel.

A fitted model is saved as a folder: its trees, any extra lookup tables (such
as category codes) and, written last, one row with the feature list and the
medians that fill missing values.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import add
from threading import Lock

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.functions.rules import CLASSES
from sitescope.ml import boosting, deep_forest
from sitescope.ml.forest_trees import TREE_ROWS, grow_trees
from sitescope.ml.forest_votes import DepthVotes
from sitescope.operators.sampling import uniform
from sitescope.session import ensure_checkpoint_dir, warehouse_dir

PROB_COLUMNS = ("not_successful_prob", "potential_prob", "successful_prob")
BOOSTING_ROWS = 50_000   # different rows that boosted trees are fitted on at most
DRIVER_ROWS = 2_000_000  # rows of all trees together whose nodes the driver can hold
LABEL_INDEX = "label_index"
FEATURES = "features"


def label_index(label: Column) -> Column:
    """Class index 0, 1, 2 of a success label, in :data:`CLASSES` order."""
    expr = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(CLASSES))):
        expr = F.when(label == name, F.lit(float(i))).otherwise(expr)
    return expr


def class_name(index: Column) -> Column:
    expr = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(CLASSES))):
        expr = F.when(index == i, F.lit(name)).otherwise(expr)
    return expr


def argmax_label(probs: Sequence[Column]) -> Column:
    """Class of the largest probability; ties go to the lower class index."""
    p0, p1, p2 = probs
    return (F.when((p0 >= p1) & (p0 >= p2), F.lit(CLASSES[0]))
             .when(p1 >= p2, F.lit(CLASSES[1]))
             .otherwise(F.lit(CLASSES[2])))


def training_medians(df: DataFrame, features: Sequence[str], accuracy: int = 10000) -> dict[str, float]:
    """Approximate median of every feature over the given (training) rows."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c)
                   for c in features]).first()
    return {c: (float(row[c]) if row[c] is not None else 0.0) for c in features}


def known(feature: str, median: float) -> Column:
    """The feature as a number, or ``median`` where it is null or NaN."""
    value = F.col(feature).cast("double")
    return F.when(value.isNull() | F.isnan(value), F.lit(median)).otherwise(value)


def require(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ``ValueError`` naming any feature column that ``df`` lacks."""
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {', '.join(missing)}")


def assemble(df: DataFrame, features: Sequence[str], medians: dict[str, float]) -> DataFrame:
    """Fill missing inputs with training medians and build the feature vector."""
    require(df, features)
    filled = df.withColumns({f"_in_{c}": known(c, medians[c]) for c in features})
    out = VectorAssembler(inputCols=[f"_in_{c}" for c in features], outputCol=FEATURES,
                          handleInvalid="error").transform(filled)
    return out.drop(*[f"_in_{c}" for c in features])


# Partitions of the training rows. Sampling in a forest depends on how rows are
# laid out, so the layout is fixed: the same on any number of cores.
FIT_PARTITIONS = 8


def placed(df: DataFrame, columns: Sequence[str], partitions: int) -> DataFrame:
    """Deal training rows to ``partitions`` by a hash of ``columns`` and sort
    them, so that the layout depends on nothing but the rows."""
    return df.repartition(partitions, *columns).sortWithinPartitions(*columns)


class BoostedSuccessModel:
    """Fitted three-class boosted trees over a fixed feature list; ``trees`` is
    the table of nodes that :mod:`sitescope.ml.boosting` describes."""

    def __init__(self, features: Sequence[str], medians: dict[str, float], trees: pd.DataFrame, params: dict):
        self.features = tuple(features)
        self.medians = dict(medians)
        self.trees = trees
        self.params = dict(params)

    # fitting ----------------------------------------------------------------
    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str], label: str = "success_label", *,
            rounds: int = 200, depth: int = 10, rate: float = 0.1, seed: int = 42,
            max_rows: int = BOOSTING_ROWS) -> BoostedSuccessModel:
        """Fit on the labelled rows of ``train``. Equal rows are counted once,
        with their number as weight; of more than about ``max_rows`` different
        rows, a sample of that size is drawn by a hash seeded with ``seed``."""
        medians = training_medians(train, features)
        names = [f"x{i}" for i in range(len(features))]
        rows = train.select(*[known(c, medians[c]).alias(n) for c, n in zip(features, names)],
                            label_index(F.col(label)).cast("int").alias("y")).where("y is not null")
        # hashes stand for the rows in this count, so that only drawn rows are shuffled whole
        row = F.xxhash64(*names, "y")
        keep = min(1.0, max_rows / max(rows.select(row).distinct().count(), 1))

        def boost(sample: pd.DataFrame) -> pd.DataFrame:
            sample = sample.sort_values([*names, "y"])
            return boosting.fit_trees(sample[names].to_numpy(), sample["y"].to_numpy(), sample["w"].to_numpy(),
                                      len(CLASSES), rounds, depth, rate)

        drawn = rows.where(uniform(row, seed, "boosting") < keep) if keep < 1 else rows
        drawn = drawn.groupBy(*names, "y").agg(F.count("*").cast("double").alias("w"))
        trees = drawn.groupBy().applyInPandas(boost, boosting.NODE_SCHEMA).toPandas()
        if trees.empty:
            raise ValueError("no labelled rows to fit the model on")
        return cls(features, medians, trees, {"rounds": rounds, "depth": depth, "rate": rate, "seed": seed,
                                              "max_rows": max_rows})

    # scoring ----------------------------------------------------------------
    def predict(self, df: DataFrame, label_col: str = "predicted_label") -> DataFrame:
        """Add the three class probabilities and the predicted label."""
        require(df, self.features)
        score = df.sparkSession.sparkContext.broadcast(boosting.Scorer(self.trees, len(CLASSES)))

        @F.pandas_udf("array<double>")
        def chances(inputs: pd.DataFrame) -> pd.Series:
            return pd.Series(list(score.value(inputs.to_numpy(float))))

        inputs = F.struct(*[known(c, self.medians[c]).alias(f"x{i}") for i, c in enumerate(self.features)])
        out = df.withColumn("_probs", chances(inputs))
        out = out.withColumns({name: F.col("_probs")[k] for k, name in enumerate(PROB_COLUMNS)})
        return out.withColumn(label_col, argmax_label([F.col(c) for c in PROB_COLUMNS])).drop("_probs")

    def feature_importances(self) -> dict[str, float]:
        """Share of the loss that splits on each feature removed, averaged over
        the classes."""
        gains = self.trees.groupby([self.trees["tree"] % len(CLASSES), "feature"])["gain"].sum().unstack(fill_value=0.0)
        shares = gains.div(gains.sum(axis=1).replace(0.0, 1.0), axis=0).mean()
        return {f: float(shares.get(i, 0.0)) for i, f in enumerate(self.features)}

    # persistence ------------------------------------------------------------
    def save(self, spark: SparkSession, path: str, tables: dict[str, DataFrame] | None = None) -> None:
        """Save the trees and any lookup ``tables`` (such as the category codes
        the type feature was built with) as Parquet, then a metadata row
        (features, medians, class order, parameters), which completes the model."""
        spark.createDataFrame(self.trees, boosting.NODE_SCHEMA).write.parquet(f"{path}/trees")
        for name, table in (tables or {}).items():
            table.write.parquet(f"{path}/{name}")
        meta = json.dumps({"features": self.features, "medians": self.medians,
                           "classes": CLASSES, "params": self.params,
                           "tables": sorted(tables or {})})
        spark.createDataFrame([(meta,)], "metadata string").coalesce(1).write.text(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedSuccessModel:
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        return cls(meta["features"], meta["medians"], spark.read.parquet(f"{path}/trees").toPandas(), meta["params"])


class ForestSuccessModel:
    """A three-class random forest over a fixed feature list. On large tables ``model``
    holds the first levels only, over the bins that ``cuts`` bound, and ``parts`` the rest
    (see :mod:`sitescope.ml.deep_forest`)."""

    def __init__(self, features: Sequence[str], medians: dict[str, float], model: RandomForestClassificationModel,
                 cuts: Sequence[Sequence[float]] | None = None, parts: DataFrame | None = None):
        self.features = tuple(features)
        self.medians = dict(medians)
        self.model = model
        self.cuts = cuts
        self.parts = parts

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str], label: str = "success_label", *,
            trees: int = 100, depth: int | None = None, min_leaf: int = 1,
            seed: int = 42, driver_rows: int = DRIVER_ROWS) -> ForestSuccessModel:
        """Fit on all labelled rows of ``train``; Spark grows whole trees only where they have
        up to ``driver_rows`` rows together."""
        medians = training_medians(train, features)
        estimator = forest_estimator(trees, depth, min_leaf, seed)
        if train.count() * trees > driver_rows:
            names = [f"x{i}" for i in range(len(features))]
            inputs = train.select(*[known(c, medians[c]).alias(n) for c, n in zip(features, names)],
                                  label_index(F.col(label)).alias(LABEL_INDEX)).where(F.col(LABEL_INDEX).isNotNull())
            cuts = deep_forest.quantile_cuts(inputs, names)
            cells = inputs.select(deep_forest.cell_of(cuts, [F.col(n) for n in names]).alias("cell"), LABEL_INDEX)
            cells = placed(cells, ["cell", LABEL_INDEX], FIT_PARTITIONS).checkpoint()
            model, parts = deep_forest.fit(cells, LABEL_INDEX, estimator)
            return cls(features, medians, model, cuts, parts.checkpoint())
        rows = placed(train.withColumn(LABEL_INDEX, label_index(F.col(label))),
                      [*features, LABEL_INDEX], FIT_PARTITIONS)
        data = assemble(rows, features, medians).select(FEATURES, LABEL_INDEX).persist()
        try:
            model = estimator.fit(data)
        finally:
            data.unpersist()
        return cls(features, medians, model)

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/forest")
        if self.parts is not None:
            self.parts.write.mode("overwrite").parquet(f"{path}/parts")
        meta = json.dumps({"features": self.features, "medians": self.medians, "classes": CLASSES, "cuts": self.cuts})
        spark.createDataFrame([(meta,)], "metadata string").coalesce(1) \
             .write.mode("overwrite").text(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestSuccessModel:
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        cuts = meta.get("cuts")
        return cls(meta["features"], meta["medians"], RandomForestClassificationModel.load(f"{path}/forest"),
                   cuts, spark.read.parquet(f"{path}/parts") if cuts else None)

    def predict(self, df: DataFrame, label_col: str = "predicted_label") -> DataFrame:
        if self.parts is None:
            out = self.model.transform(assemble(df, self.features, self.medians))
            probs = vector_to_array("probability")
            out = out.withColumns({name: probs[k] for k, name in enumerate(PROB_COLUMNS)})
        else:
            require(df, self.features)
            out = df.withColumn("cell", deep_forest.cell_of(self.cuts, [known(c, self.medians[c]) for c in self.features]))
            out = out.join(deep_forest.votes(out, self.model, self.parts), "cell")
            total = reduce(add, [F.col(v) for v in deep_forest.VOTES])
            out = out.withColumns({name: F.col(v) / total for name, v in zip(PROB_COLUMNS, deep_forest.VOTES)})
        out = out.withColumn(label_col, argmax_label([F.col(c) for c in PROB_COLUMNS]))
        return out.drop(FEATURES, "probability", "rawPrediction", "prediction", "cell", *deep_forest.VOTES)


# Spark's deepest tree; "unlimited" depth maps to it.
MAX_TREE_DEPTH = 30


def forest_estimator(trees: int, depth: int | None, min_leaf: int, seed: int) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL_INDEX, numTrees=trees,
                                  maxDepth=MAX_TREE_DEPTH if depth is None else depth,
                                  minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt",
                                  seed=seed, cacheNodeIds=True)


# The forest grid: trees × depth (None = unlimited) × minimum rows per leaf,
# listed so that earlier points win ties (fewer trees, smaller depth, smaller
# leaf; unlimited depth counts as the largest).
FOREST_GRID = [(t, d, leaf) for t in (100, 200, 300) for d in (10, 20, None) for leaf in (1, 2, 4)]


HELD_NODES = 500_000   # nodes that pass through the driver at a time, about


def stratified_folds(df: DataFrame, label: str, key: str, folds: int = 3, seed: int = 42,
                     col: str = "fold") -> DataFrame:
    """Fold 0..folds−1 per row, balanced within each label: rows of a label
    are ordered by a seeded hash of ``key`` and dealt round-robin."""
    from sitescope.operators.ranking import with_group_row_number
    from sitescope.operators.sampling import uniform

    hashed = df.withColumn("_fh", uniform(F.col(key), seed, "folds"))
    numbered = with_group_row_number(hashed, [label], [F.col("_fh"), F.col(key)], "_fpos")
    return numbered.withColumn(col, ((F.col("_fpos") - 1) % folds).cast("int")).drop("_fh", "_fpos")


def tune_forest(train: DataFrame, features: Sequence[str], label: str = "success_label",
                key: str = "competitor_id", folds: int = 3, seed: int = 42,
                grid: Sequence[tuple] = FOREST_GRID, parallelism: int | None = None):
    """Grid search by stratified k-fold accuracy; returns (rows, winner).

    ``rows`` lists (trees, depth, min_leaf, mean_accuracy, is_best); ties go
    to the earlier grid point. Trees of one forest are independent, so forests of
    more trees are forests of fewer trees with some added, and the votes of
    shallower trees are read off the deepest ones. That leaves one set of trees for each
    leaf size, fold and step of the tree count; all grow in one pool of ``parallelism``
    threads. The winner is then refit on all training rows.
    """
    spark = train.sparkSession
    parallelism = parallelism or spark.sparkContext.defaultParallelism
    ensure_checkpoint_dir(spark, f"{warehouse_dir(spark)}/checkpoints")
    medians = training_medians(train, features)
    names = [f"x{i}" for i in range(len(features))]
    data = (stratified_folds(train, label, key, folds, seed)
            .select(key, "fold", label_index(F.col(label)).cast("int").alias(LABEL_INDEX),
                    *[known(c, medians[c]).alias(n) for c, n in zip(features, names)])
            .where(F.col(LABEL_INDEX).isNotNull()).persist())
    sizes = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()}
    counts = sorted({trees for trees, _, _ in grid})
    steps = list(zip(counts, [counts[0], *np.diff(counts).tolist()]))
    depths = sorted({MAX_TREE_DEPTH if depth is None else depth for _, depth, _ in grid})
    cells = [(count, i) for count in counts for i in range(len(depths))]
    voting = Lock()   # trees grow side by side, but the driver shares out the nodes of one step at a time

    def votes(job: tuple[int, int, int, int]) -> DataFrame:
        """Votes of the trees that the forest of ``count`` trees adds, for the rows of the fold."""
        leaf, fold, count, added = job
        size = sum(sizes.values()) - sizes.get(fold, 0)
        step = max(1, HELD_NODES // max(min(size, TREE_ROWS), 1))
        grown = []
        for first in range(0, added, step):
            some = range(first, min(first + step, added))
            grown.append(grow_trees(data.where(F.col("fold") != fold), key, names, LABEL_INDEX, trees=added, depth=depths[-1],
                                    min_leaf=leaf, seed=seed + count, size=size, some=some,
                                    tasks=min(len(some), spark.sparkContext.defaultParallelism)).checkpoint())
        with voting:
            voters = [spark.sparkContext.broadcast(DepthVotes(nodes.toArrow().to_pandas(), depths)) for nodes in grown]

            @F.pandas_udf("array<double>")
            def vote(inputs: pd.DataFrame) -> pd.Series:
                return pd.Series(list(sum(v.value(inputs.to_numpy()) for v in voters)))

            voted = (data.where(F.col("fold") == fold)
                     .select(key, "fold", LABEL_INDEX, F.lit(leaf).alias("leaf"), F.lit(count).alias("count"),
                             vote(F.struct(*names)).alias("votes")).checkpoint())
            for v in voters:
                v.destroy()
        return voted

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            found = list(pool.map(votes, [(leaf, fold, *step) for leaf in sorted({g[2] for g in grid})
                                          for fold in range(folds) for step in steps]))
    finally:
        data.unpersist()
    k = len(CLASSES)
    sums = [F.array(*[F.sum(F.when(F.col("count") <= count, F.col("votes")[i * k + c])) for c in range(k)])
            for count, i in cells]
    summed = (reduce(DataFrame.unionByName, found).groupBy(key, "fold", LABEL_INDEX, "leaf")
              .agg(*[s.alias(f"sum_{n}") for n, s in enumerate(sums)]))
    right = [(F.array_position(f"sum_{n}", F.array_max(f"sum_{n}")) - 1 == F.col(LABEL_INDEX)).cast("double")
             for n in range(len(cells))]
    accuracy = {(r["leaf"], r["fold"]): r for r in summed.groupBy("leaf", "fold").agg(
        *[F.avg(x).alias(f"accuracy_{n}") for n, x in enumerate(right)]).collect()}
    scores = []
    for trees, depth, leaf in grid:
        n = cells.index((trees, depths.index(MAX_TREE_DEPTH if depth is None else depth)))
        scores.append(sum(accuracy[leaf, fold][f"accuracy_{n}"] for fold in range(folds)) / folds)
    best = max(range(len(grid)), key=lambda i: (scores[i], -i))
    rows = [(t, d, leaf, float(scores[i]), i == best) for i, (t, d, leaf) in enumerate(grid)]
    trees, depth, leaf = grid[best]
    winner = ForestSuccessModel.fit(train, features, label, trees=trees, depth=depth,
                                    min_leaf=leaf, seed=seed)
    return rows, winner
