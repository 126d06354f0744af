"""Evaluation of predicted against true labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: pairs, correct pairs and their share (null with no pairs)."""
    return df.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("pairs")))


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F-score and support, plus macro and
    weighted averages; each ratio is 0 where its denominator is 0.

    Only a confusion table (one row per pair of classes) is aggregated from
    the rows; the per-class arithmetic runs on that table.
    """
    pairs = df.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")) \
              .agg(F.count(F.lit(1)).alias("n"))
    truth = pairs.groupBy(F.col("t").alias("label")).agg(F.sum("n").alias("support"))
    predicted = pairs.groupBy(F.col("p").alias("label")).agg(F.sum("n").alias("predicted"))
    correct = pairs.where(F.col("t") == F.col("p")).select(F.col("t").alias("label"),
                                                           F.col("n").alias("correct"))
    classes = (truth.select("label").union(predicted.select("label")).distinct()
               .where(F.col("label").isNotNull()))
    per_class = (classes.join(truth, "label", "left").join(predicted, "label", "left")
                 .join(correct, "label", "left")
                 .fillna({"support": 0, "predicted": 0, "correct": 0}))

    def ratio(a, b):
        return F.when(b > 0, a.cast("double") / b).otherwise(F.lit(0.0))

    per_class = (per_class
                 .withColumn("precision", ratio(F.col("correct"), F.col("predicted")))
                 .withColumn("recall", ratio(F.col("correct"), F.col("support")))
                 .withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                          2 * F.col("precision") * F.col("recall")
                                          / (F.col("precision") + F.col("recall")))
                             .otherwise(F.lit(0.0)))
                 .select("label", "precision", "recall", "f1",
                         F.col("support").cast("bigint").alias("support")))
    averages = per_class.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").cast("bigint").alias("total"))
    macro = averages.select(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                            F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                            F.col("total").alias("support"))
    weighted = averages.select(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                               F.col("wr").alias("recall"), F.col("wf").alias("f1"),
                               F.col("total").alias("support"))
    return per_class.unionByName(macro).unionByName(weighted)


def macro_f1(report: DataFrame) -> float | None:
    row = report.where(F.col("label") == "macro avg").select("f1").first()
    return row[0] if row else None


def accuracy_value(df: DataFrame, label: str, prediction: str) -> float | None:
    return accuracy(df, label, prediction).first()["accuracy"]


def metrics_row(spark: SparkSession, model: str, train_rows: int, test_rows: int,
                acc: float | None, f1: float | None) -> DataFrame:
    return spark.createDataFrame(
        [(model, train_rows, test_rows, acc, f1)],
        "model string, train_rows bigint, test_rows bigint, accuracy double, macro_f1 double")
