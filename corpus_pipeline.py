"""Prepare a corpus for training: filter, deduplicate, mix and encode it.

``run`` applies the stages in order to the ``documents`` table of a folder.
Each stage takes the documents that the stage before it kept, and is written
as Parquet, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.llm import lines, mixing, near_duplicates, queries, tokens, toxicity
from sitescope.session import ensure_checkpoint_dir, warehouse_dir

TOXIC = 0.7   # score from which a document is rejected


def _scratch(spark: SparkSession) -> str:
    """The shared folder for stored rows."""
    return ensure_checkpoint_dir(spark, f"{warehouse_dir(spark)}/checkpoints")


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model trained on the folder's labels does not call toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.score_column(model)("text") < TOXIC)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds. Documents without any
    word left go: there is nothing to learn from them."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("__row"))
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return (lines.drop_repeated_lines(rows).where(F.col("kept_text").rlike(mixing.WORD))
            .select(*[changed.get(c, F.col("__row")[c]).alias(c) for c in docs.columns]))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates, and all
    documents like no other. Ids may be null (these come last) or repeated."""
    # row numbers depend on how the rows are read, so they are stored before they are used
    path = f"{_scratch(spark)}/rows-{uuid.uuid4().hex}"
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    classes = near_duplicates.near_duplicate_classes(rows, document="__row").select("__row", "class_id")
    first = (classes.join(rows.select("__row", "doc_id"), "__row").groupBy("class_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")).select("first.__row"))
    return rows.join(first, "__row").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it. Ids may be null or repeated."""
    # equal rows share a key made from all columns, and what the mix takes of them is added up
    nulls = [F.col(c).isNull() for c in docs.columns]
    keyed = docs.withColumn("__row", F.concat_ws("-", *[F.xxhash64(F.lit(i), *nulls, *docs.columns) for i in (1, 2)]))
    taken = mixing.mix_sources(keyed, document="__row").groupBy("__row").agg(F.sum("copies").alias("__copies"))
    return (keyed.dropDuplicates(["__row"]).join(taken.where("__copies > 0"), "__row")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), "__copies"))).select(*docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return tokens.encode(docs, queries.vocabulary_path())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", mixed_sources),
    ("encode", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; return the last stage's rows."""
    base = f"{_scratch(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
