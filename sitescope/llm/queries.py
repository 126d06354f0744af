"""The text operators applied to a folder of tables.

Each query takes ``(spark, folder)``, reads whole tables and returns one row
per document, or per query vector and neighbour. Texts are returned as SHA-256
digests, so that results stay small; the operators return the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.llm import (collocations, fingerprints, lines, mixing, neighbours, passages, personal_data, quality,
                           search, simhash, tokens, toxicity)
from sitescope.llm.near_duplicates import near_duplicate_classes
from sitescope.llm.storage import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    shared_folder(spark)   # operators store rows there
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The vocabulary with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many lie in passages of 13 words or more
    that an earlier document has, and the digest of the rest."""
    kept = passages.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many an earlier document has, and the
    digest of the rest."""
    kept = lines.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of
    the text decoded from them."""
    coded = tokens.round_trip(_table(spark, folder, "documents"), vocabulary_path())
    return coded.select("doc_id", (F.length("token_bytes") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_bytes", 256).alias("ids_sha256"),
                        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, beside
    the size and the target of its source."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document (five-word runs, similarity
    of 0.8 or more) and how many documents it is linked to."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def _fold(parts: int) -> Column:
    """A document's part out of ``parts``, from the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. Labels of one third, the held-out documents, are not used."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold(3) != 1)
    model = toxicity.train(documents, labels)
    return toxicity.score(documents, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document. Labels of one fifth, the held-out documents, are not used."""
    described = quality.describe(_table(spark, folder, "documents")).checkpoint()
    model = quality.train(described, _table(spark, folder, "labels").where(_fold(5) != 0))
    return quality.score(described, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how
    alike they are to each other and to the next document."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document and their number by kind."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    counts = [personal_data.count_kind(F.col("base"), kind).alias(f"n_{kind}")
              for kind in personal_data.RULES]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item, to find
    where its text or its subject occurs in the corpus."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among the documents
    it is linked to through fingerprints of at most three different bits."""
    found = simhash.simhash_components(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of two to four words of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))
