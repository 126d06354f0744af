"""Stages of the corpus pipeline on documents with null and repeated ids."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long"


def _rows(frame):
    return Counter((r.doc_id, r.text) for r in frame.collect())


def test_near_duplicates_keep_one_row_of_each_class(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(None, a), (7, b), (7, b), (7, b), (7, c), (None, d), (9, d), (3, d), (None, None), (None, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert _rows(kept) == Counter([(None, a), (7, b), (7, c), (3, d), (None, None), (None, None), (5, "")])


def test_mix_takes_rows_with_null_and_repeated_ids(spark):
    # one source is its own target, so each row is taken once
    rows = [(None, "one two"), (None, "three"), (4, "five six"), (4, "five six"), (4, "seven"), (None, "three")]
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in rows], SCHEMA)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert _rows(mixed) == Counter(rows)


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    """All stages on made-up documents: copies and near copies go, no blank text is left and
    columns named like those the operators work with keep their values."""
    rng = random.Random(2)
    texts = [" ".join(f"t{rng.randrange(500)}" for _ in range(60)) for _ in range(40)]
    texts += [texts[0], texts[1] + " one more", "a line that others have", "a line that others have", None, " \n"]
    names = ("repeats", "copies", "toxic_score", "kept_text", "score")
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or ""), *[f"{n}-{i}" for n in names])
                                  for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{n} string" for n in names))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 20)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert all(r[n] == f"{n}-{r.doc_id}" for r in docs.collect() for n in names), name
    kept = {r.doc_id for r in docs.collect()}
    assert not kept & {40, 41, 43, 44, 45} and all((r.text or "").strip() for r in docs.collect())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
