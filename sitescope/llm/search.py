"""Rank documents for queries by their words, without an index of the documents.

All terms of the queries go into one Aho-Corasick automaton, which is broadcast.
Every term in it begins and ends with a space, and so does every word of a text
once the other separators are spaces, so the automaton finds whole words only.
One scan of the texts counts the documents that hold each term; a second one
scores each document for the queries its terms belong to and keeps the best of
each partition, from which Spark takes the best of all.

Terms are maximal runs of ASCII letters, digits and all characters beyond ASCII,
with A-Z lower-cased. A term that is found in ``df`` of the N documents with
terms weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``. A document of n terms,
where the mean is L / N, scores the sum over a query's distinct terms of
``w * (10**9 tf div (1000 tf + 20 m))`` with ``m = 50 + 50 n N div L``.

Queries are read in blocks of about BLOCK_TERMS terms, each with an automaton and
scans of its own, so what is broadcast stays bounded. Null and empty texts have
no terms: such documents are never found, such queries find nothing. Queries that
repeat an id count as one with the terms of all; documents that repeat an id are
ranked each by itself, and those without an id come after others of their score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.llm.words import pieces, text_bytes

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_TERMS = 200_000
SCORE_CELLS = 1 << 22   # scores held at a time: documents times queries
NO_ID = np.iinfo(np.int64).max

# bytes outside terms become spaces, A-Z become a-z
_AS_TERMS = np.array([c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256)], np.uint8)


class Found(NamedTuple):
    """Terms found in some texts: ``tf`` times term ``term`` in text ``text``,
    and each text's number of terms of any kind."""

    text: np.ndarray
    term: np.ndarray
    tf: np.ndarray
    lengths: np.ndarray


def _automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Finds each term between spaces, in UTF-8 bytes read as one character each."""
    automaton = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        automaton.add_word(f" {term.encode().decode('latin-1')} ", i)
    automaton.make_automaton()
    return automaton


def _find(automaton: ahocorasick.Automaton, terms: int, texts: pa.Array) -> Found:
    data, bounds = text_bytes(texts)
    data = _AS_TERMS[data].tobytes()
    lengths, found = np.zeros(len(texts), np.int64), []
    for i, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        text = data[lo:hi]
        lengths[i] = len(text.split())
        hits = map(itemgetter(1), automaton.iter(f" {text.decode('latin-1')} "))
        found.append(np.fromiter(hits, np.int64) + i * terms)
    keys, tf = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
    return Found(keys // terms, keys % terms, tf, lengths)


def _count(texts: DataFrame, terms: list[str]) -> tuple[np.ndarray, int, int]:
    """Documents that hold each term, documents that hold any, and their number of terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, held = _automaton(terms), np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for _, piece in pieces(batch.column(1)):
                found = _find(automaton, len(terms), piece)
                held[:-2] += np.bincount(found.term, minlength=len(terms))
                held[-2:] += np.count_nonzero(found.lengths), found.lengths.sum()
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["place", "documents"])

    held = np.zeros(len(terms) + 2, np.int64)
    for row in (texts.mapInArrow(count, "place long, documents long")
                .groupBy("place").agg(F.sum("documents").alias("documents")).collect()):
        held[row["place"]] = row["documents"]
    return held[:-2], int(held[-2]), int(held[-1])


def _best(query: np.ndarray, score: np.ndarray, document: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` highest scores of each query, ties to smaller ids."""
    order = np.lexsort((document, -score, query))
    query = query[order]
    stays = np.arange(len(query)) - np.searchsorted(query, query) < top
    return query[stays], score[order][stays], document[order][stays]


def _rank_block(texts: DataFrame, terms: list[str], postings: list[list[int]], queries: int, top: int) -> DataFrame:
    """Each partition's best documents for the queries 0 to ``queries`` - 1;
    ``postings`` lists the queries of each term."""
    df, n_texts, n_terms = _count(texts, terms)
    weight = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * int(d) + 1))) for d in df], np.int64)
    sizes = np.array([len(p) for p in postings])
    first, of_term = np.cumsum(sizes) - sizes, np.concatenate([np.array(p, np.int64) for p in postings])
    shared = texts.sparkSession.sparkContext.broadcast((terms, weight, sizes, first, of_term))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight, sizes, first, of_term = shared.value
        automaton = _automaton(terms)
        best, least = (np.zeros(0, np.int64),) * 3, np.ones(queries, np.int64)
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for start, piece in pieces(batch.column(1)):
                found = _find(automaton, len(terms), piece)
                m = 50 + 50 * found.lengths * n_texts // max(n_terms, 1)
                part = weight[found.term] * (10**9 * found.tf // (1000 * found.tf + 20 * m[found.text]))
                step = max(1, SCORE_CELLS // queries)
                for lo in range(0, len(piece), step):
                    own = slice(*np.searchsorted(found.text, [lo, lo + step]))
                    term, text = found.term[own], found.text[own] - lo
                    times = sizes[term]
                    at = np.arange(times.sum()) + np.repeat(first[term] - np.cumsum(times) + times, times)
                    score = np.zeros((min(step, len(piece) - lo), queries), np.int64)
                    np.add.at(score.ravel(), np.repeat(text, times) * queries + of_term[at], np.repeat(part[own], times))
                    row, query = np.nonzero(score >= least)
                    best = _best(*(np.concatenate(both) for both in zip(
                        best, (query, score[row, query], ids[start + lo + row]))), top)
                    full = np.flatnonzero(np.bincount(best[0], minlength=queries) == top)
                    least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], names=["query", "score", "document"])

    return texts.mapInArrow(rank, "query long, score long, document long")


def search(documents: DataFrame, queries: DataFrame, top: int = 50, document: str = "doc_id", text: str = "text",
           query: str = "item_id", query_text: str = "text") -> DataFrame:
    """Return for each query its id, ``rank`` (from 1), the document's id (a long)
    and ``score`` for the ``top`` documents with the highest scores above 0, ties
    to smaller ids."""
    texts = documents.select(F.col(document).cast("long").alias("document"), F.col(text).alias("text"))
    terms_of = queries.select(F.col(query).alias("query"), F.explode(F.array_distinct(F.regexp_extract_all(
        F.translate(query_text, UPPER, LOWER), F.lit(TERM), F.lit(0)))).alias("term")).distinct()
    blocks = math.ceil(terms_of.count() / BLOCK_TERMS)
    found = []
    for block in range(blocks):
        items: dict[object, int] = {}
        postings: dict[str, list[int]] = {}
        for row in terms_of.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect():
            postings.setdefault(row["term"], []).append(items.setdefault(row["query"], len(items)))
        if items:
            names = documents.sparkSession.createDataFrame(
                [(i, name) for name, i in items.items()],
                f"number long, `{query}` {queries.schema[query].dataType.simpleString()}")
            best = _rank_block(texts, list(postings), list(postings.values()), len(items), top)
            found.append(best.join(F.broadcast(names), F.col("query") == F.col("number")).drop("query", "number"))
    if not found:
        found = [texts.select(F.lit(0).cast("long").alias("score"), "document",
                              F.lit(None).cast(queries.schema[query].dataType).alias(query)).limit(0)]
    place = Window.partitionBy(query).orderBy(F.desc("score"), "document")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
            .select(query, "rank", F.nullif("document", F.lit(int(NO_ID))).alias(document), "score"))
