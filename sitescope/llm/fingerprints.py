"""Fingerprint documents by consistent weighted sampling.

A document is the multiset of its runs of ``RUN`` words. For each of SAMPLES
samples, every term draws gamma and uniform variates fixed by its hash; with
the term's count they give a value, and the term with the smallest one is the
sample, together with that value. Terms may share variates, but never a sample. Two
documents have equal samples as often as their generalised Jaccard similarity,
the sum of the smaller counts over the sum of the larger ones.

Null and empty texts have no terms and share one fingerprint; texts with fewer
than RUN words count as one term. Texts of any length are used whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.words import mix, ngrams, pieces, split_words, text_of_word

RUN, SAMPLES = 2, 128
VARIATES = 1 << 21    # a term takes its variates from this many shared ones
CHUNK_TERMS = 1 << 15


@cache
def _variates() -> tuple[np.ndarray, ...]:
    """Windows of SAMPLES variates: values of terms that occur once, then the
    logarithm of the one gamma variate, the other one, and the uniform shift."""
    rng = np.random.default_rng(23)
    size = VARIATES + SAMPLES
    scale, shift = rng.gamma(2, 1, size), rng.uniform(size=size)
    log_c = np.log(rng.gamma(2, 1, size))
    once = log_c + scale * (shift - 1)
    return tuple(np.lib.stride_tricks.sliding_window_view(x.astype(np.float32), SAMPLES)
                 for x in (once, log_c, scale, shift))


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One line of SAMPLES 16-bit samples for each text."""
    once, log_c, scale, shift = _variates()
    least = np.full((len(texts), SAMPLES), np.inf, np.float32)
    chosen = np.zeros((len(texts), SAMPLES), np.uint64)
    for start, piece in pieces(texts):
        words = split_words(piece)
        grams, at = ngrams(words, RUN)
        owner = text_of_word(words)[at]
        short = np.flatnonzero((np.diff(words.bounds) > 0) & (np.diff(words.bounds) < RUN))
        grams = np.r_[grams, words.hashes[words.bounds[short]]]
        owner = np.r_[owner, short].astype(np.uint64)
        terms, counts = np.unique((owner << np.uint64(42)) | (grams >> np.uint64(22)), return_counts=True)
        owner, place = (terms >> np.uint64(42)).astype(np.int64) + start, (terms % np.uint64(VARIATES)).astype(np.int64)
        for lo in range(0, len(terms), CHUNK_TERMS):
            part = slice(lo, lo + CHUNK_TERMS)
            value, many = once[place[part]], np.flatnonzero(counts[part] > 1)
            if len(many):
                rows = place[part][many]
                step = np.floor(np.log(counts[part][many]).astype(np.float32)[:, None] / scale[rows] + shift[rows])
                value[many] = log_c[rows] - scale[rows] * (step - shift[rows] + 1)
            own, begin = np.unique(owner[part], return_index=True)
            low, group = np.minimum.reduceat(value, begin, axis=0), np.repeat(np.arange(len(own)), np.diff(np.r_[begin, len(value)]))
            # of terms with equal values the one with the smallest hash counts: it comes first, so it is written last
            row, sample = (x[::-1] for x in np.nonzero(value == low[group]))
            winner = np.zeros(low.shape, np.uint64)
            winner[group[row], sample] = terms[part][row] << np.uint64(22)
            better = low < least[own]
            chosen[own] = np.where(better, winner, chosen[own])
            least[own] = np.where(better, low, least[own])
    return (mix(mix(chosen) + least.view(np.uint32)) >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of fingerprints, line by line."""
    return (a == b).mean(axis=1)


def as_text(prints: np.ndarray) -> list[str]:
    """Fingerprints as lowercase hexadecimal digits."""
    return [line.astype(">u2").tobytes().hex() for line in prints]


def with_following(documents: DataFrame, document: str = "doc_id", text: str = "text",
                   bucket_rows: int = 2000) -> DataFrame:
    """Rows (``bucket``, ``borrowed``, ``id``, ``text``), dealt and sorted so that
    each document is followed, in the same partition, by the one with the next
    smaller id, and the last by the first. Buckets are ranges of ids that end at
    existing ids; each also gets the document that follows its last one, marked
    ``borrowed``."""
    rows = documents.select(F.col(document).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    count, top = rows.agg(F.count("*"), F.max("id")).first()
    buckets = max(1, count // bucket_rows)
    cuts: list[int] = []
    if buckets > 1:
        steps = F.lit([i / buckets for i in range(1, buckets)])
        found = rows.agg(F.percentile_approx("id", steps, F.lit(max(10_000, 10 * buckets)))).first()[0]
        cuts = sorted(set(found) - {top})
    borders = F.lit(cuts) if cuts else F.array().cast("array<long>")
    own = F.size(F.filter(borders, lambda cut: cut < F.col("id")))
    also = F.when(F.col("id") == F.lit(top), F.lit(0)).when(F.array_contains(borders, F.col("id")), own + 1)
    places = F.array_compact(F.array(F.struct(own.alias("bucket"), F.lit(False).alias("borrowed")),
                                     F.when(also.isNotNull(), F.struct(also.alias("bucket"), F.lit(True).alias("borrowed")))))
    return (rows.select(F.explode(places).alias("place"), "id", "text").select("place.*", "id", "text")
            .repartition(len(cuts) + 1, "bucket").sortWithinPartitions("bucket", "borrowed", F.desc("id")))


def compare_with_edits(documents: DataFrame, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, whose last half
    is replaced by the start of the document with the next smaller id. Returns
    the id, ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness
    of the document's fingerprint to that of its edit and of the next document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                held += zip(*(c.to_pylist() for c in batch.slice(lo, 500).columns))
                if len(held) > 1:
                    yield finish(held)
                    held = held[-1:]

    def finish(held: list[tuple]) -> pa.RecordBatch:
        texts = [row[3] for row in held]
        prints = fingerprints(pa.array(texts, pa.string()))
        at = [i for i, (a, b) in enumerate(zip(held, held[1:])) if not a[1] and a[0] == b[0]]
        edits = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in at]
        edited = fingerprints(pa.array(edits, pa.string()))
        own = prints[at] if at else prints[:0]
        return pa.RecordBatch.from_arrays(
            [pa.array([held[i][2] for i in at], pa.int64()), pa.array([len(texts[i]) for i in at], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edits], pa.string()),
             pa.array(as_text(own), pa.string()), pa.array(as_text(edited), pa.string()),
             pa.array(likeness(own, edited), pa.float64()),
             pa.array(likeness(own, prints[np.array(at, int) + 1]), pa.float64())], names=names)

    names = [document, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return with_following(documents, document, text).mapInArrow(
        run, f"`{document}` long, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")
