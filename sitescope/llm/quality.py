"""Score documents for quality from simple statistics of their text.

Random Fourier features approximate a Gaussian kernel over the statistics.
Ridge regression on them needs only sums over documents: every partition adds
up its own, and the summed normal equations, whose size does not depend on the
data, are solved at once. Isotonic regression turns the result into a
probability.

Statistics use whole texts; null texts count as empty and get a score like any
other. Labels other than 0 and 1 are ignored. Without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.words import ngrams, pieces, split_words, text_bytes, text_of_word

FEATURES, WIDTH, RIDGE, SLICES = 256, 3.0, 1e-3, 16

_KINDS = np.zeros(256, np.int8)        # letters and bytes beyond ASCII
_KINDS[ord("A"): ord("Z") + 1] = 1
_KINDS[ord("0"): ord("9") + 1] = 2
_KINDS[[ord(c) for c in ".,;:'\"?()"]] = 3
_KINDS[[ord(c) for c in "!#$%&*+-/<=>@[\\]^_`{|}~"]] = 4
_KINDS[[32, *range(9, 14)]] = 5


def _distinct_share(keys: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Share of each text's keys that are distinct; 1 for texts without any."""
    tagged = np.unique((owner.astype(np.uint64) << np.uint64(40)) | (keys >> np.uint64(24)))
    distinct = np.bincount((tagged >> np.uint64(40)).astype(np.int64), minlength=texts)
    total = np.bincount(owner, minlength=texts)
    return np.where(total, distinct / np.maximum(total, 1), 1.0)


def statistics(texts: pa.Array) -> np.ndarray:
    """One line of statistics for each text."""
    lines = [np.zeros((0, 11))]
    for _, piece in pieces(texts):
        data, offsets = text_bytes(piece)
        size, kinds = np.diff(offsets), _KINDS[data]
        share = []
        for kind in range(1, 6):
            sums = np.r_[0, np.cumsum(kinds == kind)]
            share.append((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1))
        words = split_words(piece)
        owner, count = text_of_word(words), np.diff(words.bounds)
        length = np.bincount(owner, words.ends - words.starts, len(piece)) / np.maximum(count, 1)
        ends_in_symbol = np.isin(kinds[words.ends - 1], [4]) if len(words.ends) else np.zeros(0, bool)
        grams, at = ngrams(words, 3)
        lines.append(np.stack([
            *share, np.log1p(count), length, np.bincount(owner, ends_in_symbol, len(piece)) / np.maximum(count, 1),
            _distinct_share(words.hashes, owner, len(piece)), _distinct_share(grams, owner[at], len(piece)),
            np.log1p(size)], axis=1))
    return np.concatenate(lines)


class QualityModel(NamedTuple):
    """Standardisation, random features, ridge weights and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    axes: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos(np.clip((stats - self.mean) / self.scale, -8, 8) @ self.axes + self.phases)
        return np.c_[waves * np.sqrt(2 / len(self.phases)), np.ones(len(stats))]

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.levels, self.chances)


def isotonic(levels: np.ndarray, counts: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising chances for increasing ``levels``: neighbouring groups whose shares
    fall are pooled. Returns the mean level and the chance of each pool."""
    pools: list[list[float]] = []
    for level, n, hits in zip(levels, counts, positives):
        pools.append([level * n, n, hits])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total, n, hits = np.array(pools, float).T
    return total / n, hits / n


def describe(documents: DataFrame, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Return each document's id and its ``statistics``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = statistics(batch.column(1))
            bounds = pa.array(np.arange(len(stats) + 1) * stats.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(bounds, stats.ravel())],
                                             names=[document, "statistics"])
    kind = documents.schema[document].dataType.simpleString()
    return documents.select(document, text).mapInArrow(run, f"`{document}` {kind}, statistics array<double>")


def _lines(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def train(described: DataFrame, labels: DataFrame, document: str = "doc_id", label: str = "quality",
          seed: int = 3) -> QualityModel:
    """Fit on the documents of :func:`describe` that ``labels`` has."""
    known = labels.where(F.col(label).isin(0, 1)).select(document, F.col(label).cast("double").alias("label"))
    rows = described.join(known, document).select("statistics", "label").checkpoint()
    width = 11
    moments = rows.agg(F.count("*"), *[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    rng = np.random.default_rng(seed)
    empty = QualityModel(np.zeros(width), np.ones(width), rng.normal(size=(width, FEATURES)) / WIDTH,
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    if not moments[0]:
        return empty
    model = empty._replace(mean=np.array(moments[1: width + 1]), scale=np.maximum(moments[width + 1:], 1e-6))

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_lines(batch.column(0)))
            total += x.T @ np.c_[x, np.asarray(batch.column(1))]
        yield packed(dict(enumerate(np.array_split(total, SLICES))))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(sums)
        yield packed(total)

    def packed(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                           pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                          names=["part", "sums"])

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.features(_lines(batch.column(0))) @ model.weights
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column(1)], names=["raw", "label"])

    schema = "part int, sums binary"
    parts = (rows.mapInArrow(partial_sums, schema).repartition(SLICES, "part").mapInArrow(add_up, schema)
             .orderBy("part").collect())
    sums = np.frombuffer(b"".join(bytes(r["sums"]) for r in parts)).reshape(FEATURES + 1, FEATURES + 2)
    penalty = RIDGE * moments[0] * np.diag(np.r_[np.full(FEATURES, 1.0), 0.0]) / FEATURES
    model = model._replace(weights=np.linalg.solve(sums[:, :-1] + penalty + 1e-9 * np.eye(FEATURES + 1), sums[:, -1]))
    levels = (rows.mapInArrow(raw_scores, "raw double, label double").groupBy(F.round("raw", 3).alias("level"))
              .agg(F.count("*").alias("n"), F.sum("label").alias("hits")).orderBy("level").collect())
    at, chances = isotonic(*np.array([tuple(r) for r in levels], float).T)
    return model._replace(levels=at, chances=chances)


def score(described: DataFrame, model: QualityModel, document: str = "doc_id") -> DataFrame:
    """Return each document's id and ``score`` (0 to 1, higher: more likely good)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(_lines(batch.column(1))))],
                                             names=[document, "score"])
    kind = described.schema[document].dataType.simpleString()
    return described.select(document, "statistics").mapInArrow(run, f"`{document}` {kind}, score double")
