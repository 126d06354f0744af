"""Find keys that several documents share, without shuffling the others.

Every partition counts its keys in a sketch whose counters stop at two. The
partition sketches are merged slice by slice; the merged sketch never
underestimates a count, so a key below two in it is certainly unique. Only the
other keys are shuffled and grouped exactly (:func:`later_occurrences`).

The merged sketch holds one bit per cell and is broadcast: its size is fixed by
:class:`Shape`, never by the data. When far more distinct keys than cells
arrive, more unique keys pass on to the exact step; the result stays the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.words import mix

SLICE_CELLS = 1 << 22
FLUSH_CELLS = 1 << 23   # cells kept in memory before a partial sketch is written


class Shape(NamedTuple):
    """``probes`` cells per key among ``2**log_cells``. With ``rows`` each probe
    has its own share of the cells (a count-min sketch), otherwise all probes
    share them (a Bloom filter)."""

    log_cells: int
    probes: int
    rows: bool

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """The cells of each key, one line per probe."""
        bits = self.log_cells - (self.probes.bit_length() - 1 if self.rows else 0)
        out = np.empty((self.probes, len(keys)), np.int64)
        for i in range(self.probes):
            h = mix(keys + np.uint64((2 * i + 1) * 0x9E3779B97F4A7C15 % 2**64))
            out[i] = (h >> np.uint64(64 - bits)).astype(np.int64) + (i << bits if self.rows else 0)
        return out


class SharedKeys:
    """The merged sketch: tells which keys may occur in two documents or more."""

    def __init__(self, shape: Shape, slices: dict[int, bytes]):
        self.shape, self.slices, self.plane = shape, slices, None

    def __getstate__(self):
        return self.shape, self.slices, None

    def __setstate__(self, state):
        self.shape, self.slices, self.plane = state

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        if self.plane is None:
            self.plane = np.zeros((1 << self.shape.log_cells) // 8, np.uint8)
            for k, packed in self.slices.items():
                part = np.frombuffer(zlib.decompress(packed), np.uint8)
                self.plane[k * SLICE_CELLS // 8: k * SLICE_CELLS // 8 + len(part)] = part
        found = np.ones(len(keys), bool)
        for cells in self.shape.cells(keys):
            found &= (self.plane[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
        return found


def _planes(cells: np.ndarray) -> Iterator[dict]:
    """The slices of a sketch of ``cells``: which are hit at all, and which twice."""
    hit, counts = np.unique(cells, return_counts=True)
    cuts = np.searchsorted(hit, np.arange(0, int(hit[-1]) + SLICE_CELLS + 1, SLICE_CELLS)) if len(hit) else [0]
    for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        if lo < hi:
            once, twice = np.zeros(SLICE_CELLS, bool), np.zeros(SLICE_CELLS, bool)
            once[hit[lo:hi] - k * SLICE_CELLS] = True
            twice[hit[lo:hi][counts[lo:hi] > 1] - k * SLICE_CELLS] = True
            yield {"slice": k, "once": zlib.compress(np.packbits(once), 1),
                   "twice": zlib.compress(np.packbits(twice), 1)}


_PLANES = pa.schema([("slice", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])


def shared_keys(texts: DataFrame, keys_of: Callable[[pa.Array], Iterator[np.ndarray]], shape: Shape):
    """Broadcast a :class:`SharedKeys` over the keys that ``keys_of`` takes from
    the only column of ``texts``; it gives each document's keys once."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for keys in keys_of(batch.column(0)):
                held.append(shape.cells(keys).ravel())
                count += len(held[-1])
                if count >= FLUSH_CELLS:
                    for row in _planes(np.concatenate(held)):
                        yield pa.RecordBatch.from_pylist([row], _PLANES)
                    held, count = [], 0
        if count:
            for row in _planes(np.concatenate(held)):
                yield pa.RecordBatch.from_pylist([row], _PLANES)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                k = row["slice"]
                a, b = (np.frombuffer(zlib.decompress(row[c]), np.uint8) for c in ("once", "twice"))
                if k in once:
                    twice[k] = twice[k] | b | (once[k] & a)
                    once[k] = once[k] | a
                else:
                    once[k], twice[k] = a, b
        for k, plane in twice.items():
            if plane.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()),
                                                  "twice": [zlib.compress(plane, 1)]})

    parts = texts.mapInArrow(sketch, "slice int, once binary, twice binary")
    slices = max(1, (1 << shape.log_cells) // SLICE_CELLS)
    merged = parts.repartition(min(slices, 64), "slice").mapInArrow(merge, "slice int, twice binary")
    found = SharedKeys(shape, {r["slice"]: bytes(r["twice"]) for r in merged.collect()})
    return texts.sparkSession.sparkContext.broadcast(found)


def later_occurrences(found: DataFrame, key: str, document: str, split: bool = True) -> DataFrame:
    """For each document, the keys (column ``__repeats``) that a document with a
    smaller id has too. ``found`` has one row for each key of a document.

    The smallest id per key is a partial aggregate. With ``split``, grouping by
    the key's hash too makes Spark shuffle the result for the join, which it can
    then split where one key is found in most documents. Without it the join
    needs one shuffle less, which suits keys so many that no single one weighs much.
    """
    if split:
        first = (found.groupBy(key, F.hash(key).alias("key_hash"))
                 .agg(F.min(document).alias("first_document"), F.max(document).alias("last_document"))
                 .where("last_document > first_document").select(key, "first_document"))
    else:
        first = found.groupBy(key).agg(F.min(document).alias("first_document"))
    return (found.join(first, key).where(F.col(document) > F.col("first_document"))
            .groupBy(document).agg(F.collect_list(key).alias("__repeats")))
