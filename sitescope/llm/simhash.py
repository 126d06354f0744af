"""Link documents whose SimHash fingerprints differ in few bits.

A fingerprint has 64 bits. Each is 1 if it is set in over half of the hashes of
the document's shingles (runs of ``n`` words with A-Z lower-cased, repeats
included, joined by single spaces). Shorter texts are one shingle; null, empty and
blank ones have fingerprint 0 and are linked like any other.

Where two fingerprints differ in at most three bits, one of their halves differs
in at most one. So each fingerprint is indexed under both halves as they are and
under the variants of either half that leave out one bit: 66 keys, of which such a
pair has one in common. Rows shuffle on these keys and the fingerprints under each
key are verified together. Equal fingerprints are joined beforehand, and a key gives
one link per fingerprint, to the smallest one connected to it there, never a row
per pair.

Keys with more than CROWD fingerprints are indexed again in the same way, by the
halves of the half that the key leaves open. At most 18 bits differ then, so a
group can never hold more than 2**18 fingerprints, and its links are found by
flipping bits rather than by comparing all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sitescope.llm.storage import shared_folder
from sitescope.operators.components import connected_components

SEED = 42
CROWD = 4096     # fingerprints of one key that are compared with each other
SHINGLES = 1 << 16   # hashes counted at a time
DISTANCE = 3


def fingerprint(text: str | None, n: int = 3) -> int:
    """The fingerprint of one text."""
    words = (text or "").encode().lower().split()   # for bytes, both know ASCII only
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = max(len(words) - n, 0) + 1 if words else 0
    ends = ends[-last:] if last else ends
    counts = np.zeros(64, np.int64)
    for lo in range(0, last, SHINGLES):
        own = [joined[s:e] for s, e in zip(starts[lo: min(lo + SHINGLES, last)].tolist(), ends[lo: lo + SHINGLES].tolist())]
        hashes = np.fromiter(map(xxh64_intdigest, own, repeat(SEED)), np.uint64, len(own))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last, bitorder="little").tobytes(), "little")


def _bits(column: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(column, first).bitwiseAND(F.lit((1 << width) - 1))


def _variants(column: Column, first: int, width: int) -> list[Column]:
    """Keys of ``width`` bits of ``column`` from bit ``first``: as they are (``left_out``
    is negative), and without each one of them (``left_out`` is its number)."""
    part = _bits(column, first, width)
    whole = F.struct(F.lit(-1 - first).alias("left_out"), part.alias("rest"))
    return [whole, *[F.struct(F.lit(first + i).alias("left_out"),
                              part.bitwiseAND(F.lit((1 << width) - 1 - (1 << i))).alias("rest")) for i in range(width)]]


def lowest_near(prints: np.ndarray, crowd: int) -> np.ndarray:
    """For each of some distinct fingerprints in ascending order (unsigned), the
    position of the lowest one it is connected to. Up to ``crowd`` are compared with
    each other; for more, the bits in which they differ are flipped."""
    count = len(prints)
    if count <= crowd:
        near = np.zeros((count, count), bool)
        for i in range(count):
            near[i] = np.bitwise_count(prints ^ prints[i]) <= DISTANCE

        def step(low: np.ndarray) -> np.ndarray:
            return np.array([low[row].min() for row in near])
    else:
        span = int(np.bitwise_or.reduce(prints ^ prints[0]))
        free = [1 << b for b in range(64) if span >> b & 1]
        flips = np.array([sum(c) for k in range(1, DISTANCE + 1) for c in combinations(free, k)], np.uint64)

        def step(low: np.ndarray) -> np.ndarray:
            out = low.copy()
            for flip in flips:
                other = prints ^ flip
                at = np.minimum(np.searchsorted(prints, other), count - 1)
                out = np.minimum(out, np.where(prints[at] == other, low[at], count))
            return out
    low, before = np.arange(count), None
    while before is None or (low != before).any():
        before, low = low, step(low)
        low = low[low]
    return low


def _link(keys: list[str], most: int | None):
    """An Arrow function that takes rows sorted by ``keys`` (the last but one of them is
    ``left_out``) and gives links from fingerprints to the lowest they are connected to
    under their key. Fingerprints of keys with more than ``most`` come back with their
    keys instead, unlinked (``lowest`` is null)."""
    names, crowd = [*keys, "print", "lowest"], CROWD

    def batch_of(key: tuple | None, prints: np.ndarray, lowest: np.ndarray | None) -> pa.RecordBatch:
        columns = [pa.repeat(pa.scalar(k, pa.int64()), len(prints)) for k in key or [None] * len(keys)]
        low = pa.nulls(len(prints), pa.int64()) if lowest is None else pa.array(lowest.view(np.int64))
        return pa.RecordBatch.from_arrays([*columns, pa.array(prints.view(np.int64)), low], names=names)

    def linked(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = np.unique(prints)
        low = lowest_near(prints, crowd)
        moved = np.flatnonzero(low != np.arange(len(low)))
        return prints[moved], prints[low[moved]]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, size, crowded = None, [], 0, False
        for batch in batches:
            if not batch.num_rows:
                continue
            *by, prints = (c.to_numpy() for c in batch.columns)
            prints = prints.view(np.uint64)
            first = np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in by], axis=0)])
            after = np.r_[first[1:], len(prints)]
            for group in dict.fromkeys([0, len(first) - 1]):   # these may go on in other batches
                key = tuple(int(k[first[group]]) for k in by)
                if key != now:
                    if size > 1:
                        yield batch_of(None, *linked(np.concatenate(held)))
                    now, held, size, crowded = key, [], 0, False
                held.append(prints[first[group]: after[group]])
                size += len(held[-1])
                if crowded or most and size > most:
                    yield batch_of(now, np.concatenate(held), None)
                    held, size, crowded = [], 0, True
            first, after = first[1:-1], after[1:-1]
            # those equal in the bit left out are also together under the whole part
            bit = by[-2]
            ones = np.r_[0, np.cumsum((prints >> np.maximum(bit, 0).astype(np.uint64)) & np.uint64(1))].astype(np.int64)
            ones = ones[after] - ones[first]
            mixed = (after - first > 1) & ((bit[first] < 0) | (ones > 0) & (ones < after - first))
            first, after = first[mixed], after[mixed]
            pairs = after - first == 2
            one, two = prints[first[pairs]], prints[first[pairs] + 1]
            near = np.bitwise_count(one ^ two) <= DISTANCE
            found = [(np.maximum(one, two)[near], np.minimum(one, two)[near])]
            for lo, hi in zip(first[~pairs], after[~pairs]):
                if most and hi - lo > most:
                    yield batch_of(tuple(int(k[lo]) for k in by), prints[lo:hi], None)
                else:
                    found.append(linked(prints[lo:hi]))
            yield batch_of(None, *map(np.concatenate, zip(*found)))
        if size > 1:
            yield batch_of(None, *linked(np.concatenate(held)))

    return link


def simhash_components(documents: DataFrame, n: int = 3, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Return, per row of ``documents``, its id, its ``fingerprint`` (a long that holds
    the 64 bits) and ``component_id``, the smallest id that can be reached over links
    between fingerprints of at most three different bits, itself included. Rows that
    repeat an id count as copies of their own; null ids are never the smallest of
    documents with ids."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), n) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=[document, "fingerprint"])

    shared_folder(documents.sparkSession)
    id_type = documents.schema[document].dataType.simpleString()
    signed = documents.select(document, text).mapInArrow(sign, f"`{document}` {id_type}, fingerprint long").checkpoint()
    groups = signed.groupBy(F.col("fingerprint").alias("print")).agg(F.min(document).alias("first_id")).checkpoint()

    def links(keyed: DataFrame, keys: list[str], most: int | None) -> DataFrame:
        schema = ", ".join(f"{c} long" for c in [*keys, "print", "lowest"])
        return (keyed.select(*[F.col(k).cast("long") for k in keys], "print").repartition(*keys)
                .sortWithinPartitions(*keys).mapInArrow(_link(keys, most), schema).checkpoint())

    own = F.col("print")
    first = links(groups.select("print", F.inline(F.array(*_variants(own, 0, 32), *_variants(own, 32, 32)))),
                  ["left_out", "rest"], CROWD)
    crowded = first.where("lowest is null").withColumnsRenamed({"left_out": "outer_left_out", "rest": "outer_rest"})
    lower = F.col("outer_left_out").isin(-1, *range(32))   # then the upper half is open
    inner = F.when(lower, F.array(*_variants(own, 32, 16), *_variants(own, 48, 16))).otherwise(
        F.array(*_variants(own, 0, 16), *_variants(own, 16, 16)))
    second = links(crowded.select("outer_left_out", "outer_rest", "print", F.inline(inner)),
                   ["outer_left_out", "outer_rest", "left_out", "rest"], None)

    edges = first.where("lowest is not null").select("print", "lowest").union(second.select("print", "lowest"))
    component = connected_components(edges.distinct(), "print", "lowest")
    members = (groups.join(component, "print", "left").withColumn("component", F.coalesce("component", "print"))
               .checkpoint())
    # grouped by a hash too, so that Spark shuffles the result and can split a large component in the join
    lowest = (members.groupBy("component", F.hash("component").alias("component_hash"))
              .agg(F.min("first_id").alias("component_id")).drop("component_hash"))
    known = members.join(lowest, "component").select(F.col("print").alias("fingerprint"), "component_id")
    return signed.join(known, "fingerprint").select(document, "fingerprint", "component_id")
