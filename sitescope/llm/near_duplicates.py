"""Join documents whose sets of word n-grams are similar.

MinHash signatures are cut into bands; the numbers of bands and rows follow
from the similarity and the recall asked for. Documents are shuffled on their
band hashes, and every pair with a common band hash is verified on the full
n-gram sets.

Groups of any size are handled without a row per pair: documents with equal
sets are joined once, as one representative; the representatives of a bucket
are cut into chunks of at most about CHUNK, and each pair of chunks that share a
bucket is verified by one task as a matrix product. It gives each document's
number of links and its lowest linked document; connected components of these
are the classes.

Texts with fewer than n words are compared by all their words as one n-gram.
Null and empty texts and those of white space alone are like no other. Rows
that repeat a document id count as copies.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.words import PIECE_BYTES, mix, ngrams, pieces, split_words
from sitescope.operators.components import connected_components

CHUNK = 512
COLUMNS = 4096
ROWS = 256   # rows that a task turns into Python objects at a time
SETS = pa.schema([("one", pa.int64()), ("two", pa.int64()), ("id", pa.int64()),
                  ("copies", pa.int64()), ("in_one", pa.bool_()), ("grams", pa.binary())])


def banding(similarity: float, recall: float, most: int = 128) -> tuple[int, int]:
    """Bands and rows per band, at most ``most`` hashes in all, with the longest
    bands for which a pair of this ``similarity`` meets with this ``recall``."""
    for rows in range(most, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)) if similarity < 1 else 1
        if bands * rows <= most:
            return bands, rows
    raise ValueError(f"no banding of {most} hashes reaches a recall of {recall} at {similarity}")


def ngram_sets(texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Piece by piece, the sorted distinct n-gram hashes of each text, one after
    the other, and their bounds."""
    for _, piece in pieces(texts):
        words = split_words(piece)
        grams, at = ngrams(words, n)
        first = np.searchsorted(at, words.bounds)
        sets = []
        for i, (lo, hi) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            if 0 < hi - lo < n:
                digest = hashlib.blake2b(words.hashes[lo:hi].tobytes(), digest_size=8).digest()
                sets.append(np.frombuffer(digest, np.uint64))
            else:
                sets.append(np.unique(grams[first[i]: first[i + 1]]))
        yield np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def set_batches(rows: Iterable[tuple], size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches of rows as in SETS, each cut once its sets have ``size`` bytes: a set that
    goes to many tasks is never held that many times."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row[-1])
        if total >= size:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held))), names=SETS.names)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held))), names=SETS.names)


def _band_hashes(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One line of band hashes for every set; the sets must not be empty."""
    rng = np.random.default_rng(11)
    out = np.zeros((len(bounds) - 1, bands), np.uint64)
    for band in range(bands):
        value = np.full(len(bounds) - 1, band + 1, np.uint64)
        for factor, shift in rng.integers(1, 2**63, (rows, 2), dtype=np.uint64):
            least = np.minimum.reduceat(grams * (factor * np.uint64(2) + np.uint64(1)) + shift, bounds[:-1])
            value = mix(value * np.uint64(0x2545F4914F6CDD1D) + least)
        out[:, band] = value
    return out


def _intersections(left: list[np.ndarray], right: list[np.ndarray] | None) -> np.ndarray:
    """Sizes of the common part of every set in ``left`` and every one in
    ``right`` (or ``left``), by products of membership matrices."""
    sets = left + (right or [])
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.r_[True, grams[1:] != grams[:-1]]
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.cumsum(new & common)[common] - 1
    sizes = np.zeros((len(left), len(right or left)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        lo, hi = np.searchsorted(column, [start, start + COLUMNS])
        member = np.zeros((len(sets), int(column[hi - 1]) - start + 1), np.float32)
        member[owner[lo:hi], column[lo:hi] - start] = 1
        sizes += member[: len(left)] @ (member[len(left):] if right else member).T
    return sizes


def _verify(ids: np.ndarray, side: np.ndarray, copies: np.ndarray, sets: list[np.ndarray],
            similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with links across two chunks (or within one), their numbers of linked
    documents and the smallest id that each is connected to here."""
    ids, at = np.unique(ids, return_index=True)
    side, copies, sets = side[at], copies[at], [sets[i] for i in at]
    lengths = np.array([len(s) for s in sets], float)
    linked = np.zeros((len(ids), len(ids)), bool)
    a, b = np.flatnonzero(side), np.flatnonzero(~side)
    if len(b) == 0:
        a, b = a, a
        common = _intersections([sets[i] for i in a], None)
    elif len(a) == 0:
        return ids[:0], copies[:0], ids[:0]
    else:
        common = _intersections([sets[i] for i in a], [sets[i] for i in b])
    union = lengths[a][:, None] + lengths[b][None, :] - common
    close = common >= similarity * union - 1e-6
    linked[np.ix_(a, b)] = close
    linked[np.ix_(b, a)] = close.T
    np.fill_diagonal(linked, False)
    links = linked @ copies
    lowest, before = np.arange(len(ids)), None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.minimum(lowest, np.where(linked, lowest[None, :], len(ids)).min(axis=1))
        lowest = lowest[lowest]
    found = links > 0
    return ids[found], links[found], ids[lowest[found]]


def near_duplicate_classes(documents: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999,
                           document: str = "doc_id", text: str = "text") -> DataFrame:
    """Return, per row of ``documents``, its id (a long), ``class_id``, the smallest
    id among the documents it is connected to through links, and ``n_links``,
    the number of other documents with at least this Jaccard ``similarity``."""
    bands, rows = banding(similarity, recall)
    texts = documents.select(F.col(document).cast("long").alias("id"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for grams, bounds in ngram_sets(batch.column(1), n):
                full = np.flatnonzero(np.diff(bounds))
                hashes = _band_hashes(grams, np.r_[bounds[full], len(grams)], bands, rows).view(np.int64)
                keys: list[bytes | None] = [None] * (len(bounds) - 1)
                values: list[np.ndarray | None] = [None] * (len(bounds) - 1)
                for i, line in zip(full.tolist(), hashes):
                    own = grams[bounds[i]: bounds[i + 1]]
                    keys[i] = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                    values[i] = line
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(keys)), pa.array(keys, pa.binary()),
                     pa.array(values, pa.list_(pa.int64()))], names=["id", "set_key", "buckets"])
                start += len(keys)

    signed = texts.mapInArrow(sign, "id long, set_key binary, buckets array<long>").checkpoint()
    groups = (signed.where("set_key is not null").groupBy("set_key", F.hash("set_key").alias("key_hash"))
              .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("buckets").alias("buckets"))
              .drop("key_hash"))

    in_bucket = groups.select(F.col("first_id").alias("id"), "copies", F.explode("buckets").alias("bucket"))
    shared = (in_bucket.groupBy("bucket", F.hash("bucket").alias("bucket_hash")).agg(F.count("*").alias("members"))
              .where("members > 1").drop("bucket_hash"))
    # a document lives in the chunk of its largest bucket, where most of its near copies live too
    home_chunk = F.xxhash64("home.bucket", F.pmod(F.xxhash64("id"), F.ceil(F.col("home.members") / CHUNK)))
    members = (in_bucket.join(shared, "bucket").groupBy("id", "copies")
               .agg(F.max(F.struct("members", "bucket")).alias("home"), F.collect_list("bucket").alias("buckets"))
               .select("id", "copies", "buckets", home_chunk.alias("chunk")).checkpoint())
    places = members.select("chunk", F.explode("buckets").alias("bucket")).distinct()
    pairs = (places.withColumnRenamed("chunk", "one").join(places.withColumnRenamed("chunk", "two"), "bucket")
             .where("one <= two").select("one", "two").distinct())
    tasks = (pairs.select(F.col("one").alias("chunk"), "one", "two")
             .union(pairs.where("one < two").select("two", "one", "two"))
             .groupBy("chunk").agg(F.collect_list(F.struct("one", "two")).alias("tasks")))
    sent = texts.join(members.join(tasks, "chunk").select("id", "copies", "chunk", "tasks"), "id")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, chunks = (batch.column(k).to_pylist() for k in ("id", "copies", "chunk"))
            places_of, start = batch.column("tasks").to_pylist(), 0
            for grams, bounds in ngram_sets(batch.column("text"), n):
                yield from set_batches(
                    (t["one"], t["two"], ids[i], copies[i], chunks[i] == t["one"], grams[lo:hi].tobytes())
                    for i, lo, hi in zip(range(start, start + len(bounds) - 1), bounds[:-1], bounds[1:])
                    for t in places_of[i])
                start += len(bounds) - 1

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> pa.RecordBatch:
            found = _verify(np.array(held[0]), np.array(held[1]), np.array(held[2]), held[3], similarity)
            return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found],
                                              names=["id", "links", "lowest"])
        now, held = None, ([], [], [], [])
        for part in (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS)):
            for one, two, *row, grams in zip(*(c.to_pylist() for c in part.columns)):
                if (one, two) != now:
                    if len(held[0]) > 1:
                        yield finish()
                    now, held = (one, two), ([], [], [], [])
                for column, value in zip(held, (row[0], row[2], row[1], np.frombuffer(grams, np.uint64))):
                    column.append(value)
        if len(held[0]) > 1:
            yield finish()

    links = (sent.mapInArrow(send, "one long, two long, id long, copies long, in_one boolean, grams binary")
             .repartition("one", "two").sortWithinPartitions("one", "two")
             .mapInArrow(verify, "id long, links long, lowest long").checkpoint())

    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(links.where("lowest < id"), "id", "lowest")
    classes = (groups.select("set_key", F.col("first_id").alias("id"), "copies")
               .join(counted, "id", "left").join(component, "id", "left")
               .select("set_key", F.coalesce("component", "id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return signed.join(classes, "set_key", "left").select(
        F.col("id").alias(document), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
